"""WARC archives of web pages: writing them, and reading them back from any split.

Writing. Each page is one record. A payload that several pages share is written
once, as the response with the largest identifier; the others are revisits that
refer to it. Spark's text writer puts the records down byte for byte.

Reading. A large archive is read in splits, and a task that starts in the middle
finds records only by their magic, which a payload may contain as well. So every
magic starts a candidate, whose header says where its successor must begin. A
record is real if the chain of successors from the start of its file reaches it.
Candidates that follow each other without a gap are one run; pointer jumping
over the runs finds those that are reached, in as many rounds as the logarithm
of their number. What lies under a real record is its payload, magic included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.text import stored
from tremor.operators.joins import join_checked
from tremor.operators.sequence import with_sequence

MAGIC = "WARC/1."
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SALTS = 16  # a payload that very many pages share is joined in this many parts


def _line(name: str, value: Column) -> Column:
    """A header line; none for a null value. White space in the value can't end the line early."""
    clean = F.regexp_replace(value.cast("string"), r"[\x00-\x20]+", "%20")
    return F.coalesce(F.concat(F.lit(name + ": "), clean, F.lit("\r\n")), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("null")), F.lit(">"))


def plan_records(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``page_id``, ``url``, ``html`` with ``digest``, ``n_bytes`` and ``original``: the page whose response
    holds the same payload, null for responses. Only payloads of ``min_bytes`` or more are shared."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"),
                         F.octet_length(html).cast("long").alias("n_bytes"), F.xxhash64(html).alias("_check"))
    same = ["digest", "n_bytes", "_check"]
    shared = stored(pages.where(F.col("n_bytes") >= min_bytes).groupBy(*same).agg(
        F.max("page_id").alias("_largest"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "shared-payloads")
    salted = shared.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    pages = pages.withColumn("_salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    revisits = F.col("page_id").isNull() | (F.col("page_id") < F.col("_largest"))
    return join_checked(pages, salted, [*same, "_salt"], "left").select(
        "page_id", "url", "html", "digest", "n_bytes", F.when(revisits, F.col("_largest")).alias("original"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000) -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC files to the new folder ``path``.

    Null html counts as empty. A null url leaves its header line out. Of pages that share a payload of
    ``min_bytes`` or more, the one with the largest id becomes the response (each row of it, if its id
    is repeated) and the others revisit it; payloads shared by null ids alone aren't merged."""
    planned = plan_records(pages, min_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n_bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("original").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit(MAGIC + "1\r\n"),
        _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Refers-To", F.when(revisit, _record_id(F.col("original")))),
        _line("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit("\r\n\r\n"),
        http, body, F.lit("\r\n\r"))  # the writer adds the last line feed
    planned.select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _field(header: Column, name: str) -> Column:
    """The value of a header field, null where it is missing."""
    found = F.regexp_extract(header, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """What follows each magic, up to the next one, in stored form: ``file``, ``split``, ``row`` (which grows along a
    split), ``text``, ``size`` with the magic, and ``length``, which the header gives the whole record."""
    found = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("text"))
    header = F.substring_index("text", "\r\n\r\n", 1)
    around = len(MAGIC) + 8  # the magic, and two line ends after the header and after the block
    return stored(found.select(
        "*", (F.octet_length("text") + len(MAGIC)).cast("long").alias("size"),
        (F.octet_length(header) + around + _field(header, "Content-Length").try_cast("long")).alias("length")),
        "archive-candidates", codec="zstd")


def _reached_runs(runs: DataFrame) -> DataFrame:
    """The runs that the chain of successors reaches from a ``root``, by pointer jumping.

    ``runs``: ``run``, ``successor`` (a run or null), ``root``. Each round adds what lies up to twice as far."""
    reached = stored(runs.where("root").select("run"), "reached")
    jumps, count = runs.where("successor is not null").select("run", "successor"), reached.count()
    while True:
        further = reached.join(jumps, "run").select(F.col("successor").alias("run"))
        reached = stored(reached.union(further).distinct(), "reached")
        before, count = count, reached.count()
        if count == before:
            return reached
        onward = jumps.select(F.col("run").alias("successor"), F.col("successor").alias("_onward"))
        jumps = stored(jumps.join(onward, "successor").select("run", F.col("_onward").alias("successor")), "jumps")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed WARC files in ``path``: ``type``, ``record_id``, ``target_uri``,
    ``refers_to``, ``payload_digest`` (strings, null where the header lacks them) and ``block`` (binary).

    A file that doesn't begin with a record has none, and neither does what follows a record that is cut off
    or gives a wrong length. An empty folder gives no rows."""
    found = _candidates(spark, path)
    # One line of bytes through all files; a candidate lies at [at, end) and its successor at ``next``.
    placed = with_sequence(found.select("file", "split", "row", "size", "length"),
                           [F.col("file"), F.col("split"), F.col("row")], "n", running_sums={"end": "size"})
    placed = placed.withColumn("at", F.col("end") - F.col("size"))
    # The first candidate of a file is what precedes its first magic: nothing, in a sound file.
    first = placed.groupBy("file").agg(F.min("n").alias("n"), F.lit(True).alias("root"))
    placed = join_checked(placed, first, ["file", "n"], "left").withColumn("root", F.col("root").isNotNull())
    length = F.when(~F.col("root"), F.col("length")).when(F.col("size") == len(MAGIC), F.col("size"))
    placed = placed.select("file", "row", "n", "at", "end", "root", (F.col("at") + length).alias("next"))

    gaps = placed.where("next is null or next != end")
    heads = stored(gaps.select("file", F.explode(F.array("end", "next")).alias("at")).where("at is not null").distinct()
                   .withColumn("_head", F.lit(1)), "run-heads")
    placed = join_checked(placed, heads, ["file", "at"], "left").withColumn(
        "_head", F.when(F.col("root"), 1).otherwise(F.coalesce("_head", F.lit(0))))
    placed = with_sequence(placed, [F.col("n")], "_n", running_sums={"run": "_head"}).drop("_n", "_head")
    runs = placed.groupBy("file", "run").agg(
        F.min("at").alias("at"), F.max_by("next", "n").alias("next"), F.bool_or("root").alias("root"))
    starts = runs.select("file", F.col("at").alias("next"), F.col("run").alias("successor"))
    reached = _reached_runs(stored(runs.join(starts, ["file", "next"], "left"), "runs").select("run", "successor", "root"))
    real = join_checked(placed, reached, "run", "left_semi").where("not root")

    # A record with magic in its payload lies over several candidates; it must end where one of them does.
    ends = placed.select("file", F.col("end").alias("next"), F.col("n").alias("_last"))
    long = real.where("next != end").join(ends, ["file", "next"])
    parts = long.select(F.col("n").alias("record"), F.explode(F.sequence("n", "_last")).alias("n"))
    parts = stored(parts.join(placed.select("n", "row"), "n").select("record", "n", "row"), "record-parts")
    whole = real.where("next = end").select("row")
    others = stored(placed.select("row").join(whole, "row", "left_anti"), "other-candidates")

    joined = join_checked(found.select("row", "text"), parts, "row").groupBy("record").agg(
        F.array_sort(F.collect_list(F.struct("n", "text"))).alias("_parts"))
    texts = join_checked(found.select("row", "text"), others, "row", "left_anti").select("text").union(
        joined.select(F.array_join("_parts.text", MAGIC)))
    header = F.substring_index("text", "\r\n\r\n", 1)
    return texts.select(
        _field(header, "WARC-Type").alias("type"), _field(header, "WARC-Record-ID").alias("record_id"),
        _field(header, "WARC-Target-URI").alias("target_uri"), _field(header, "WARC-Refers-To").alias("refers_to"),
        _field(header, "WARC-Payload-Digest").alias("payload_digest"),
        F.substring(F.col("text").cast("binary"), F.octet_length(header) + 5,
                    _field(header, "Content-Length").cast("int")).alias("block"))


def archived_pages(records: DataFrame) -> DataFrame:
    """The pages behind records that :func:`write_archives` wrote: ``page_id``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_type``, ``refers_to`` (a page) and ``html`` (null for revisits).

    A response's size and digest are those of the payload found; a revisit has those its header names."""
    http = F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1)
    payload = F.substring("block", F.octet_length(http) + 5, F.octet_length("block"))
    response = F.col("type") == "response"

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length(payload)).otherwise(_field(http, "Content-Length")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1(payload)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"),
        F.when(response, payload.cast("string")).alias("html"))
