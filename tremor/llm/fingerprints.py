"""SimHash document fingerprints and the search for close ones.

Each term (a word in lower-case ASCII) votes with its hash on 128 signed bits,
weighted by its length: long words are rarer and say more about a document than
"the" or "and". Close fingerprints are found through block tables: the bits are
cut into one block more than the radius, so fingerprints within the radius agree
in at least one whole block, and an equi-join on each block finds them all.

Everything is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.llm.text import lower_ascii, stored, words
from tremor.llm.votes import hex64, majority, vote_sums
from tremor.operators.sequence import with_sequence

BITS = 128
# Documents of one stretch of ids are put in order by one task. Ids are unique
# integers, so a stretch holds at most this many documents.
ID_STRETCH = 4096


def fingerprint_texts(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the fingerprint of each row's text, as two longs ``high`` and ``low``.

    ``keys`` must identify a row. Repeated words vote once for each time they
    occur. A null text or one without words has the fingerprint zero. Other
    columns of ``rows`` are ignored.
    """
    terms = rows.select(*keys, F.explode_outer(words(lower_ascii(F.col(text)))).alias("_term"))
    hashed = terms.select(
        *keys,
        F.char_length("_term").cast("long").alias("_weight"),
        F.xxhash64("_term").alias("_h"),
        F.xxhash64(F.lit(1), "_term").alias("_l"),
    )
    votes = hashed.groupBy(*keys).agg(
        F.coalesce(F.sum("_weight"), F.lit(0)).alias("_total"),
        *vote_sums(F.col("_h"), "_h", F.col("_weight")),
        *vote_sums(F.col("_l"), "_l", F.col("_weight")),
    )
    zero = F.lit(0).cast("long")
    return votes.select(
        *keys,
        F.when(F.col("_total") > 0, majority("_h", F.col("_total"))).otherwise(zero).alias("high"),
        F.when(F.col("_total") > 0, majority("_l", F.col("_total"))).otherwise(zero).alias("low"),
    )


def differing_bits(a_high: Column, a_low: Column, b_high: Column, b_low: Column) -> Column:
    return F.bit_count(a_high.bitwiseXOR(b_high)) + F.bit_count(a_low.bitwiseXOR(b_low))


def _blocks(count: int) -> list[Column]:
    """The fingerprint cut into ``count`` blocks of nearly equal width: block i holds bits
    i, i + count, i + 2 * count and so on, moved to the front of its own table by a mask."""
    out = []
    for i in range(count):
        mask = sum(1 << b for b in range(i, BITS, count))
        high, low = mask >> 64, mask & ((1 << 64) - 1)
        signed = [m - (1 << 64) if m >> 63 else m for m in (high, low)]
        out.append(F.struct(F.lit(i).alias("table"),
                            F.col("high").bitwiseAND(F.lit(signed[0]).cast("long")).alias("high_part"),
                            F.col("low").bitwiseAND(F.lit(signed[1]).cast("long")).alias("low_part")))
    return out


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (query fingerprint, fingerprint) that differ in at most ``radius`` bits.

    Both inputs have ``high`` and ``low``; equal fingerprints count once on either
    side, so copies of a document don't multiply. Returns ``query_high``,
    ``query_low``, ``high``, ``low`` and ``bits``, each pair once.
    """
    def tables(df: DataFrame) -> DataFrame:
        return (df.select("high", "low").distinct()
                .select("high", "low", F.explode(F.array(*_blocks(radius + 1))).alias("block")))

    asked = tables(queries).select(F.col("high").alias("query_high"), F.col("low").alias("query_low"), "block")
    bits = differing_bits(F.col("query_high"), F.col("query_low"), F.col("high"), F.col("low"))
    return (asked.join(tables(fingerprints), "block").withColumn("bits", bits)
            .where(F.col("bits") <= radius)
            .select("query_high", "query_low", "high", "low", "bits").distinct())


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` for each of ``columns``: the values of the document that
    follows by ascending ``doc_id``; after the last comes the first.

    Each stretch of ids is ordered on its own; only the first document of each
    stretch is handed to the stretch before it, so texts are shuffled once. Null
    ids come first; rows that repeat an id follow each other in any order.
    """
    first_id = -(1 << 62)
    placed = docs.withColumn("_stretch", F.coalesce(F.floor(F.col("doc_id") / ID_STRETCH), F.lit(first_id)).cast("long"))
    heads = placed.groupBy("_stretch").agg(
        F.min_by(F.struct(*columns), F.coalesce("doc_id", F.lit(first_id))).alias("_head"))
    heads = with_sequence(heads, [F.col("_stretch")], "_n")
    count = heads.count()
    # The head of stretch n follows stretch n - 1; the first head follows the last stretch.
    before = heads.select(F.when(F.col("_n") == 1, F.lit(count)).otherwise(F.col("_n") - 1).alias("_n"),
                          F.col("_head").alias("_following"))
    heads = heads.select("_n", "_stretch").join(before, "_n").select("_stretch", "_following")
    order = Window.partitionBy("_stretch").orderBy("doc_id")
    ahead = placed.withColumn("_ahead", F.lead(F.struct(*columns)).over(order))
    joined = ahead.join(heads, "_stretch", "left").withColumn("_ahead", F.coalesce("_ahead", "_following"))
    return joined.select(*docs.columns, *[F.col(f"_ahead.{c}").alias(f"next_{c}") for c in columns])


def fingerprint_report(docs: DataFrame, radius: int = 3, every: int = 100) -> DataFrame:
    """Fingerprints of all documents, and how they react to an edit.

    The edited text replaces the last half of a document with the start of the
    next one. ``near_edited`` and ``near_next`` are the shares of equal bits with
    the edited text and with the next document. ``n_close`` is, for documents
    whose id is divisible by ``every``, the number of documents (itself
    included) whose fingerprint lies within ``radius`` bits; else null.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    # The row number tells rows apart that share an id.
    pairs = with_next(rows, ["doc_id", "text"]).select(
        F.monotonically_increasing_id().alias("_row"), "doc_id", "next_doc_id", F.char_length("text").cast("long").alias("n_chars"), "text",
        F.concat(F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 2) as int))"),
                 F.left("next_text", half)).alias("edited"))
    both = pairs.select(
        "_row", "doc_id", "next_doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(0).alias("version"), "text"),
                          F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("_v"),
    ).select("*", "_v.version", "_v.text").drop("_v")
    keys = ["_row", "doc_id", "next_doc_id", "n_chars", "edited_sha256"]
    prints = fingerprint_texts(both, [*keys, "version"])
    own = F.struct("high", "low")
    prints = stored(prints.groupBy(*keys).agg(
        F.max(F.when(F.col("version") == 0, own)).alias("own"),
        F.max(F.when(F.col("version") == 1, own)).alias("edited")), "fingerprints")
    following = prints.groupBy(F.col("doc_id").alias("next_doc_id")).agg(F.min("own").alias("next"))
    flat = prints.select("doc_id", "own.high", "own.low")
    close = within_radius(flat.where(F.col("doc_id") % every == 0), flat, radius)
    sizes = flat.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"))
    counts = (close.join(sizes, ["high", "low"]).groupBy("query_high", "query_low")
              .agg(F.sum("n").alias("n_close")))
    is_asked = ((F.col("own.high") == F.col("query_high")) & (F.col("own.low") == F.col("query_low"))
                & (F.col("doc_id") % every == 0))

    def likeness(other: str) -> Column:
        return 1 - differing_bits(F.col("own.high"), F.col("own.low"),
                                  F.col(f"{other}.high"), F.col(f"{other}.low")) / F.lit(float(BITS))

    return (prints.join(following, "next_doc_id", "left").join(counts, is_asked, "left")
            .select("doc_id", "n_chars", "edited_sha256",
                    F.concat(hex64(F.col("own.high")), hex64(F.col("own.low"))).alias("fingerprint"),
                    F.concat(hex64(F.col("edited.high")), hex64(F.col("edited.low"))).alias("edited_fingerprint"),
                    likeness("edited").alias("near_edited"), likeness("next").alias("near_next"), "n_close"))
