"""Exact deduplication by a tree-merge of digest runs.

Every document is reduced to a digest row. The rows are dealt into runs, and in
each round groups of runs merge: equal digests become one row that keeps the
chosen identifier and the size of the group. The last round leaves one row for
each distinct text. The winners then travel the same tree back down, so even a
text that a third of all documents share is never gathered under a single key:
at each level a key has at most ``FAN_IN`` rows, or the copies of one run.

Only DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.text import one_row_each, row_key, stored

FAN_IN = 16
ROUNDS = 2  # FAN_IN ** ROUNDS runs at the start

# Equal texts are equal in all three; a SHA-256 collision would have to keep the
# length and a second hash to go unnoticed.
DIGEST = ["sha", "length", "check"]


def digests(docs: DataFrame) -> DataFrame:
    """One narrow row per document: its id, run and digest. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("_text")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("_text", 256).alias("sha"),
        F.octet_length("_text").alias("length"), F.xxhash64("_text").alias("check"))
    return rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(FAN_IN ** ROUNDS)).cast("int"))


def exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row per document with the one that stays of its group of equal texts.

    ``keep`` says which ``doc_id`` stays, the ``largest`` or the ``smallest``.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Of rows that
    repeat an id and its text, one is kept. A null id loses to any other.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    sign = 1 if keep == "largest" else -1
    rows = stored(digests(docs), "digests")
    # Ordered so that the greatest struct is the row that stays.
    best = F.struct(F.col("doc_id").isNotNull().alias("known"), (F.col("doc_id") * sign).alias("rank"),
                    "doc_id", "row")
    levels = [rows.groupBy("run", *DIGEST).agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("size"))]
    for _ in range(ROUNDS):
        merged = levels[-1].withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
        levels.append(merged.groupBy("run", *DIGEST).agg(F.max("best").alias("best"), F.sum("size").alias("size")))
    winners = levels.pop()
    while levels:
        below = levels.pop().select("run", *DIGEST)
        above = winners.withColumnRenamed("run", "_above")
        winners = (below.withColumn("_above", F.floor(F.col("run") / FAN_IN).cast("int"))
                   .join(above, ["_above", *DIGEST]).drop("_above"))
    return rows.join(winners, ["run", *DIGEST]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns unchanged. Other texts
    stay even if they share its id."""
    found = exact_duplicates(docs, keep)
    return one_row_each(docs, found.select(row_key(F.col("doc_id"), F.col("text_sha256")).alias("key"), "kept"))
