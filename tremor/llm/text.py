"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators.joins import join_checked
from tremor.session import new_work_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. ``lower`` does that for pure ASCII text,
    and is much faster than ``translate``, which the other texts take."""
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, as an array."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then read the same rows whatever happens to an executor, and
    nothing upstream runs twice."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: Column, text_sha256: Column) -> Column:
    """What tells rows apart: the id and the text, so that rows which share an id by mistake are judged one by one.
    Never null, and ordered by id, null ids last."""
    return F.struct(doc_id.isNull().alias("unnamed"), F.coalesce(doc_id, F.lit(0)).alias("doc_id"),
                    F.xxhash64(text_sha256).alias("first"), F.xxhash64(F.lit(1), text_sha256).alias("second"))


def document_key() -> Column:
    """:func:`row_key` of the columns ``doc_id`` and ``text``; a null text counts as empty."""
    return row_key(F.col("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256))


def one_row_each(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` with one row for each key that is ``kept``; ``verdicts`` has the ``key`` of every row and ``kept``."""
    keys = stored(verdicts.groupBy("key").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
                  .where("not kept or n > 1"), "dropped-documents")
    keyed = docs.withColumn("_key", document_key())
    clear = join_checked(keyed, keys.select(F.col("key").alias("_key")), "_key", "left_anti")
    repeated = join_checked(keyed, keys.where("kept").select(F.col("key").alias("_key")), "_key", "left_semi")
    return clear.unionByName(repeated.dropDuplicates(["_key"])).select(*docs.columns)
