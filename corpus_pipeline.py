"""From raw documents to token ids: the corpus pipeline.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written
and read again as the next stage's documents, so a lost executor never costs more
than the stage at work. All stages but the last return the columns of ``documents``,
and any others that came with them.

Null texts count as empty. Rows are told apart by id and text, so ids may be repeated
or null. Without documents every stage returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import bpe, exact_dedup, mixing, near_dedup, queries, toxicity
from tremor.llm.text import read_corpus, stored
from tremor.operators.joins import join_checked


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those judged toxic. Here all labelled documents teach the model.

    Rows are judged by their texts: one that shares its id with a toxic one stays, and a null id saves none."""
    labels = read_corpus(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    scores = toxicity.score_toxicity(docs.withColumn("_digest", digest), labels, F.lit(False), keep=("_digest",))
    rejected = stored(scores.where("predicted = 1").select("_digest").distinct(), "toxic")
    return join_checked(docs.withColumn("_digest", digest), rejected, "_digest", "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=3, max_bits=3).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that good and rough text get their shares of the tokens."""
    return mixing.resample(docs, queries.labelled_domains(spark, tables_dir), {"good": 0.95, "rough": 0.05})


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and the token ids of every document."""
    return bpe.encode(docs.select("doc_id", "source", "lang", "text"), queries.tokenizer(spark)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
