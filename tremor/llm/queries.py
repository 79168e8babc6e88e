"""The operators over the stored tables: one query each, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import (
    bpe, exact_dedup, fingerprints, hmm, importance, mixing, near_dedup, quality, repeats, toxicity, url_filter, warc,
)
from tremor.llm.text import read_corpus
from tremor.session import new_work_dir


# Networks to keep out, with the sections of them that are wanted all the same.
URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]
RANK_FILE = "byte_bpe_50k.tiktoken"


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url: the longest fitting rule's, or allow."""
    pages = read_corpus(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """The byte-level tokenizer in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return bpe.Tokenizer.from_rank_file(spark, os.path.join(f"file://{folder}", RANK_FILE))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids and back: counts and digests."""
    return bpe.token_digests(read_corpus(spark, tables_dir, "documents"), tokenizer(spark))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited text and to the next document."""
    return fingerprints.fingerprint_report(read_corpus(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays: the one with the largest id."""
    return exact_dedup.exact_duplicates(read_corpus(spark, tables_dir, "documents"), keep="largest")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, at most 3 differing bits."""
    return near_dedup.near_duplicates(read_corpus(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model that hasn't seen a seventh of them."""
    docs = read_corpus(spark, tables_dir, "documents")
    return hmm.score_documents(docs, hmm.is_held_out(F.col("doc_id"), 7, 2))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occurred before."""
    return repeats.repeat_digests(read_corpus(spark, tables_dir, "documents"), length=100)


def _labels(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_corpus(spark, tables_dir, "labels").select("doc_id", F.col(name).alias("label"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned without a fifth of the documents."""
    docs = read_corpus(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, _labels(spark, tables_dir, "toxic"), hmm.is_held_out(F.col("doc_id"), 5, 0))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned without the labels of a fifth of the documents."""
    docs = read_corpus(spark, tables_dir, "documents")
    return quality.score_quality(docs, _labels(spark, tables_dir, "quality"), hmm.is_held_out(F.col("doc_id"), 5, 0))


# Shares of the tokens that a training mix should get from well-written, rough and toxic text.
DOMAIN_TARGETS = {"good": 0.94, "rough": 0.05, "toxic": 0.01}


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The domain of every labelled document."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").when(F.col("quality") == 1, "good")
    return read_corpus(spark, tables_dir, "labels").select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every document should occur for the domains to get their target shares."""
    return mixing.mix(read_corpus(spark, tables_dir, "documents"), labelled_domains(spark, tables_dir), DOMAIN_TARGETS)


def benchmark_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark texts, with their ranks."""
    docs, target = read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark")
    return importance.rank_documents(docs, target, max_words=1, buckets=10_000, percent=10, min_words=20, seed=2024).drop("key")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives, and what is read back from those."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_corpus(spark, tables_dir, "pages"), path, min_bytes=1000)
    return warc.archived_pages(warc.read_archives(spark, path)).drop("html")
