"""Importance resampling: documents drawn by how much they read like a target text collection.

Features are runs of consecutive words. All that separates words is collapsed to
single spaces, so one overlapped regex scan per length, held to word boundaries by
its lookarounds, yields every run as a span that can be hashed as it stands. A hashed
feature counts for as much as its bucket is more frequent in the target than in the
corpus, and Gumbel noise turns the ranking into a draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.text import stored
from tremor.operators.joins import join_checked
from tremor.operators.sequence import with_sequence

# Letters and digits stay, A-Z as a-z; every other ASCII character separates words.
FOLDED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def word_runs(words: int) -> regex.Pattern:
    """Matches, when overlapped, every run of so many words in space-separated text."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (words - 1))


def feature_buckets(text: str, patterns: list[regex.Pattern], buckets: int) -> list[int]:
    """The bucket of every run of words in ``text``, repeats included, one pattern after the other."""
    folded = regex.sub(rb" ++", b" ", text.encode().translate(FOLDED))
    return [crc32(found[0]) % buckets for p in patterns for found in p.finditer(folded, overlapped=True)]


def hashed_features(docs: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """``doc_id``, ``key`` (a hash of the row's id and text), ``n_words`` and ``features``: bucket numbers of 32 bits each."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = [word_runs(n) for n in range(1, max_words + 1)]
        for batch in batches:
            found = [np.array(feature_buckets(t, patterns, buckets), "<u4") for t in batch.pop("text")]
            # A text of w words has w runs of one word, w - 1 of two, and so on.
            yield batch.assign(n_words=[_words(len(f), max_words) for f in found], features=[f.tobytes() for f in found])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("doc_id").cast("long"), text).alias("key"), text.alias("text"))
    return rows.mapInPandas(scan, "doc_id long, key long, n_words long, features binary")


def _words(runs: int, max_words: int) -> int:
    """How many words give so many runs of up to ``max_words`` words."""
    short = next((w for w in range(max_words) if w * (w + 1) // 2 == runs), None)
    return short if short is not None else (runs + max_words * (max_words - 1) // 2) // max_words


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; at most one row a bucket reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in batch["features"]:
                total += np.bincount(np.frombuffer(part, "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, in thousandths: the log of how much more
    frequent the bucket is in the target than in the corpus, with one added to every count."""
    buckets = len(corpus)
    ours, theirs = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * ours / ((s + 1.0) * theirs)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def rank_documents(docs: DataFrame, target: DataFrame, max_words: int = 2, buckets: int = 10_000,
                   percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``key``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred are drawn: those of the highest
    scores, ties to the smaller id. ``rank`` numbers them from 1 and is null for the rest. The weight is the mean
    gain of a document's features, 0 without any, as for null and empty texts; the noise depends on seed and
    id only. Without documents or target texts all features weigh the same."""
    features = stored(hashed_features(docs, max_words, buckets), "word-runs", codec="zstd")
    wanted = hashed_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), max_words, buckets)
    gain = gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.frombuffer(f, "<u4") for f in batch.pop("features")]
            yield batch.assign(n_features=[len(f) for f in found],
                               weight=[int(gain[f].sum()) // len(f) if len(f) else 0 for f in found])

    weighed = features.mapInPandas(weigh, "doc_id long, key long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scored")
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = eligible.count() * percent // 100
    ranked = with_sequence(eligible, [F.col("score").desc(), F.col("doc_id").asc()], "rank").withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "key", "n_features", "weight", "score", "rank")


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`rank_documents` draws, with all their columns. Rows that repeat an id
    and its text stay together."""
    drawn = stored(rank_documents(docs, target, **options).where("rank is not null").select(
        F.col("key").alias("_drawn")).distinct(), "drawn")
    keyed = docs.withColumn("_drawn", F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))))
    return join_checked(keyed, drawn, "_drawn", "left_semi").select(*docs.columns)
