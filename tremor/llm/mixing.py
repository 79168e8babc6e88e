"""Mixing documents so that domains get target shares of the tokens.

A document belongs to every domain to some degree: a classifier trained on a table
of labelled documents predicts its domain posteriors. Each document then gets a
rate, the number of times it should occur: the rates nearest to 1 at which the
expected tokens of all domains match their targets. They are fitted by Newton steps.
A step is an aggregation or a few, and only some numbers for each pair of domains travel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.text import stored
from tremor.llm.word_slots import REMEMBERED, WordSlots
from tremor.operators.joins import join_checked

WORDS = 1 << 17  # numbers for words, which bound the classifier's size
EVIDENCE = 4.0  # standard errors by which a telling word differs between domains
STEPS = 100  # far more than targets that can be met take
TOLERANCE = 1e-6  # largest residual, as a share of all tokens, at which fitting ends
UNREACHABLE = 1e8  # weights grow without bound if no rates meet the targets


class WholeWords(WordSlots):
    """Numbers below ``WORDS`` for whole words: an ending doesn't tell an insult from other words."""

    def __missing__(self, unit: str) -> int:
        case = "A" if len(unit) > 1 and unit.isupper() else "a"
        number = zlib.crc32((case + unit.lower()).encode()) % WORDS
        if len(self) < REMEMBERED:
            self[unit] = number
        return number


def telling_words(counts: np.ndarray) -> np.ndarray:
    """Which rows of ``counts`` (words by domains) differ from the domains' shares of all words, by a likelihood-ratio test."""
    of_word, shares = counts.sum(1, keepdims=True), counts.sum(0) / max(counts.sum(), 1)

    def surprise(n: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return 2 * n * np.log(np.maximum(n, 1e-9) / np.maximum(expected, 1e-9))

    ratio = surprise(counts, of_word * shares) + surprise(of_word - counts, of_word * (1 - shares))
    return (ratio >= EVIDENCE ** 2).any(1)


def train_classifier(labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log-probabilities of the words in each domain (``text``, ``domain``), with the log prior as the last row.

    Words that tell nothing about the domain count as one and the same word. Otherwise the chance
    differences of thousands of them would outweigh the few that matter.
    """
    number = {d: i for i, d in enumerate(domains)}
    columns = [f"d{i}" for i in range(len(domains))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = WholeWords(), np.zeros((WORDS + 1, len(domains)))
        for batch in batches:
            for found, domain in zip(words.of_each(batch["text"]), batch["domain"].to_pylist(), strict=True):
                total[np.unique(found), number[domain]] += 1
                total[-1, number[domain]] += 1
        met = np.flatnonzero(total.sum(1))
        yield pa.RecordBatch.from_pydict({"word": met, **{c: total[met, i] for i, c in enumerate(columns)}})

    summed = (labelled.select("text", "domain").mapInArrow(count, "word long, " + ", ".join(f"{c} double" for c in columns))
              .groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    counts = np.zeros((WORDS + 1, len(domains)))
    counts[summed["word"]] = summed[columns]
    words, texts = counts[:-1], counts[-1]
    telling = telling_words(words)
    shares = np.where(telling[:, None], words + 0.1, words[~telling].sum(0) + 1)
    shares /= words.sum(0) + 0.1 * telling.sum() + 1
    return np.log(np.concatenate([shares, [(texts + 1) / (texts + 1).sum()]]))


def posteriors(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``posteriors`` of every document. A word counts once a text, so that a text
    that repeats it doesn't seem surer; a text without words gets the priors."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, (words, prior) = WholeWords(), (shared.value[:-1], shared.value[-1])
        for batch in batches:  # as Arrow keeps it: texts as Python's strings would take up to four times the memory
            sizes, rows = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, len(prior)))
            for i, found in enumerate(numbers.of_each(batch["text"])):
                logs = prior + words[np.unique(found)].sum(0)
                share = np.exp(logs - logs.max())
                sizes[i], rows[i] = len(found), share / share.sum()
            shares = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(prior), rows.ravel())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_tokens": sizes, "posteriors": shares})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, posteriors array<double>")


def fit_rates(members: DataFrame, targets: np.ndarray) -> Column:
    """The rate of each row of ``members`` (``n_tokens``, ``posteriors``) as an expression.

    Of all rates that aren't negative and give the domains their ``targets`` (shares of all
    tokens), those nearest to 1. Such a rate is 1 plus a weighted sum of the posteriors, or 0 if that is
    negative. Newton steps find the weights. Raises a ValueError if no rates meet the targets.
    """
    domains = range(len(targets))
    share = [F.get("posteriors", F.lit(i)) for i in domains]

    def rate(weights: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) + sum(share[i] * float(weights[i]) for i in domains))

    total = float(members.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0])
    if not total:
        return F.lit(1.0)

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The convex function that the weights minimise, the domains' shares and their slopes."""
        n, r = F.col("n_tokens") / total, rate(weights)
        used = F.when(r > 0, n).otherwise(0.0)
        sums = members.agg(F.sum(n * r * r), *[F.sum(n * r * share[i]) for i in domains],
                           *[F.sum(used * share[i] * share[j]) for i in domains for j in domains]).first()
        found = np.array(sums[1:], float)
        return sums[0] / 2 - weights @ targets, found[:len(targets)], found[len(targets):].reshape(len(targets), -1)

    weights = np.zeros(len(targets))
    value, shares, slopes = measure(weights)
    for _ in range(STEPS):
        missing = targets - shares
        if np.abs(missing).max() <= TOLERANCE:
            return rate(weights)
        step = np.linalg.solve(slopes + 1e-9 * np.eye(len(targets)), missing)
        after = measure(weights + step)
        while after[0] > value - 1e-4 * (missing @ step) + 1e-12 and np.abs(step).max() > 1e-9:
            step = step / 4
            after = measure(weights + step)
        weights, (value, shares, slopes) = weights + step, after
        if np.abs(weights).max() > UNREACHABLE:
            break
    raise ValueError(f"no rates give the domains the shares {targets.tolist()}; the closest found are {shares.tolist()}")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``posteriors`` (in the order of ``targets``), ``rate`` and ``copies`` of every document.

    ``labelled`` has ``doc_id`` and ``domain``; rows with other domains than those of ``targets`` are ignored.
    ``targets`` are the domains' weights. ``copies`` is the rate rounded up or down, by chance in
    proportion but always alike for the same id. Without labels all documents have equal posteriors.
    """
    domains = list(targets)
    known = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    model = train_classifier(join_checked(docs.select("doc_id", "text"), known.select("doc_id", "domain"), "doc_id"), domains)
    members = stored(posteriors(docs, model), "domain-posteriors")
    weights = np.array(list(targets.values()), float)
    rated = members.withColumn("rate", fit_rates(members, weights / weights.sum()))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def resample(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with every document as often as its ``copies`` say; all columns unchanged."""
    copies = mix(docs, labelled, targets).where("copies <> 1 and doc_id is not null")
    changed = stored(copies.groupBy("doc_id").agg(F.max("copies").alias("_copies")), "copies")
    times = F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)))).alias("_copy")
    return join_checked(docs, changed, "doc_id", "left").select(*[F.col(f"`{c}`") for c in docs.columns], times).drop("_copy")
