"""Toxic passages: segments of a text whose words speak for the toxic label.

Words and word beginnings get log-odds between toxic and other labelled texts, with a
Dirichlet prior from their overall frequencies, so that rare ones need evidence. A
beginning stands for all words that are built on it. Words that clearly speak for toxicity score their log-odds, all others a small penalty. One
linear scan finds every maximal-scoring segment. By extreme-value theory the best
segment of n words of ordinary text exceeds s with an expected number of
K * n * exp(-lambda * s); the segments for which that is small are significant, and
their joint evidence is calibrated to a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.operators.joins import join_checked

PRIOR = 0.1  # weight of the prior, as a share of the labelled words
EVIDENCE = 4.0  # standard errors by which the log-odds of a toxic word exceed 0
MAX_WORDS = 100_000  # toxic words, at most, that the model keeps: those of most evidence
STEMS = range(4, 11)  # lengths of the word beginnings
PENALTY = 0.1
REMEMBERED = 300_000
EXPECTED = 0.05  # a segment is significant if ordinary text has fewer such segments than this
WORD = re.compile(r"[^\W\d_]+")
PASSAGES = "array<struct<start:int,end:int,score:double>>"


def train_words(labelled: DataFrame) -> tuple[dict[str, float], float, float]:
    """Toxic words with their log-odds, and the extreme-value parameters lambda and K, from ``text`` and ``label``."""
    sums = [F.sum("toxic").alias("toxic"), F.sum("other").alias("other")]
    # A word counts once a text, so that a text that repeats it doesn't decide alone.
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    by_word = labelled.select("label", word).where("word <> ''").groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    starts = [F.when(F.char_length("word") > n, F.concat(F.left("word", F.lit(n)), F.lit("*"))) for n in STEMS]
    counts = (by_word.select(F.explode(F.array("word", *starts)).alias("word"), "toxic", "other")
              .where("word is not null").groupBy("word").agg(*sums))
    toxic_all, other_all = (float(x or 0) for x in by_word.agg(F.sum("toxic"), F.sum("other")).first())
    if not toxic_all or not other_all:
        return {}, 1.0, 1.0
    prior, prior_all = PRIOR * (F.col("toxic") + F.col("other")), PRIOR * (toxic_all + other_all)

    def odds(n: Column, total: float) -> Column:
        return F.log((n + prior) / F.greatest(total + prior_all - n - prior, F.lit(1.0)))

    delta = odds(F.col("toxic"), toxic_all) - odds(F.col("other"), other_all)
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("other") + prior))
    found = (counts.withColumns({"delta": delta, "evidence": delta / error}).where(F.col("evidence") >= EVIDENCE)
             .orderBy(F.desc("evidence"), "word").limit(MAX_WORDS).toPandas())
    scores = dict(zip(found["word"], found["delta"], strict=True))
    # lambda > 0 solves: the mean of exp(lambda * score) over ordinary words is 1.
    share = (found["other"].to_numpy(float) + 0.5) / (other_all + 1)
    delta, low, high = found["delta"].to_numpy(float), 0.0, 50.0
    for _ in range(60):
        mid = (low + high) / 2
        mean = (share * np.exp(mid * delta)).sum() + (1 - share.sum()) * math.exp(-mid * PENALTY)
        low, high = (mid, high) if mean < 1 else (low, mid)
    rate = max(low, 1e-3)
    return scores, rate, float(max(share.sum(), 1e-9))


class WordScores(dict):
    """A word's score: that of the whole word, or else of its longest beginning that has one; 0 without.
    Scores are remembered, up to ``REMEMBERED`` of them."""

    def __init__(self, known: dict[str, float]):
        self.known = known

    def __missing__(self, word: str) -> float:
        score = self.known.get(word) or next(
            (s for n in reversed(STEMS) if len(word) > n and (s := self.known.get(word[:n] + "*"))), 0.0)
        if len(self) < REMEMBERED:
            self[word] = score
        return score


def segments(places: list[int], scores: list[float], penalty: float = PENALTY) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first place, last place, score): ``places`` have positive ``scores``,
    every place between them costs ``penalty``. Linear in the number of places."""
    # First, last, sum before, sum at the end, and the last segment before it that starts lower (or -1): the search
    # for such a segment skips those in between, which keeps it linear.
    found: list[tuple[int, int, float, float, int]] = []
    total, previous = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total -= penalty * (place - previous - 1)
        first, before, total, previous = place, total, total + score, place
        # Join with the last segment that starts lower, if the sum has since risen above its end.
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
        found.append((first, place, before, total, j))
    return [(a, b, end - start) for a, b, start, end, _ in found]


def find_passages(docs: DataFrame, words: dict[str, float], rate: float, scale: float) -> DataFrame:
    """``docs`` with ``passages``, the significant toxic segments (character positions and score), and ``evidence``:
    the sum of minus the log of their expected numbers in ordinary text, 0 without any."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    columns = [c for c in docs.columns if c not in ("passages", "evidence", "text")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score_of = WordScores(shared.value)
        for batch in batches:
            passages, evidence = [], []
            for text in batch["text"]:
                found, total, text = [], 0.0, text or ""
                scores = list(map(score_of.__getitem__, WORD.findall(text.lower())))
                places = [i for i, s in enumerate(scores) if s]
                if places:
                    spans = [m.span() for m in WORD.finditer(text.lower())]
                    for a, b, score in segments(places, [scores[i] for i in places]):
                        surprise = rate * score - math.log(scale * len(scores))
                        if surprise >= -math.log(EXPECTED):
                            found.append({"start": spans[a][0], "end": spans[b][1], "score": score})
                            total += surprise
                passages.append(found)
                evidence.append(total)
            yield batch[columns].assign(passages=passages, evidence=evidence)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in columns)
    return docs.select(*columns, "text").mapInPandas(scan, f"{fields}, passages {PASSAGES}, evidence double")


def calibrate(evidence: np.ndarray, toxic: np.ndarray, other: np.ndarray) -> tuple[float, float, float]:
    """The toxic share without any passage, and the logistic line through the shares by ``evidence``.

    ``toxic`` and ``other`` count the labelled documents for each value of ``evidence``.
    """
    none = evidence == 0
    base = float((toxic[none].sum() + 0.1) / (toxic[none].sum() + other[none].sum() + 1))
    x, y, n = np.log1p(evidence[~none]), toxic[~none], (toxic + other)[~none]
    slope, shift = 1.0, 0.0
    for _ in range(50):  # Newton steps, with a weak pull towards slope 1 and shift 0
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
        w = n * p * (1 - p)
        gradient = np.array([((y - n * p) * x).sum() - (slope - 1), (y - n * p).sum() - shift])
        hessian = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 1]])
        slope, shift = np.array([slope, shift]) + np.linalg.solve(hessian, gradient)
    return base, float(max(slope, 0)), float(shift)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.5,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` of ``docs``, ``doc_id``, ``held_out``, ``passages``, ``score`` (the probability of label 1) and ``predicted``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; null rows are ignored); only documents that aren't
    ``held_out`` teach the model. A text without a toxic passage, as a null or empty one, gets
    the share of toxic labels among such texts.
    """
    docs = docs.select(*keep, "doc_id", "text", held_out.alias("held_out"))
    known = labels.where("label is not null and doc_id is not null").dropDuplicates(["doc_id"])
    labelled = join_checked(docs.where("not held_out"), known, "doc_id").select("text", "label")
    model = train_words(labelled)
    bins = (find_passages(labelled, *model).groupBy(F.round("evidence", 1).alias("evidence"))
            .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).toPandas().astype(float))
    base, slope, shift = calibrate(*(bins[c].to_numpy() for c in ("evidence", "toxic", "other")))
    probability = 1 / (1 + F.exp(-(slope * F.log1p("evidence") + shift)))
    return (find_passages(docs, *model)
            .withColumn("score", F.when(F.col("evidence") > 0, probability).otherwise(F.lit(base)))
            .select(*keep, "doc_id", "held_out", "passages", "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
