"""A quality classifier: random-indexing word vectors and a small neural network.

Every word slot has a fixed random index vector of a few +1 and -1. A word's vector
is the sum of the index vectors of its neighbours in all texts, so words used alike
are alike, whether or not labelled texts have them. A document is the mean of its words' vectors and index
vectors. A network of two layers scores it, and a temperature fitted on documents
set aside turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.text import stored
from tremor.llm.word_slots import SLOTS, WordSlots
from tremor.operators.joins import join_checked

DIMENSIONS = 64
NEIGHBOURS = 2
HIDDEN = 32
SAMPLE = 20_000  # labelled documents, at most, that the network is fitted on


def index_vectors(seed: int = 3) -> np.ndarray:
    """A random vector for each slot: an eighth of its entries are +1 or -1."""
    rng = np.random.default_rng(seed)
    signs, used = rng.integers(0, 2, (SLOTS, DIMENSIONS)) * 2 - 1, rng.random((SLOTS, DIMENSIONS)) < 1 / 8
    return (signs * used).astype(np.float32)


def _find_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as the slots of their words, two bytes each: found once, read for the word vectors and for the scores."""
    slots = WordSlots()
    for batch in batches:
        yield batch[["doc_id", "held_out"]].assign(slots=[slots.of(t).astype(np.uint16).tobytes() for t in batch["text"]])


def _slots(stored_slots: bytes) -> np.ndarray:
    return np.frombuffer(stored_slots, np.uint16).astype(np.int64)


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A partition's sums of neighbours' index vectors, a row for each slot met."""
    index = index_vectors()
    total, count = np.zeros((SLOTS, DIMENSIONS), np.float32), np.zeros(SLOTS, np.int64)
    for batch in batches:
        for found in map(_slots, batch["slots"]):
            around = np.zeros((len(found), DIMENSIONS), np.float32)
            vectors = index[found]
            for k in range(1, NEIGHBOURS + 1):
                around[k:] += vectors[:-k]
                around[:-k] += vectors[k:]
            order = np.argsort(found, kind="stable")
            if len(order):
                begins = np.flatnonzero(np.r_[True, np.diff(found[order]) > 0])
                total[found[order][begins]] += np.add.reduceat(around[order], begins, axis=0)
                count += np.bincount(found, minlength=SLOTS)
    met = np.flatnonzero(count)
    yield pd.DataFrame({"slot": met, "n": count[met], **{f"v{i}": total[met, i] for i in range(DIMENSIONS)}})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all slots, learned from the ``slots`` of ``texts`` and followed by their index vectors."""
    columns = [f"v{i}" for i in range(DIMENSIONS)]
    schema = "slot long, n long, " + ", ".join(f"{c} float" for c in columns)
    summed = (texts.select("slots").mapInPandas(_contexts, schema).groupBy("slot")
              .agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    vectors[summed["slot"]] = summed[columns]
    common = vectors.sum(0) / max(np.abs(vectors).sum(), 1)
    vectors -= np.abs(vectors).sum(1, keepdims=True) * common  # what all words share says nothing
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return np.concatenate([vectors, index_vectors()], 1)


def pooled(found: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of the slots ``found`` in a text; zero for a text without words."""
    if not len(found):
        return np.zeros(vectors.shape[1], np.float32)
    return vectors[found].mean(0)


class Network:
    """Two layers, fitted by Adam on standardised inputs, with a temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = HIDDEN, steps: int = 1500, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = inputs.mean(0), inputs.std(0) + 1e-3
        x, apart = (inputs - self.mean) / self.scale, rng.random(len(inputs)) < 0.2
        fit_x, fit_y = x[~apart], labels[~apart]
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for t in range(1, steps + 1):
            at = rng.integers(0, len(fit_x), min(256, len(fit_x)))
            inner = np.tanh(fit_x[at] @ self.weights[0] + self.weights[1])
            error = (1 / (1 + np.exp(-(inner @ self.weights[2] + self.weights[3]))) - fit_y[at]) / len(at)
            back = error[:, None] * self.weights[2] * (1 - inner ** 2)
            slopes = [fit_x[at].T @ back + 1e-3 * self.weights[0], back.sum(0),
                      inner.T @ error + 1e-3 * self.weights[2], error.sum(keepdims=True)]
            for w, m, v, g in zip(self.weights, first, second, slopes, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g ** 2 - v)
                w -= 0.005 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        self.temperature = 1.0
        if apart.any():
            logits, truth = self.logits(inputs[apart]), labels[apart]
            self.temperature = min(np.geomspace(0.2, 10, 60), key=lambda s: np.logaddexp(
                0, np.where(truth == 1, -logits, logits) / s).mean())

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        inner = np.tanh((inputs - self.mean) / self.scale @ self.weights[0] + self.weights[1])
        return inner @ self.weights[2] + self.weights[3]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(inputs) / self.temperature))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3,
                  sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (the probability of label 1) and ``predicted`` (``score >= threshold``).

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; null rows are ignored). The word vectors need no
    labels and are learned from all documents. Labels of documents that aren't ``held_out`` teach the
    network, up to ``sample`` of them in the order of a hash. Without any label every score is 0.5.
    """
    docs = stored(docs.select("doc_id", "text", held_out.alias("held_out")).mapInPandas(
        _find_slots, "doc_id long, held_out boolean, slots binary"), "word-slots")
    known = labels.where("label is not null and doc_id is not null").dropDuplicates(["doc_id"])
    labelled = join_checked(docs.where("not held_out"), known, "doc_id").select("doc_id", "slots", "label")
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "vector": [pooled(_slots(s), vectors.value) for s in batch["slots"]]})

    # At most ``sample`` ids.
    chosen = known.join(docs.where("not held_out").select("doc_id"), "doc_id").orderBy(F.xxhash64("doc_id")).limit(sample)
    rows = labelled.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").mapInPandas(
        pool, "label int, vector array<float>").toPandas()
    network = docs.sparkSession.sparkContext.broadcast(
        Network(np.stack(rows["vector"]), rows["label"].to_numpy(np.float64)) if len(rows) else None)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inputs = np.stack([pooled(_slots(s), vectors.value) for s in batch["slots"]]) if len(batch) else None
            scores = network.value.probabilities(inputs) if network.value and len(batch) else 0.5
            yield batch[["doc_id", "held_out"]].assign(score=scores)

    return docs.mapInPandas(score, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
