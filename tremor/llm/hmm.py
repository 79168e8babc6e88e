"""A hidden Markov language model over words, trained by Baum-Welch.

States emit word classes. Each of the ``CLASSES`` most frequent training words is
a class of its own; a rarer word belongs to the class of its ending, and has a
share of it by its count. So the model that travels to the executors is
bounded, while every distinct word of the corpus keeps its own probability:

    P(text) = P(classes of its words; forward recursion) * product of P(word | class)

The second factor doesn't depend on the order of words, so it is a join with the
table of word counts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.text import lower_ascii, stored, words

END = " "  # the end of a text, which is counted like a word; no word has a space
CLASSES = 32_768
ENDINGS = 1_024
STATES = 8
ROUNDS = 5
SPAN = 128  # words of the stretches that training cuts texts into
TOKEN_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")


def is_held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the checksum of the id as text leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` in the texts of ``docs``, with one ``END`` for each text."""
    found = F.concat(words(lower_ascii(F.coalesce("text", F.lit("")))), F.array(F.lit(END)))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def ending_class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def ending_class_column(word: Column) -> Column:
    """``ending_class`` of a string column."""
    raw = F.encode(word, "UTF-8")
    return (F.crc32(F.substring(raw, -3, 3)) % ENDINGS).cast("int")


def _classify(frequent: dict[bytes, int], logs: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.iloc[at:at + 500]
                out = []
                for text in batch["text"]:
                    found = [*TOKEN_BYTES.findall((text or "").encode().lower()), END.encode()]
                    classes = [frequent.get(w, -1) for w in found]
                    ids = np.array(classes, np.int32)
                    rare = [w for w, c in zip(found, classes, strict=True) if c < 0]
                    known = ids[ids >= 0]
                    ids[ids < 0] = [len(logs) + ending_class(w) for w in rare]
                    times = Counter(rare)
                    out.append((ids, [w.decode() for w in times], list(times.values()), len(known), float(logs[known].sum())))
                frame = batch[["row", "doc_id", "held_out"]].reset_index(drop=True)
                yield frame.assign(**dict(zip(("classes", "rare", "times", "n_frequent", "frequent_score"),
                                              map(list, zip(*out, strict=True)), strict=True)))
    return run


class Model:
    """Start and transition probabilities, and for each class its probability in each state."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def initial(cls, counts: np.ndarray, states: int = STATES, seed: int = 7) -> Model:
        """Every state gets the class frequencies, bent at random so that training can tell states apart."""
        bent = (counts[:, None] + 1.0) * np.exp(np.random.default_rng(seed).normal(0, 1, (len(counts), states)))
        move = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
        return cls(np.full(states, 1 / states), move, bent / bent.sum(0))

    def log_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """log10 P of each sequence by the scaled forward recursion, all sequences step by step together."""
        lengths = np.array([len(s) for s in sequences])
        order = np.argsort(-lengths, kind="stable")
        lengths, data = lengths[order], np.concatenate([sequences[i] for i in order])
        offsets, total = np.cumsum(lengths) - lengths, np.zeros(len(lengths))
        alpha, active = np.repeat(self.start[None], len(lengths), 0), len(lengths)
        for t in range(lengths[0]):
            while lengths[active - 1] <= t:
                active -= 1
            alpha = (alpha[:active] @ self.move if t else alpha[:active]) * self.emit[data[offsets[:active] + t]]
            scale = alpha.sum(1)
            alpha /= scale[:, None]
            total[:active] += np.log10(scale)
        out = np.empty(len(lengths))
        out[order] = total
        return out

    def expected_counts(self, spans: np.ndarray, lengths: np.ndarray, starts: np.ndarray):
        """Baum-Welch counts of spans (a row each, padded): starts, moves and emissions."""
        n, steps, k = *spans.shape, len(self.start)
        seen = np.arange(steps)[None] < lengths[:, None]
        emit = np.where(seen[..., None], self.emit[spans], 1.0)
        alpha, scale = np.empty((steps, n, k)), np.empty((steps, n, 1))
        now = np.where(starts[:, None], self.start, 1 / k) * emit[:, 0]
        for t in range(steps):
            if t:
                now = (now @ self.move) * emit[:, t]
            scale[t] = now.sum(1, keepdims=True)
            now = alpha[t] = now / scale[t]
        beta, moves = np.ones((n, k)), np.zeros((k, k))
        for t in range(steps - 1, 0, -1):
            alpha_t, ahead = alpha[t - 1], emit[:, t] * beta / scale[t]
            moves += (alpha_t * seen[:, t, None]).T @ ahead
            alpha[t] *= beta
            beta = ahead @ self.move.T
        alpha[0] *= beta
        weight = alpha.transpose(1, 0, 2)
        weight = weight / weight.sum(2, keepdims=True)
        flat, mass = spans[seen], weight[seen]
        emissions = np.stack([np.bincount(flat, mass[:, j], len(self.emit)) for j in range(k)], 1)
        return weight[starts, 0].sum(0), moves * self.move, emissions


def _count(model: Model):
    """Expected counts of a partition: a row for each class met, and rows -1 (starts) and -2 - i (moves from i)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(model.start)
        total = [np.zeros(k), np.zeros((k, k)), np.zeros(model.emit.shape)]
        for batch in batches:
            spans = [(ids[at:at + SPAN], at == 0) for ids in batch["classes"] for at in range(0, len(ids), SPAN)]
            for at in range(0, len(spans), 2000):
                part = spans[at:at + 2000]
                lengths = np.array([len(s) for s, _ in part])
                padded = np.zeros((len(part), lengths.max()), np.int64)
                padded[np.arange(padded.shape[1])[None] < lengths[:, None]] = np.concatenate([s for s, _ in part])
                for sums, more in zip(total, model.expected_counts(
                        padded, lengths, np.array([first for _, first in part])), strict=True):
                    sums += more
        met = np.flatnonzero(total[2].sum(1))
        keys = np.concatenate([[-1], -2 - np.arange(k), met])
        rows = np.concatenate([total[0][None], total[1], total[2][met]])
        yield pd.DataFrame({"key": keys, **{f"s{j}": rows[:, j].astype(np.float32) for j in range(k)}})
    return run


def train(sequences: DataFrame, counts: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over the ``classes`` arrays of all ``sequences``; ``counts`` are the class frequencies.

    Each round adds up the partitions' expected counts; the driver gets their sum, a
    row for each class. Without sequences the initial model is returned.
    """
    model = Model.initial(counts, states)
    share = (counts + 1.0) / (counts + 1.0).sum()
    columns = [f"s{j}" for j in range(states)]
    schema = "key long, " + ", ".join(f"{c} float" for c in columns)
    for _ in range(rounds):
        summed = (sequences.select("classes").mapInPandas(_count(model), schema)
                  .groupBy("key").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
        keys, rows = summed["key"].to_numpy(), summed[columns].to_numpy()
        moves, emissions = np.zeros((states, states)), np.zeros(model.emit.shape)
        start = rows[keys == -1].sum(0)
        from_state = keys < -1
        moves[-2 - keys[from_state]] = rows[from_state]
        emissions[keys[keys >= 0]] = rows[keys >= 0]
        # A little of the overall frequencies keeps every class possible in every state.
        emissions += share[:, None] * (0.001 * emissions.sum(0) + 1)
        start, moves = start + 1, moves + 1
        model = Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emissions / emissions.sum(0))
    return model


def score_documents(docs: DataFrame, held_out: Column, classes: int = CLASSES, states: int = STATES,
                    rounds: int = ROUNDS) -> DataFrame:
    """Train on the documents that aren't ``held_out`` and score them all.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those met in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word frequencies) and
    ``score`` (that of the model). A null text counts as empty: its score is that of an end.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", held_out.alias("held_out"))
    counts = stored(word_counts(docs.where("not held_out")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    log_all = float(np.log10(tokens + distinct + 1))
    top = counts.orderBy(F.desc(F.col("word") == END), F.desc("n"), "word").limit(classes).toPandas()
    frequent = {w.encode(): i for i, w in enumerate(top["word"])}
    logs = np.log10(top["n"].to_numpy(np.float64) + 1) - log_all

    sequences = stored(docs.mapInPandas(
        _classify(frequent, logs),
        "row long, doc_id long, held_out boolean, classes array<int>, rare array<string>, times array<int>, "
        "n_frequent long, frequent_score double"), "word-classes")

    # Rare words: the count of each, and how often their class occurs.
    # Those of the model are at most ``classes`` rows.
    kept = F.broadcast(docs.sparkSession.createDataFrame([(w,) for w in top["word"]], "word string"))
    rare_counts = counts.join(kept, "word", "left_anti").select("word", "n", ending_class_column(F.col("word")).alias("ending"))
    sizes = rare_counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("mass"), F.sum("n").alias("n")).toPandas()
    mass, seen = np.ones(ENDINGS), np.zeros(ENDINGS)
    mass[sizes["ending"]] += sizes["mass"]  # the 1 is left for words that training didn't meet
    seen[sizes["ending"]] = sizes["n"]
    model = train(sequences.where("not held_out"), np.concatenate([top["n"].to_numpy(np.float64), seen]), states, rounds)

    class_mass = F.get(F.array(*[F.lit(float(m)) for m in mass]), ending_class_column(F.col("word")))
    met = sequences.select("row", F.inline(F.arrays_zip("rare", "times"))).withColumnRenamed("rare", "word")
    rare = (met.join(rare_counts.select("word", "n"), "word", "left")
            .select("row", "times", "n", F.log10(F.coalesce("n", F.lit(0)) + 1.0).alias("log"), class_mass.alias("mass"))
            .groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
                                F.sum(F.col("times") * (F.col("log") - log_all)).alias("rare_base"),
                                F.sum(F.col("times") * (F.col("log") - F.log10("mass"))).alias("rare_score")))

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="classes").assign(
                n_tokens=batch["classes"].map(len), chain=shared.value.log_likelihoods(list(batch["classes"])))

    scored = sequences.select("row", "doc_id", "held_out", "n_frequent", "frequent_score", "classes").mapInPandas(
        forward, "row long, doc_id long, held_out boolean, n_frequent long, frequent_score double, "
                 "n_tokens long, chain double")
    n_rare, rare_base, rare_score = (F.coalesce(c, F.lit(0)) for c in ("n_rare", "rare_base", "rare_score"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + n_rare).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + rare_base).alias("base_score"),
        (F.col("chain") + rare_score).alias("score"))
