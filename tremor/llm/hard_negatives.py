"""Hard-negative mining: rows of another label that score nearly as high as an anchor's positives.

Scores are exact integer inner products, computed by the Four Russians' method. A
row's components are cut into bit planes, and the bits of eight components make a
byte. For each group of eight components an anchor has a table of its 256 subset
sums. A score is then one table lookup for each byte, added and shifted, and no
multiplication.

Anchors are a stated query set. They are taken in waves of bounded size, and each
wave is sent to all rows, which stay where they are; only the best rows of each
task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.llm.text import stored
from tremor.session import new_work_dir

WAVE = 4096  # about so many anchors are sent to the executors at once
ANCHORS = 256  # anchors whose tables are in use at a time: they stay in the processor's cache
ROWS = 2048  # rows scored at a time
PAIRS_PER_TASK = 30_000_000
NONE = -(1 << 62)


@dataclass(frozen=True)
class Layout:
    """How integer vectors lie in bytes: ``planes`` two's-complement bits for each of ``groups`` of eight components."""

    groups: int
    planes: int
    limit: int  # no component's magnitude exceeds it

    def pack(self, vectors: list[np.ndarray]) -> list[bytes]:
        whole = np.zeros((len(vectors), self.groups * 8), np.int64)
        for row, vector in zip(whole, vectors, strict=True):
            row[:len(vector)] = vector
        bits = (whole[:, None] >> np.arange(self.planes)[None, :, None]).astype(np.uint8) & 1
        return [row.tobytes() for row in np.packbits(bits, axis=2, bitorder="little")]

    def unpack(self, packed: list[bytes]) -> np.ndarray:
        """Plane by plane, the bytes of every row: an array of (planes, groups, rows)."""
        return np.ascontiguousarray(np.frombuffer(b"".join(packed), np.uint8).reshape(-1, self.planes, self.groups).transpose(1, 2, 0))

    def vectors(self, packed: list[bytes]) -> np.ndarray:
        bits = np.unpackbits(self.unpack(packed), axis=1, bitorder="little").astype(np.int64)
        weights = 1 << np.arange(self.planes)
        weights[-1] *= -1
        return np.tensordot(bits, weights, (0, 0)).T

    def subset_sums(self, anchors: np.ndarray) -> np.ndarray:
        """For each group and byte, the sum of the anchors' components whose bit is set: (groups, 256, anchors)."""
        sums = np.zeros((self.groups, 256, len(anchors)), np.int64)
        for bit in range(8):
            sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + anchors[:, bit::8].T[:, None]
        # The sums of one plane over all groups must fit as well.
        return sums.astype(np.int16 if 8 * self.groups * self.limit < 1 << 15 else np.int64)

    def scores(self, sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """The inner product of every row with every anchor, from the highest plane (the sign) down."""
        total = np.zeros((planes.shape[2], sums.shape[2]), np.int32 if 8 * self.groups * self.limit ** 2 < 1 << 30 else np.int64)
        for p in reversed(range(self.planes)):
            plane = sums[0][planes[p, 0]]
            for g in range(1, self.groups):
                plane += sums[g][planes[p, g]]
            total <<= 1
            if p == self.planes - 1:
                total -= plane
            else:
                total += plane
        return total


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component x as floor(scale * x). Rows with a null id, label, vector or
    component, or a component that isn't finite, are left out."""
    component = lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.transform("embedding", component).alias("vector"))


def packed_rows(vectors: DataFrame) -> tuple[DataFrame, Layout]:
    """``vec_id``, ``label`` and the bit planes of all rows, in stored form. Short vectors are filled up with zeros."""
    low, high, size = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector"))).first()
    limit = max(-(low or 0), (high or 0) + 1)
    layout = Layout(groups=max(1, -(-(size or 0) // 8)), planes=(limit - 1).bit_length() + 1, limit=limit)
    if 8 * layout.groups * limit ** 2 >= 1 << 62:
        raise ValueError(f"components of up to {limit} are too large for exact scores in 64 bits")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(planes=layout.pack(list(batch.pop("vector"))))

    return stored(vectors.mapInPandas(pack, "vec_id long, label string, planes binary"), "bit-planes"), layout


class Best:
    """The best rows seen so far for each of several searches, ties by smaller id."""

    def __init__(self, searches: int, count: int):
        self.scores = np.full((searches, count), NONE)
        self.ids = np.zeros((searches, count), np.int64)

    def add(self, searches: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores``: a row for each of ``searches`` and a column for each of ``ids``, NONE where a row doesn't qualify."""
        held, names = self.scores[searches], self.ids[searches]  # views
        n, count = held.shape
        least = np.maximum(held[:, -1], NONE + 1)
        if (held[:, -1] == NONE).any() and len(ids) > count:
            least = np.maximum(least, np.partition(scores, -count, axis=1)[:, -count])
        at, column = np.nonzero(scores >= least[:, None])
        if not len(at):
            return
        search = np.concatenate([at, np.repeat(np.arange(n), count)])
        score = np.concatenate([scores[at, column], held.ravel()])
        name = np.concatenate([ids[column], names.ravel()])
        order = np.lexsort((name, -score, search))
        search = search[order]
        place = np.arange(len(order)) - np.searchsorted(search, np.arange(n))[search]
        top = place < count
        held[search[top], place[top]] = score[order][top]
        names[search[top], place[top]] = name[order][top]


def _search(rows: DataFrame, layout: Layout, anchors: pd.DataFrame, count: int, same_label: bool,
            bounds: np.ndarray | None = None) -> DataFrame:
    """For each anchor and each of its ``bounds`` (lowest and highest score), the ``count`` best rows among
    those of the anchor's label, itself excluded, or of any other label: ``anchor``, ``bound``, ``vec_id``, ``score``, ``rank``."""
    n_bounds = 1 if bounds is None else bounds.shape[1]
    anchor_ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(object)
    vectors = layout.vectors(list(anchors["planes"]))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(len(anchors), count) for _ in range(n_bounds)]
        codes, _ = pd.factorize(labels)
        known = dict(zip(labels, codes, strict=True))
        blocks = [slice(a, min(a + ANCHORS, len(anchors))) for a in range(0, len(anchors), ANCHORS)]
        sums = [layout.subset_sums(vectors[block]) for block in blocks]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.iloc[start:start + ROWS].sort_values("vec_id", kind="stable")
                ids, label = part["vec_id"].to_numpy(), part["label"].map(known).fillna(-1).to_numpy(np.int64)
                planes = layout.unpack(list(part["planes"]))
                for block, tables in zip(blocks, sums, strict=True):
                    scores = layout.scores(tables, planes).T.astype(np.int64)
                    fits = (codes[block, None] == label) == same_label
                    if same_label:
                        fits &= anchor_ids[block, None] != ids
                    for b in range(n_bounds):
                        allowed = fits if bounds is None else fits & (scores >= bounds[block, b, :1]) & (scores <= bounds[block, b, 1:])
                        best[b].add(block, np.where(allowed, scores, NONE), ids)
        for b, found in enumerate(best):
            at, column = np.nonzero(found.scores != NONE)
            yield pd.DataFrame({"anchor": anchor_ids[at], "bound": b, "vec_id": found.ids[at, column], "score": found.scores[at, column]})

    found = rows.mapInPandas(scan, "anchor long, bound int, vec_id long, score long")
    order = Window.partitionBy("anchor", "bound").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels that
    score at least the first and at most the second of ``percent`` hundredths of the positive's score.

    ``rows``: ``vec_id``, ``label`` and ``embedding``; see :func:`integer_vectors` for those left out. ``is_anchor`` is a
    condition on ``vec_id`` and ``label``. Ties go to the smaller ``vec_id``; rows that repeat an id are rows of their own, but
    one is never a positive of an anchor with the same id, and only one of them is an anchor. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``: no row for an anchor without positives or a positive without negatives."""
    spark = rows.sparkSession
    packed, layout = packed_rows(integer_vectors(rows, scale))
    anchors = stored(packed.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "planes")).alias("_a"))
                     .select("vec_id", "_a.*"), "anchors")
    n_rows, path = packed.count(), new_work_dir(spark, "hard-negatives")
    waves = -(-anchors.count() // WAVE) or 1
    for wave in range(waves):  # dealt by a hash of distinct ids, so all are about as large
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(waves)) == wave).toPandas()
        spread = packed.repartition(max(1, -(-n_rows * len(chosen) // PAIRS_PER_TASK)))
        near = stored(_search(spread, layout, chosen, positives, same_label=True), "positives")
        bounds = np.full((len(chosen), positives, 2), [1, 0])  # holds no score
        place = {a: i for i, a in enumerate(chosen["vec_id"])}
        for r in near.select("anchor", "rank", "score").collect():
            bounds[place[r.anchor], r["rank"] - 1] = -(-percent[0] * r.score // 100), percent[1] * r.score // 100
        hard = _search(spread, layout, chosen, negatives, same_label=False, bounds=bounds)
        pairs = near.select("anchor", (F.col("rank") - 1).alias("bound"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        hard.join(pairs, ["anchor", "bound"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{path}/wave={wave}")
    return spark.read.parquet(path).drop("wave")
