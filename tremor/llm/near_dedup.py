"""Near-duplicate groups by SimHash, with links found in vantage-point trees.

Fingerprints link when at most ``max_bits`` of their 64 bits differ; the
components of those links are the groups. The search for links is exact and
goes in two steps.

1. Shards. Random fingerprints lie about 32 bits from any vantage point, give or
   take 4, so with a radius of 3 a tree over all of them could prune hardly
   anything. The bits are therefore cut into ``max_bits + 2`` blocks first: linked
   fingerprints agree in at least two whole blocks, so each pair of blocks
   deals all fingerprints into shards, and every link lies inside some shard.
2. Trees. Within a shard a vantage point splits the fingerprints by their
   Hamming distance to it. By the triangle inequality only those within
   ``max_bits`` of the cut can have links across it, and these go to both sides.

A shard returns the edges of a spanning forest, not all pairs, so a group of n
near copies yields n - 1 edges a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.text import document_key, lower_ascii, one_row_each, stored, words
from tremor.llm.votes import hex64, majority, vote_sums
from tremor.operators.graph import components

SHINGLE_WORDS = 3
MAX_BITS = 3
LEAF = 512  # fingerprints of a tree's leaf, which are compared directly


def shingles(text: Column, length: int) -> Column:
    """Runs of ``length`` words joined by a space, repeats included; a shorter text is one shingle."""
    def of(found: Column) -> Column:
        runs = F.transform(found, lambda w, i: F.concat_ws(" ", w, *[F.get(found, i + k) for k in range(1, length)]))
        n = F.size(found)
        return (F.when(n >= length, F.slice(runs, 1, F.greatest(n - (length - 1), F.lit(0))))
                .when(n > 0, F.array(F.array_join(found, " "))))

    # Handed to a function of its own, the array of words is made once for a text.
    return F.get(F.transform(F.array(words(lower_ascii(text))), of), F.lit(0))


def simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``row``, ``doc_id`` and ``fingerprint`` (a long) of every document.

    A bit is 1 if it is set in over half of the shingles' hashes. A null or empty
    text, or one of white space, has fingerprint zero.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    terms = rows.select("row", "doc_id", F.explode_outer(shingles(F.col("text"), shingle_words)).alias("_term"))
    hashed = terms.select("row", "doc_id", F.when(F.col("_term").isNotNull(), F.xxhash64("_term")).alias("_hash"))
    votes = hashed.groupBy("row", "doc_id").agg(F.count("_hash").alias("_total"), *vote_sums(F.col("_hash"), "_v"))
    zero = F.lit(0).cast("long")
    return votes.select("row", "doc_id", F.when(F.col("_total") > 0, majority("_v", F.col("_total")))
                        .otherwise(zero).alias("fingerprint"))


def shard_masks(max_bits: int) -> list[int]:
    """A mask for each pair of ``max_bits + 2`` blocks, as signed longs."""
    count = max_bits + 2
    blocks = [sum(1 << b for b in range(i, 64, count)) for i in range(count)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(points: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect the linked ``points`` of a leaf: each point that is reached hangs
    on the one it was reached from."""
    edges, rest = [], points
    while len(rest):
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            center, reached = reached[-1], reached[:-1]
            near = np.bitwise_count(rest ^ center) <= max_bits
            if near.any():
                found = rest[near]
                edges.append((np.full(len(found), center), found))
                reached, rest = np.concatenate([reached, found]), rest[~near]
    return edges


def tree_edges(points: np.ndarray, max_bits: int, leaf: int = LEAF) -> list[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect all linked ``points`` (distinct unsigned longs), by a vantage-point tree."""
    edges, open_ = [], [points]
    while open_:
        shard = open_.pop()
        if len(shard) > leaf:
            distance = np.bitwise_count(shard ^ shard[0]).astype(np.int16)
            cut = int(np.median(distance))
            inner, outer = shard[distance <= cut + max_bits], shard[distance > cut]
            if max(len(inner), len(outer)) < 0.9 * len(shard):
                open_ += [inner, outer]
                continue
        edges += _forest(shard, max_bits)
    return edges


def _link_shards(max_bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by shard; a shard that may go on in the next batch waits for it."""
        held = pd.DataFrame({"mask": np.array([], np.int32), "shard": np.array([], np.int64),
                             "fingerprint": np.array([], np.int64)})

        def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            mask, shard = rows["mask"].to_numpy(), rows["shard"].to_numpy()
            points = rows["fingerprint"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, (shard[1:] != shard[:-1]) | (mask[1:] != mask[:-1])])
            sizes = np.diff(np.r_[starts, len(rows)])
            edges = []
            # Pairs are compared for all shards at once; larger shards take a tree.
            pairs = starts[sizes == 2]
            near = np.bitwise_count(points[pairs] ^ points[pairs + 1]) <= max_bits
            edges.append((points[pairs][near], points[pairs + 1][near]))
            for at, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                edges += tree_edges(points[at:at + size], max_bits)
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*edges, strict=True))
            if len(a):
                yield pd.DataFrame({"a": a, "b": b})

        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            if not len(rows):
                continue
            last = (rows["shard"] == rows["shard"].iat[-1]) & (rows["mask"] == rows["mask"].iat[-1])
            held = rows[last]
            if not last.all():
                yield from links(rows[~last].reset_index(drop=True))
        if len(held):
            yield from links(held.reset_index(drop=True))
    return run


def fingerprint_edges(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` whose components are those of all links between the distinct ``fingerprint``s."""
    masks = shard_masks(max_bits)
    dealt = (fingerprints.select("fingerprint").distinct()
             .select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask", "_bits"))
             .select("mask", F.col("fingerprint").bitwiseAND(F.col("_bits")).alias("shard"), "fingerprint"))
    return (dealt.repartition("mask", "shard").sortWithinPartitions("mask", "shard")
            .mapInPandas(_link_shards(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` that can be
    reached over links, for every row of ``docs``; a null id is never the smallest unless alone."""
    prints = stored(simhash(docs, shingle_words), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(fingerprint_edges(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id (null ids last); all columns unchanged.
    Other texts stay even if they share a dropped document's id."""
    found = near_duplicates(docs.select(document_key().alias("doc_id"), "text"), shingle_words, max_bits)
    return one_row_each(docs, found.select(F.col("doc_id").alias("key"), (F.col("doc_id") == F.col("component_id")).alias("kept")))
