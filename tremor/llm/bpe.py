"""Byte-level BPE: texts to token ids and back.

A text is split into pre-tokens, and each is looked up in two tiers. A minimal
perfect hash of the vocabulary finds those that are a single token. The others
are merged: their bytes form a linked list, and a heap yields the adjacent pair
of lowest rank until none is left, in O(n log n) for a pre-token of n bytes.
"""

from __future__ import annotations

import base64
import heapq
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters and numbers that Unicode got after version 16, which the vocabularies'
# tokenizers treat as symbols.
LATER = ("\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
         "\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
         "\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
         "\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6"
         "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2"
         "\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
         "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
         "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed"
         "\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
         "\U000323b0-\U00033479\U0003d000-\U0003fc3f")


def _class(kind: str) -> str:
    """The characters up to U+FFFF of a Unicode property, as ranges for ``re``."""
    plane = "".join(chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)
    ranges, runs = [], regex.findall(rf"(?V1)[{kind}--[{LATER}]]+", plane)
    for run in runs:  # a run may cross the gap of the surrogates
        parts = [run] if ord(run[-1]) - ord(run[0]) == len(run) - 1 else list(run)
        ranges += [f"\\u{ord(p[0]):04x}-\\u{ord(p[-1]):04x}" for p in parts]
    return "".join(ranges)


def _with_classes(letter: str, number: str, space: str) -> str:
    """PATTERN with the insides of its character classes given."""
    return (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+")


# ``re`` is several times faster than ``regex``, but slow with classes beyond U+FFFF.
SPLIT = re.compile(_with_classes(_class(r"\p{L}"), _class(r"\p{N}"), _class(r"\s")))
SPLIT_WIDE = regex.compile("(?V1)" + _with_classes(rf"\p{{L}}--[{LATER}]", rf"\p{{N}}--[{LATER}]", r"\s")
                           .replace(rf"[^\s\p{{L}}--[{LATER}]\p{{N}}--[{LATER}]]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{LATER}])"))


def split(text: str) -> list[str]:
    """The matches of PATTERN, which cover the text."""
    wide = not text.isascii() and len(text.encode("utf-16-le")) > 2 * len(text)
    return (SPLIT_WIDE if wide else SPLIT).findall(text)


class Known(dict):
    """Ids of the pre-tokens met so far, as bytes; new ones are encoded when they are asked for."""

    def __init__(self, encode_piece):
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encode_piece(piece)
        return ids


REMEMBERED = 200_000  # pre-tokens whose ids a task keeps at hand


class PerfectHash:
    """A minimal perfect hash by displacement: n keys take n slots, one each.

    Keys fall into buckets; each bucket of several keys gets the first seed that
    sends them to free slots, and single keys take the slots that are left."""

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        buckets: dict[int, list[int]] = {}
        for i, key in enumerate(keys):
            buckets.setdefault(xxhash.xxh64_intdigest(key) % self.size, []).append(i)
        self.seeds = np.zeros(self.size, np.int64)
        self.keys: list[bytes] = [b""] * self.size
        self.order = np.full(self.size, -1, np.int64)  # which key sits in a slot
        for bucket, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                break
            seed, slots = 0, []
            while len(set(slots)) < len(members) or (self.order[slots] >= 0).any():
                seed += 1
                slots = [xxhash.xxh64_intdigest(keys[i], seed) % self.size for i in members]
            self.seeds[bucket] = seed
            self.order[slots] = members
        free = iter(np.flatnonzero(self.order < 0).tolist())
        for bucket, members in buckets.items():
            if len(members) == 1:
                slot = next(free)
                self.seeds[bucket], self.order[slot] = -slot - 1, members[0]
        self.keys = [keys[i] for i in self.order]

    def find(self, key: bytes) -> int:
        """The number of ``key`` in the list given, or -1."""
        seed = int(self.seeds[xxhash.xxh64_intdigest(key) % self.size])
        slot = -seed - 1 if seed < 0 else xxhash.xxh64_intdigest(key, seed) % self.size
        return int(self.order[slot]) if self.keys[slot] == key else -1


class Tokenizer:
    """Encodes and decodes with a vocabulary of token bytes in order of rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.vocabulary = PerfectHash(tokens)
        self.ranks = {token: i for i, token in enumerate(tokens)}
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    @classmethod
    def from_rank_file(cls, spark, path: str) -> Tokenizer:
        """Read a file of lines "base64-token rank", ranks 0, 1, 2 and so on."""
        lines = [r.value.split() for r in spark.read.text(path).collect() if r.value]
        ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
        if [r for r, _ in ranks] != list(range(len(ranks))):
            raise ValueError(f"the ranks in {path} are not 0, 1, 2, ...")
        return cls([token for _, token in ranks])

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself. A node of the linked list is the place where
        its bytes start; ``after`` of a node that was merged away lies beyond the end."""
        rank, n = self.ranks.get, len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            j = after[i]
            if j >= n or after[j] != end:  # this pair has changed since
                continue
            after[i], after[j], h = end, n + 1, before[i]
            if end < n:
                before[end] = i
                if (r := rank(piece[i:after[end]])) is not None:
                    heapq.heappush(heap, (r, i, after[end]))
            if h >= 0 and (r := rank(piece[h:end])) is not None:
                heapq.heappush(heap, (r, h, end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def encode_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.vocabulary.find(raw)
        ids = (whole,) if whole >= 0 else self.merge(raw)
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str, known: Known | None = None) -> np.ndarray:
        """Token ids of ``text``; ``known`` carries pre-tokens from one text to the next."""
        known = Known(self.encode_piece) if known is None else known
        return np.frombuffer(b"".join(map(known.__getitem__, split(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self.offsets[ids] - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ids) else 0)
        return self.bytes[at].tobytes()


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [values], names=[*names, name])


def _schema(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema if f.name != name] + [T.StructField(name, kind)])


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text`` (an array of int; empty for null and empty texts)."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known(shared.value.encode_piece)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # so that a stretch of long texts fits in memory
                part = batch.slice(at, 256)
                ids = []
                for value in part.column(text):
                    if len(known) > REMEMBERED:
                        known.clear()
                    ids.append(shared.value.encode(value.as_py() or "", known))
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield _with_column(part, "ids", pa.ListArray.from_arrays(offsets, np.concatenate(ids)))

    return docs.mapInArrow(run, _schema(docs, "ids", T.ArrayType(T.IntegerType())))


def decode(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``rows`` with ``decoded``, the bytes that ``ids`` stand for."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [shared.value.decode(v.values.to_numpy() if v.is_valid else np.array([], np.int32))
                         for v in part.column("ids")]
                yield _with_column(part, "decoded", pa.array(texts, pa.binary()))

    return rows.mapInArrow(run, _schema(rows, "decoded", T.BinaryType()))


def token_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id``, the number of tokens, and digests of the ids and of the bytes they decode to."""
    encoded = encode(docs.select("doc_id", "text"), tokenizer).drop("text")
    rows = decode(encoded, tokenizer)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
