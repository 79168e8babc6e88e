"""Removal of repeated strings: every byte of a ``LENGTH``-byte string that occurred before.

All suffixes of a corpus are too many to sort: one row each is over 20 times the
input. So, as in blockwise suffix sorting, a sample of places stands for the rest.
It covers the texts: two equal strings of ``LENGTH`` bytes have a sampled place at
the same offset, here that of their ``SEED``-byte substring with the smallest
hash. Consecutive strings with the same smallest hash form a stretch.

1. Stretches are bucketed by that hash, and each bucket is sorted in turn. Of
   stretches that are equal as a whole, all strings but those of the first are
   repeated; their long ties are resolved by comparing the ranks (hashes) of the
   stretches instead of their bytes.
2. Different stretches of a bucket can still share strings, as at the edges of a copied
   passage. Strings fall into three zones, by how far ahead of the seed they start. All
   strings of a zone hold the same core around the seed, so only the strings of zones
   whose cores agree are compared one by one.
3. The repeated strings are cut out of the texts.

Each task sends only the first of equal stretches or strings to a bucket, so a text
with a great many copies puts at most one row for each task there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tremor.operators.copies import drop_copies
from tremor.operators.joins import join_checked
from tremor.session import ensure_checkpoint_dir

LENGTH = 100
SEED = 20
CORE_BITS = 21
BLOCK = 1 << 20  # bytes of text that are hashed at a time, unless one text has more

NO_ID = -(1 << 62)  # stands for a null id, which comes first

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class Hashes:
    """Hashes of any substring of a block of texts, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        powers, inverse = np.full(len(data) + 1, _BASE, np.uint64), np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * np.multiply.accumulate(powers)[:-1], out=self.sums[1:])

    def of(self, starts, ends) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(texts: list[bytes], length: int = LENGTH, seed: int = SEED):
    """The stretches of some texts: text number, first start, number of strings, how many of them lie in the
    first zone and in the first two, bucket, rank, whether a stretch may repeat a string within itself, and
    hashes of the three zones' cores, ``CORE_BITS`` each."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return None
    hashes = Hashes(data)
    at = np.arange(len(data) - seed + 1)
    value = hashes.of(at, at + seed)
    # The low bits hold the place, once ascending and once descending: where the two
    # minima differ, the smallest substring occurs twice.
    low = np.uint64(0xFFFF)
    place = at.astype(np.uint64) & low
    first = _sliding_minimum((value & ~low) | place, length - seed + 1)
    last = _sliding_minimum((value & ~low) | (low - place), length - seed + 1)
    bucket, twice = first & ~low, (first & low) != (low - (last & low))
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(bucket)]
    inside = at[:len(bucket)] + length <= ends[owner]
    change = np.r_[True, (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])]
    starts = np.flatnonzero(change & inside)
    if not len(starts):
        return None
    # A stretch ends where the next begins or where strings would leave the text.
    after = np.r_[np.flatnonzero(change), len(bucket)]
    stop = np.minimum(after[np.searchsorted(after, starts, "right")], ends[owner[starts]] - length + 1)
    rank = hashes.of(starts, stop + length - 1)
    doubled = np.r_[0, np.cumsum(twice)]
    begins = (ends - sizes)[owner[starts]]
    at_seed = starts + (((first[starts] & low).astype(np.int64) - starts) & 0xFFFF)
    # The seed can also return just as it leaves the strings, so that none holds it twice.
    again = (doubled[stop] > doubled[starts]) | (stop - 1 > at_seed)
    rest = length - seed
    near, far = rest // 3, rest - rest // 3
    zones = [np.clip(at_seed - ahead - starts, 0, stop - starts) for ahead in (far, near)]
    cores = np.zeros(len(starts), np.uint64)
    for left, right in ((far, 0), (near, rest - far), (0, rest - near)):
        left, right = at_seed - left, at_seed + seed + right
        fits = (left >= begins) & (right <= ends[owner[starts]])
        # A core that the text is too short for agrees with none but an equal stretch's.
        core = np.where(fits, hashes.of(np.maximum(left, 0), np.minimum(right, len(data))), rank)
        cores = (cores << np.uint64(CORE_BITS)) | (core >> np.uint64(64 - CORE_BITS))
    return owner[starts], starts - begins, stop - starts, zones, bucket[starts], rank, again, cores


def _blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batches in parts of about ``BLOCK`` bytes of text."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        begin, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text.as_buffer() or b"")
            if size >= BLOCK or i == len(texts) - 1:
                yield batch.slice(begin, i + 1 - begin), [t.as_py() or b"" for t in texts.slice(begin, i + 1 - begin)]
                begin, size = i + 1, 0


# ``span`` packs the first start and the number of strings. That of a sampled stretch has a bit between
# them, set if the stretch may repeat a string; if not, it has few strings, and the numbers
# of those in the first zone and in the first two stand before theirs.
PLACE = ["doc_id", "variant", "span"]
STRING_COLUMNS = ["bucket", "span", "doc_id", "variant", "repeats"]  # what differs from row to row stands together
_ROWS = "bucket long, rank long, cores long, doc_id long, variant long, span long, known boolean"
COUNT_BITS = 31
MAX_COUNT = (1 << COUNT_BITS) - 1
FEW_BITS = 10
MAX_FEW = (1 << FEW_BITS) - 1


def _first_of_equals(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """Of equal rows of a task, mark all but the first by place as ``known`` repeats, and spread those over the buckets."""
    rows = pd.concat(parts, ignore_index=True)
    again = rows.duplicated("rank", keep=False).to_numpy()
    equal = rows[again].sort_values(["rank", "bucket", *PLACE])
    again[equal.index] = equal.duplicated(["rank", "bucket"])
    rows["known"] = again
    rows.loc[again, "bucket"] = rows["rank"] ^ rows["doc_id"] * 0x9E3779B1 ^ rows["span"]
    return rows


def _batches(rows: pd.DataFrame) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 100_000):  # in the order of the texts, which compresses well
        yield pa.RecordBatch.from_pandas(rows.iloc[at:at + 100_000], preserve_index=False)


def _sample(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for part, texts in _blocks(batches):
            if (found := stretches(texts, length)) is not None:
                owner, start, strings, zones, bucket, rank, twice, cores = found
                few = (zones[0] << FEW_BITS | zones[1]) << FEW_BITS | strings
                strings = np.where(twice, strings | 1 << COUNT_BITS, few)
                parts.append(pd.DataFrame({
                    "bucket": bucket.view(np.int64), "rank": rank.view(np.int64), "cores": cores.view(np.int64),
                    "doc_id": part.column("doc_id").to_numpy()[owner], "variant": part.column("variant").to_numpy()[owner],
                    "span": start << COUNT_BITS + 1 | strings}))
        if parts:
            yield from _batches(_first_of_equals(parts))
    return run


def _strings(length: int):
    """A row for each string of the stretches in ``ranges``, with 0 ``repeats``, and one for each run of
    strings that are known to be repeats, with their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(_unpack(batch, i), np.uint8)
                starts, counts = _ranges(batch.column("ranges")[i])
                at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                rank = Hashes(data).of(at, at + length).view(np.int64)
                parts.append(pd.DataFrame({
                    "bucket": rank, "rank": rank, "doc_id": batch.column("doc_id")[i].as_py(),
                    "variant": batch.column("variant")[i].as_py(), "span": at}))
        if parts:
            rows = _first_of_equals(parts)
            known, place = rows["known"].to_numpy(), rows[PLACE].to_numpy()
            follows = known[1:] & known[:-1] & (place[1:] - place[:-1] == [0, 0, 1]).all(1)
            heads = np.flatnonzero(np.r_[True, ~follows])
            rows = rows.iloc[heads].assign(repeats=np.where(known[heads], np.diff(np.r_[heads, len(known)]), 0))
            yield from _batches(rows[STRING_COLUMNS])
    return run


def _ranges(packed: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    values = packed.values.to_numpy() if packed.is_valid else np.array([], np.int64)
    return values >> COUNT_BITS, values & MAX_COUNT


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, which then take less room in a shuffle."""
    for part, texts in _blocks(batches):
        packed = pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("variant"), pa.array([len(t) for t in texts], pa.int64()), packed],
            names=["doc_id", "variant", "n_bytes", "packed"])


def _unpack(batch: pa.RecordBatch, i: int) -> bytes:
    size = batch.column("n_bytes")[i].as_py()
    return pa.decompress(batch.column("packed")[i].as_py(), size, "zstd", asbytes=True) if size else b""


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for i in range(batch.num_rows):
                data = np.frombuffer(_unpack(batch, i), np.uint8)
                starts, counts = _ranges(batch.column("ranges")[i])
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + counts + length - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(data) else 0)
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def _sorted_bucket() -> WindowSpec:
    return Window.partitionBy("bucket").orderBy("rank", "known", *PLACE)


def _repeated() -> Column:
    """Whether a row equals an earlier one of its bucket."""
    return F.col("known") | F.coalesce(F.lag("rank").over(_sorted_bucket()) == F.col("rank"), F.lit(False))


def _alike(core: Column) -> Column:
    """Whether different stretches of a bucket agree on ``core``."""
    rows = Window.partitionBy("bucket", core)
    return F.min("rank").over(rows) != F.max("rank").over(rows)


def _bits(column: str, place: int, width: int) -> Column:
    """The ``place``-th field of ``width`` bits, counted from the lowest."""
    return F.shiftright(column, place * width).bitwiseAND(F.lit((1 << width) - 1))


def _to_compare(stretches: DataFrame) -> DataFrame:
    """Reduce ``span`` to the strings that a stretch may share with a different one of its bucket or repeat
    itself; for a ``repeated`` stretch, to all of them."""
    whole_bucket = _sorted_bucket().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    everything = F.col("repeated") | F.col("doubled")
    strings = F.when(F.col("twice"), _bits("span", 0, COUNT_BITS)).otherwise(_bits("span", 0, FEW_BITS))
    one, two = _bits("span", 2, FEW_BITS), _bits("span", 1, FEW_BITS)  # where the first two zones end
    first = F.when(everything | F.col("zone1"), 0).when(F.col("zone2"), one).otherwise(two)
    last = F.when(everything | F.col("zone3"), strings).when(F.col("zone2"), two).otherwise(one)
    return (stretches
            .withColumn("twice", _bits("span", COUNT_BITS, 1) == 1)
            .withColumns({"repeated": _repeated(), "doubled": F.max("twice").over(whole_bucket)})
            .withColumns({f"zone{3 - i}": _alike(_bits("cores", i, CORE_BITS)) for i in range(3)})
            .where("repeated or doubled or zone1 or zone2 or zone3")
            .withColumns({"first": first, "last": last}).where("first < last")
            .withColumn("span", F.shiftleft(F.shiftright("span", COUNT_BITS + 1) + F.col("first"), COUNT_BITS)
                        + F.col("last") - F.col("first")))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte out of ``text`` that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further ahead in the
    same one; strings never cross documents and are judged on the texts as given.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (the runs removed) and ``kept``, the bytes that
    stay. A null text is an empty one, a null id comes first, and rows that
    repeat both id and text count once.
    """
    if not 2 * SEED <= length <= MAX_FEW:
        raise ValueError(f"length must be from {2 * SEED} to {MAX_FEW}")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("variant", F.xxhash64("text"))
    texts = drop_copies(texts, ["doc_id", "variant"]).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    # The hash of the text tells documents apart that share an id; others need none.
    shared = texts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").checkpoint()
    texts = join_checked(texts, shared, "doc_id", "left").select(
        "doc_id", F.when(F.col("_n") > 1, F.col("variant")).otherwise(F.lit(0)).alias("variant"), "text")
    # Keys that can't be null need no filter, so both joins below read the same shuffled texts.
    packed = texts.mapInArrow(_pack, "doc_id long not null, variant long not null, n_bytes long, packed binary")
    key = ["doc_id", "variant"]

    sampled = texts.mapInArrow(_sample(length), _ROWS)
    judged = _to_compare(sampled).select(*key, "span", "repeated").checkpoint()
    compared = judged.where("not repeated").groupBy(*key).agg(F.collect_list("span").alias("ranges"))
    strings = packed.join(compared, key).mapInArrow(
        _strings(length), ", ".join(f"{c} long" for c in STRING_COLUMNS))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("repeats", *PLACE))
    strings = strings.withColumn("place", place).where("repeats > 0 or place > 1").select(
        *key, (F.shiftleft("span", COUNT_BITS) + F.greatest("repeats", F.lit(1))).alias("span"))
    gone = judged.where("repeated").select(*key, "span").union(strings).groupBy(*key).agg(F.collect_list("span").alias("ranges"))
    cut = packed.join(gone, key, "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def repeat_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``remove_repeats`` with a digest in place of the remaining bytes."""
    return remove_repeats(docs, length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
