"""Bit votes of hashed terms: the common core of the SimHash fingerprints.

A 64-bit hash is counted with 32 sums instead of 64: shifted right by ``i`` and
masked, it leaves bit ``i`` in the low half of a long and bit ``i + 32`` in the
high half, so one sum counts both. A half overflows beyond 2^31 votes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = 32
_PAIR = (1 << 32) | 1
_LOW = (1 << 32) - 1


def vote_sums(hash_: Column, name: str, weight: Column | None = None) -> list[Column]:
    """Aggregates that count, per bit, the (weighted) hashes in which it is set."""
    def lane(i: int) -> Column:
        pair = F.shiftrightunsigned(hash_, i).bitwiseAND(F.lit(_PAIR))
        return F.sum(pair if weight is None else pair * weight).alias(f"{name}_{i}")

    return [lane(i) for i in range(LANES)]


def majority(name: str, total: Column) -> Column:
    """The 64-bit fingerprint as a long: a bit is 1 if over half of ``total`` voted
    for it. Zero when there was no vote."""
    out = F.lit(0).cast("long")
    for i in range(LANES):
        pair = F.col(f"{name}_{i}")
        low, high = pair.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(pair, 32)
        for bit, votes in ((i, low), (i + 32, high)):
            value = 1 << bit if bit < 63 else -(1 << 63)
            out = out.bitwiseOR(F.when(votes * 2 > total, F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return out


def hex64(value: Column) -> Column:
    """16 lower-case hex digits of a long."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
