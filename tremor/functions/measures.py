"""Exact swarm statistics.

Magnitudes are first rounded to 6 decimals and held as whole micro-units
(``magnitude x 10^6`` as an integer), so sums and means are exact. Results are
rounded to one decimal with halves away from zero; durations are whole minutes
with halves up (150 s gives 3).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000
MICROS_PER_MINUTE = 60_000_000


def int_div(a: Column, b: Column) -> Column:
    """Integral division (truncating), exact for longs and decimals."""
    return F.call_function("div", a, b)


def magnitude_micros(m: Column) -> Column:
    """Magnitude rounded to 6 decimals, in whole micro-units, exact.

    The decimal rule (6 decimals, halves away from zero) is evaluated only
    when ``m x 10^6`` lies near a half; elsewhere rounding the double agrees. It
    holds magnitudes below 10^4, beyond which doubles are too coarse for it to matter.
    """
    scaled = m * F.lit(float(MICRO))
    a = F.abs(scaled)
    near = F.abs(a - F.floor(a) - F.lit(0.5)) < F.lit(1e-3)
    exact = (m.try_cast("decimal(10,6)") * F.lit(MICRO).cast("decimal(7,0)")).cast("double")
    fast = F.signum(scaled) * F.floor(a + F.lit(0.5))
    out = F.when(F.isnan(m), F.lit(None)).when(near, F.coalesce(exact, fast)).otherwise(fast)
    return out.try_cast("long")


def round_tenths(value: Column) -> Column:
    """A decimal rounded to one place with halves away from zero, as a double."""
    return F.round(value, 1).cast("double")


def max_tenths(max_micros: Column) -> Column:
    """Maximum magnitude from its micro-units, to one decimal, halves away from zero."""
    return round_tenths(max_micros.cast("decimal(20,0)") / F.lit(MICRO))


def mean_tenths(sum_micros: Column, count: Column) -> Column:
    """Mean magnitude from an exact micro-unit sum and a count, to one decimal.

    ``tenths = sign(s) * ((2|s| + c * 10^5) div (2c * 10^5))`` is the mean
    ``s / (c * 10^6)`` rounded to tenths with halves away from zero, in integers.
    """
    s = sum_micros.cast("decimal(38,0)")
    half = count.cast("decimal(38,0)") * F.lit(MICRO // 10)
    tenths = F.signum(s).cast("long") * int_div(F.abs(s) * 2 + half, half * 2)
    return (tenths.cast("decimal(20,0)") / F.lit(10)).cast("double")


def duration_minutes(first: Column, last: Column) -> Column:
    """Span between two timestamps in whole minutes, halves up."""
    span = F.unix_micros(last) - F.unix_micros(first)
    return int_div(span + F.lit(MICROS_PER_MINUTE // 2), F.lit(MICROS_PER_MINUTE))
