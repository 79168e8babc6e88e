"""Swarm grid: the cell size from a radius and the cell of a coordinate.

A swarm cell is a square of ``grid`` degrees. The index of a coordinate is
``coordinate / grid`` rounded to 10 decimal places and then to an integer with
halves away from zero, so 2.925 / 0.45 (6.499999999999999 in doubles) lands in
cell 7. Centres are ``index x grid`` computed in decimal and returned as doubles
(13 x 0.45 is 5.85, not 5.8500000000000005). Nothing wraps at +-180 degrees.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

KM_PER_DEGREE = 111
EARTH_RADIUS_KM = 6371.0


def grid_size(radius_km: float) -> float:
    """Cell size in degrees: ``radius_km / 111`` rounded to 3 decimals (50 km -> 0.45)."""
    return float(grid_size_decimal(radius_km))


def grid_size_decimal(radius_km: float) -> Decimal:
    """The cell size as an exact decimal with 3 places."""
    exact = Decimal(repr(float(radius_km))) / Decimal(KM_PER_DEGREE)
    return exact.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


def grid_size_col(radius_km: Column) -> Column:
    """Column form of :func:`grid_size`, as ``decimal(10,3)``."""
    return F.round(radius_km.cast("decimal(20,6)") / F.lit(KM_PER_DEGREE), 3).cast("decimal(10,3)")


# Quotients and centres of real coordinates fit 18 digits (|coordinate / grid| < 10^8
# for any grid of at least 0.001 degree), so they stay on Spark's 64-bit decimal path;
# larger ones are computed as doubles.
_QUOTIENT = "decimal(18,10)"
_INDEX = "decimal(9,0)"
_GRID = "decimal(8,3)"


# Only a quotient this close to a half can be moved across it by the
# 10-decimal step; elsewhere rounding the double half away from zero agrees.
_NEAR_HALF = 1e-6


def round_half_away(value: Column) -> Column:
    """Double rounded to an integer (as a double), halves away from zero."""
    return F.signum(value) * F.floor(F.abs(value) + F.lit(0.5))


def near_half(value: Column) -> Column:
    a = F.abs(value)
    return F.abs(a - F.floor(a) - F.lit(0.5)) < F.lit(_NEAR_HALF)


def cell_index(coord: Column, grid: Column | float) -> Column:
    """Cell index of a coordinate for a grid size in degrees (a double or decimal).

    The exact rule (quotient to 10 decimals, then to an integer, halves away
    from zero) is evaluated in decimal only for quotients near a half; other
    rows take the equivalent double rounding, which keeps the common path
    free of decimal arithmetic.
    """
    grid_col = grid if isinstance(grid, Column) else F.lit(float(grid))
    q = coord / grid_col.cast("double")
    exact = F.round(q.try_cast(_QUOTIENT), 0)
    index = F.when(near_half(q), F.coalesce(exact.cast("double"), round_half_away(q))).otherwise(round_half_away(q))
    return index.try_cast("long")


def cell_centre(index: Column, grid: Column | float) -> Column:
    """Centre of a cell, ``index x grid`` in exact decimal, as a double."""
    grid_dec = grid if isinstance(grid, Column) else F.lit(str(grid_size_decimal_of(grid)))
    exact = (index.try_cast(_INDEX) * grid_dec.cast(_GRID)).cast("double")
    return F.coalesce(exact, index.cast("double") * grid_dec.cast("double"))


def grid_size_decimal_of(grid: float) -> Decimal:
    """A grid size given in degrees, as the 3-place decimal it stands for."""
    return Decimal(repr(float(grid))).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


def unit_vector(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """The point on a sphere of radius 1, seen from its centre."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance over the ground between two positions in degrees (haversine, precise for close ones)."""
    half_lat, half_lon = (F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b)))
    h = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * F.lit(2 * EARTH_RADIUS_KM)
