"""Map and tile attributes: magnitude bands, colours, marker sizes, text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude bands, strongest first: (lower bound, name, RGBA). A band includes
# its lower bound; everything below 4, negatives included, is green.
BANDS = [
    (7.0, "purple", (190, 0, 245, 240)),
    (6.0, "red", (215, 20, 20, 235)),
    (5.0, "orange", (255, 115, 0, 225)),
    (4.0, "yellow", (250, 205, 0, 210)),
]
BELOW_BANDS = ("green", (50, 205, 110, 195))
# Null or NaN magnitude.
UNKNOWN_BAND = ("grey", (100, 120, 145, 140))

# Marker radius in metres: max(MIN_RADIUS_M, RADIUS_PER_MAG2 x magnitude^2);
# the glow ring is GLOW_SCALE times wider and drawn with alpha GLOW_ALPHA.
MIN_RADIUS_M = 35_000.0
RADIUS_PER_MAG2 = 7_000.0
GLOW_SCALE = 2.4
GLOW_ALPHA = 28


def _band_struct(name: str, rgba: tuple[int, int, int, int]) -> Column:
    r, g, b, a = rgba
    return F.struct(
        F.lit(name).alias("band"),
        F.lit(r).alias("color_r"), F.lit(g).alias("color_g"),
        F.lit(b).alias("color_b"), F.lit(a).alias("color_a"),
    )


def magnitude_band(mag: Column) -> Column:
    """Struct of band name and RGBA colour. Null and NaN are tested first,
    because NaN compares above every number in Spark."""
    expr = F.when(mag.isNull() | F.isnan(mag), _band_struct(*UNKNOWN_BAND))
    for lower, name, rgba in BANDS:
        expr = expr.when(mag >= F.lit(lower), _band_struct(name, rgba))
    return expr.otherwise(_band_struct(*BELOW_BANDS))


def marker_radius(mag: Column) -> Column:
    """Marker radius in metres; the minimum for a null or NaN magnitude."""
    return F.when(mag.isNull() | F.isnan(mag), F.lit(MIN_RADIUS_M)).otherwise(
        F.greatest(F.lit(MIN_RADIUS_M), mag * mag * F.lit(RADIUS_PER_MAG2)))


def glow_radius(radius: Column) -> Column:
    return radius * F.lit(GLOW_SCALE)


def glow_color(color: Column) -> Column:
    """The band colour (an RGBA array) with the glow alpha."""
    return F.concat(F.slice(color, 1, 3), F.array(F.lit(GLOW_ALPHA)))


def _fixed(value: Column, pattern: str) -> Column:
    # DecimalFormat pattern: rounds the exact binary value, ties to even, no grouping.
    return F.call_function("format_number", value, F.lit(pattern))


def count_label(n: Column) -> Column:
    """Count with a comma between groups of three digits ('12,345')."""
    return F.format_number(n, 0)


def magnitude_label(mag: Column, decimals: int) -> Column:
    """'M ' and the magnitude with the given decimals; null stays null."""
    return F.concat(F.lit("M "), _fixed(mag, "0." + "0" * decimals))


def depth_label(depth: Column) -> Column:
    """Depth with one decimal and ' km'; null stays null."""
    return F.concat(_fixed(depth, "0.0"), F.lit(" km"))
