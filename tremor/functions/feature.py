"""Field rules for flattening a feed feature."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tsunami_flag(value: Column) -> Column:
    """False when the flag is missing, null, false, 0 or empty; else true. Takes a number or its JSON text."""
    text = F.trim(value.cast("string"))
    return F.coalesce(~text.isin("", "false") & F.coalesce(text.try_cast("double") != 0, F.lit(True)), F.lit(False))


def coordinate(coords: Column, index: int) -> Column:
    """Element ``index`` of a [longitude, latitude, depth] list; null unless the
    list has exactly three elements."""
    return F.when(F.size(coords) == 3, F.get(coords, index))


def split_coordinates(coords: Column) -> dict[str, Column]:
    """Longitude first, then latitude and depth."""
    return {
        "longitude": coordinate(coords, 0),
        "latitude": coordinate(coords, 1),
        "depth_km": coordinate(coords, 2),
    }
