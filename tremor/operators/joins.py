"""Joins whose broadcast side is size-checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.config import BROADCAST_ROW_LIMIT


def join_checked(
    big: DataFrame, small: DataFrame, on, how: str = "inner", row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join, broadcasting ``small`` only when it has at most ``row_limit`` rows.

    The count runs a job on ``small``; persist it first when it is expensive.
    Beyond the limit the join is left to the planner (a shuffle join, with AQE
    splitting skewed partitions).
    """
    if small.limit(row_limit + 1).count() <= row_limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
