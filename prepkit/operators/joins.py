"""Joins with statistics, and single-row aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.sources.catalog import scratch_dir

# Up to this many rows are sent to the other side of a join.
_FEW_ROWS = 100_000


def join_small(big: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join ``big`` with a side that is usually small (statistics per group).

    The small side is computed first. Up to ``_FEW_ROWS`` rows are broadcast, so
    that a group with most rows of ``big`` stays spread over all tasks. More rows
    are left to adaptive execution, which shuffles both sides and splits skewed
    partitions.
    """
    scratch_dir(small.sparkSession)
    small = small.checkpoint()
    return big.join(F.broadcast(small) if small.count() <= _FEW_ROWS else small, on, how)


def first_row(df: DataFrame) -> dict:
    """Collect a single-row aggregate (model-sized statistics) as a dict."""
    row = df.first()
    return row.asDict() if row is not None else {}
