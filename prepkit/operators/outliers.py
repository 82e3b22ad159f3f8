"""Outliers by the quartiles of their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.operators.joins import join_small
from prepkit.operators.ordering import group_sizes, sequence_number


def group_quartiles(df: DataFrame, x: str, by: str, key: str) -> DataFrame:
    """(by, q1, q3): exact quartiles per group, interpolated between neighbours.

    The values are ranked over range partitions, so a group of any size is
    spread over tasks; only the two rows around each quartile are then read.
    """
    ranked = sequence_number(df.select(by, x, key), [x, key], [by], name="_place")
    ranked = join_small(ranked, group_sizes(df, [by], "_size"), by)
    last = F.col("_size") - 1
    out = []
    for name, quarters in (("q1", 1), ("q3", 3)):
        below = F.floor(last * quarters / 4)
        share = (last * quarters) % 4 / 4
        weight = F.when(F.col("_place") == below, 1 - share).when(F.col("_place") == below + 1, share)
        out.append(F.sum(F.when(weight > 0, weight * F.col(x))).alias(name))
    return ranked.groupBy(by).agg(*out)


def outside_usual_range(df: DataFrame, x: str, by: str, key: str, reach: float = 3.0,
                        slack: float = 1e-6) -> DataFrame:
    """Rows whose ``x`` lies more than ``reach`` quartile distances outside the
    quartiles of their group, with the limits ``lower`` and ``upper``.

    ``x`` must be finite. ``slack`` keeps values on a limit from being reported
    for a rounding error.
    """
    width = reach * (F.col("q3") - F.col("q1"))
    limits = group_quartiles(df, x, by, key).select(
        by, (F.col("q1") - width).alias("lower"), (F.col("q3") + width).alias("upper")
    )
    return join_small(df, limits, by).filter(
        (F.col(x) < F.col("lower") - slack) | (F.col(x) > F.col("upper") + slack)
    )
