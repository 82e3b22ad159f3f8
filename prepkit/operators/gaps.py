"""Filling gaps in time series from the neighbouring values in time.

A window ordered by time over a whole series would put a long series into one
task. The known values are range-partitioned on (series, time) instead: each
partition carries its last and first known values along, and one small row per
partition and series passes them on to the partitions after and before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.columns import nan_to_null
from prepkit.sources.catalog import scratch_dir

_PART = "_range_part"


def _on_line(at: str, before: Column, after: Column) -> Column:
    """The value at time ``at`` on the line between two known (t, v), or the only one there is."""
    now = F.unix_micros(at)
    share = (now - before["t"]) / (after["t"] - before["t"])
    line = before["v"] + (after["v"] - before["v"]) * share
    return F.coalesce(line, before["v"], after["v"])


def known_and_estimated(df: DataFrame, cols: list[str], by: str, at: str) -> DataFrame:
    """Per (``by``, ``at``) the mean present value of each column, or its estimate.

    The estimate lies on the straight line between the nearest earlier and later
    means of the series; with means on one side only it is the nearest of them,
    and without any it is NULL.
    """
    spark = df.sparkSession
    scratch_dir(spark)
    means = df.groupBy(by, at).agg(*[F.avg(nan_to_null(c)).alias(c) for c in cols])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        means.repartitionByRange(parts, by, at).sortWithinPartitions(by, at).checkpoint(eager=True)
        .withColumn(_PART, F.spark_partition_id())
        .withColumns({
            f"_k_{c}": F.when(F.col(c).isNotNull(), F.struct(F.unix_micros(at).alias("t"), F.col(c).alias("v")))
            for c in cols
        })
    )
    edges = placed.groupBy(by, _PART).agg(
        *[F.min(f"_k_{c}").alias(f"_first_{c}") for c in cols],
        *[F.max(f"_k_{c}").alias(f"_last_{c}") for c in cols],
    )
    over = Window.partitionBy(by).orderBy(_PART)
    earlier = over.rowsBetween(Window.unboundedPreceding, -1)
    later = over.rowsBetween(1, Window.unboundedFollowing)
    edges = edges.select(
        by, _PART,
        *[F.max(f"_last_{c}").over(earlier).alias(f"_earlier_{c}") for c in cols],
        *[F.min(f"_first_{c}").over(later).alias(f"_later_{c}") for c in cols],
    )
    # Both windows grow from their first row on. One that shrinks towards the last row is
    # computed anew for every row, which takes time with the square of a series' length.
    local = Window.partitionBy(by, _PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to, since = local.orderBy(at), local.orderBy(F.desc(at))
    near = placed.withColumns(
        {f"_before_{c}": F.last(f"_k_{c}", ignorenulls=True).over(up_to) for c in cols}
        | {f"_after_{c}": F.last(f"_k_{c}", ignorenulls=True).over(since) for c in cols}
    ).join(edges, [by, _PART])
    return near.select(by, at, *[
        F.coalesce(F.col(c), _on_line(
            at,
            F.coalesce(f"_before_{c}", f"_earlier_{c}"),
            F.coalesce(f"_after_{c}", f"_later_{c}"),
        )).alias(c)
        for c in cols
    ])


def fill_by_time(df: DataFrame, cols: list[str], by: str, at: str) -> DataFrame:
    """Fill missing values (NULL or NaN) of ``cols`` from the same series ``by`` in time ``at``.

    Values at the same time come first, then the line between the neighbours in
    time. Present values stay, and filled values never serve as known ones.
    ``by`` and ``at`` must not be NULL.
    """
    estimates = known_and_estimated(df, cols, by, at).withColumnsRenamed({c: f"_e_{c}" for c in cols})
    return df.join(estimates, [by, at], "left").withColumns(
        {c: F.coalesce(nan_to_null(c), f"_e_{c}") for c in cols}
    ).drop(*[f"_e_{c}" for c in cols])
