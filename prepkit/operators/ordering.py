"""Positions and running sums in a global (or per-group) sort order.

A window with ``orderBy`` but no ``partitionBy`` puts the whole table into one
task, and a window partitioned by a hot group does the same for that group.
Here the rows are range-partitioned on (group, order) keys instead, so every
task holds about the same number of rows even when one group or one value
holds most of them (the order keys must end in a unique key). Each range
partition numbers its rows locally; per-partition counts (one small row per
partition and group) give the offsets that make the numbering global.

The sorted partitions are pinned by a checkpoint, so the counting pass and the
numbering pass always see the same rows in the same places, even if tasks are
retried after an executor is lost. Pass only the columns that are needed: all
of them are written to that checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.sources.catalog import scratch_dir

_PID = "_range_part"
_AT = "_range_place"


def sequence_number(
    df: DataFrame,
    order_by: list[str],
    partition_by: list[str] | None = None,
    name: str = "position",
    running_sums: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group.

    ``order_by`` must be a total order (end it with a unique key); group
    columns in ``partition_by`` must not be NULL. For each column in
    ``running_sums`` a column ``<c>_cum`` holds the inclusive running sum in
    the same order.
    """
    spark = df.sparkSession
    scratch_dir(spark)
    groups = list(partition_by or [])
    sums = list(running_sums or [])
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = groups + list(order_by)

    ranged = (
        df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    )
    # The generated id holds the partition in its upper bits and the row's place in the lower 33.
    placed = ranged.withColumn(_AT, F.monotonically_increasing_id()).withColumn(
        _PID, F.shiftright(_AT, 33)
    )

    per_part = placed.groupBy(_PID, *groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(_AT).alias("_first"),
        *[F.sum(c).alias(f"_s_{c}") for c in sums],
    )
    before = Window.partitionBy(*(groups or [F.lit(0)])).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.select(
        _PID,
        *groups,
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_off"),
        *[
            F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_soff_{c}")
            for c in sums
        ],
    )
    if not groups:
        offsets = F.broadcast(offsets)  # one row per partition

    if sums:
        running = Window.partitionBy(_PID, *groups).orderBy(_AT).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        placed = placed.withColumns({f"_lsum_{c}": F.sum(c).over(running) for c in sums})

    out = placed.join(offsets, [_PID, *groups]).withColumn(name, F.col("_off") + F.col(_AT))
    for c in sums:
        out = out.withColumn(f"{c}_cum", F.col(f"_soff_{c}") + F.col(f"_lsum_{c}"))
    return out.drop(_PID, _AT, "_off", *[f"_soff_{c}" for c in sums], *[f"_lsum_{c}" for c in sums])


def group_sizes(df: DataFrame, partition_by: list[str], name: str = "size") -> DataFrame:
    """Number of rows per group (partial aggregation, so hot groups are cheap)."""
    return df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias(name))
