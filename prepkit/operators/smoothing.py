"""Noise smoothing by equal-width bins and by regression.

Bins are ``floor(x / width)``. One bin may hold most rows, so nothing here
windows over a bin: per-bin statistics come from partial aggregations and
reach the rows through a checked broadcast join. The exact median works on
(bin, value) counts, whose size is bounded by the distinct values per bin
(at most ``width`` for integer columns), never by the rows of a bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from prepkit.functions.columns import bin_index, nan_to_null, round_half_away
from prepkit.operators.cleaning import fit_line
from prepkit.operators.joins import join_small
from prepkit.operators.ordering import sequence_number


def _bin_col(x: str) -> str:
    return f"_bin_{x}"


def bin_means(df: DataFrame, x: str, width: int) -> DataFrame:
    """(bin, mean) of the non-NULL values of ``x`` per bin."""
    b = _bin_col(x)
    return (
        df.filter(F.col(x).isNotNull())
        .groupBy(bin_index(x, width).alias(b))
        .agg(F.avg(F.col(x)).alias("_stat"))
    )


def bin_medians(df: DataFrame, x: str, width: int) -> DataFrame:
    """(bin, exact median) per bin: the mean of the two middle values at even count."""
    b = _bin_col(x)
    counts = (
        df.filter(F.col(x).isNotNull())
        .groupBy(bin_index(x, width).alias(b), F.col(x).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    integral = isinstance(df.schema[x].dataType, IntegralType)
    if integral:
        # At most `width` distinct integers share a bin, so this window over
        # the value counts of one bin is bounded whatever the row count.
        w = Window.partitionBy(b).orderBy("_v").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cum = counts.withColumn("_cnt_cum", F.sum("_cnt").over(w))
    else:
        cum = sequence_number(counts, ["_v"], [b], name="_ord", running_sums=["_cnt"])
    totals = cum.groupBy(b).agg(F.sum("_cnt").alias("_n"))
    cum = join_small(cum, totals, b)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    before = F.col("_cnt_cum") - F.col("_cnt")
    return cum.groupBy(b).agg(
        (
            (
                F.max(F.when((before < lo) & (lo <= F.col("_cnt_cum")), F.col("_v")))
                + F.max(F.when((before < hi) & (hi <= F.col("_cnt_cum")), F.col("_v")))
            )
            / 2.0
        ).alias("_stat")
    )


def bin_approx_medians(df: DataFrame, x: str, width: int, accuracy: int = 10000) -> DataFrame:
    """(bin, approximate median) per bin from mergeable quantile sketches.

    The answer is an observed value whose rank is within about
    ``1 / accuracy`` of the bin size from the middle rank.
    """
    b = _bin_col(x)
    return (
        df.filter(F.col(x).isNotNull())
        .groupBy(bin_index(x, width).alias(b))
        .agg(F.percentile_approx(F.col(x), 0.5, accuracy).alias("_stat"))
    )


def _apply_bin_stat(df: DataFrame, x: str, width: int, stats: DataFrame, out: str,
                    rounded: bool = True) -> DataFrame:
    b = _bin_col(x)
    joined = join_small(df.withColumn(b, bin_index(x, width)), stats, b, "left")
    value = round_half_away("_stat") if rounded else F.col("_stat")
    return joined.withColumn(out, F.when(F.col(x).isNotNull(), value)).drop(b, "_stat")


def smooth_bin_mean(df: DataFrame, x: str, width: int = 500, out: str | None = None) -> DataFrame:
    """Replace x by the mean of its bin, rounded half away from zero."""
    return _apply_bin_stat(df, x, width, bin_means(df, x, width), out or f"{x}_smoothed")


def smooth_bin_median(df: DataFrame, x: str, width: int = 500, out: str | None = None) -> DataFrame:
    """Replace x by the exact median of its bin, rounded half away from zero."""
    return _apply_bin_stat(df, x, width, bin_medians(df, x, width), out or f"{x}_smoothed")


def smooth_bin_approx_median(
    df: DataFrame, x: str, width: int = 500, out: str | None = None, accuracy: int = 10000
) -> DataFrame:
    """Replace x by an approximate median of its bin (an observed value)."""
    stats = bin_approx_medians(df, x, width, accuracy)
    return _apply_bin_stat(df, x, width, stats, out or f"{x}_smoothed", rounded=False).withColumn(
        out or f"{x}_smoothed", F.col(out or f"{x}_smoothed").cast(df.schema[x].dataType)
    )


def smooth_bin_boundary(df: DataFrame, x: str, width: int = 500, out: str | None = None) -> DataFrame:
    """Snap x to the nearer edge of its bin; at equal distance the upper edge.

    Edges are ``width * bin`` and ``width * (bin + 1)``, not observed values,
    so this is a pure projection with no shuffle.
    """
    lower = bin_index(x, width) * F.lit(width)
    upper = lower + F.lit(width)
    xv = F.col(x)
    snapped = F.when(xv - lower < upper - xv, lower).otherwise(upper)
    return df.withColumn(out or f"{x}_smoothed", F.when(xv.isNotNull(), snapped).cast("long"))


def smooth_regression(df: DataFrame, x: str, y: str, out: str | None = None) -> DataFrame:
    """Replace y by its least-squares fitted value on x (fitted on rows with y).

    Every row gets a fitted value, including rows whose y is missing; an
    undefined fit gives NULL.
    """
    a, b = fit_line(df, x, y)
    fitted = (
        F.lit(a) + F.lit(b) * nan_to_null(F.col(x).cast("double"))
        if a is not None and b is not None
        else F.lit(None).cast("double")
    )
    return df.withColumn(out or f"{y}_fitted", fitted)
