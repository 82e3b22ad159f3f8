"""Normalisation: min-max, z-score (population deviation) and decimal scaling.

Each scaler is fitted by one global aggregate, whose handful of numbers are
applied as literals, so scaling itself is a single codegen projection.
The formulas are written out rather than taken from MLlib, whose scalers use
the sample deviation and map a constant column to 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.columns import nan_to_null
from prepkit.operators.joins import first_row


def fit_min_max(df: DataFrame, cols: list[str]) -> dict:
    aggs = []
    for c in cols:
        aggs += [F.min(nan_to_null(c)).alias(f"min_{c}"), F.max(nan_to_null(c)).alias(f"max_{c}")]
    return first_row(df.agg(*aggs))


def min_max_scale(df: DataFrame, cols: list[str], fit: dict | None = None) -> DataFrame:
    """(x - min) / (max - min) per column; 0 when max = min; NULL stays NULL."""
    stats = fit if fit is not None else fit_min_max(df, cols)
    out = {}
    for c in cols:
        lo, hi = stats[f"min_{c}"], stats[f"max_{c}"]
        x = nan_to_null(F.col(c).cast("double"))
        if lo is None:
            out[c] = F.lit(None).cast("double")
        elif hi == lo:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return df.withColumns(out)


def fit_z_score(df: DataFrame, cols: list[str]) -> dict:
    aggs = []
    for c in cols:
        aggs += [
            F.avg(nan_to_null(c)).alias(f"mean_{c}"),
            F.stddev_pop(nan_to_null(c)).alias(f"sd_{c}"),
        ]
    return first_row(df.agg(*aggs))


def z_score(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None,
            fit: dict | None = None) -> DataFrame:
    """(x - mean) / population standard deviation; 0 for a constant column.

    The statistics come from ``fit_on`` when given (e.g. training rows) and
    are applied to ``df``.
    """
    stats = fit if fit is not None else fit_z_score(fit_on if fit_on is not None else df, cols)
    out = {}
    for c in cols:
        mean, sd = stats[f"mean_{c}"], stats[f"sd_{c}"]
        x = nan_to_null(F.col(c).cast("double"))
        if mean is None or sd is None:
            out[c] = F.lit(None).cast("double")
        elif sd == 0:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(mean)) / F.lit(sd)
    return df.withColumns(out)


def fill_and_standardise(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns with missing values filled by the mean, then standardised.

    One aggregate gives both steps their numbers: filling by the mean keeps the
    mean and the sum of squares, so only the deviation's divisor grows. A filled
    value becomes 0, and so does every value of a constant column; a column
    without any present value stays NULL.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"mean_{c}"), F.stddev_pop(x).alias(f"sd_{c}")]
    s = first_row(df.agg(*aggs))
    fit = {}
    for c in cols:
        fit[f"mean_{c}"], sd = s[f"mean_{c}"], s[f"sd_{c}"]
        fit[f"sd_{c}"] = None if sd is None else sd * (s[f"n_{c}"] / s["_rows"]) ** 0.5
    scaled = z_score(df, cols, fit=fit)
    return scaled.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols if s[f"n_{c}"]})


def fit_decimal_scale(df: DataFrame, cols: list[str]) -> dict:
    """Digits of the largest absolute integer part per column (0 has one digit)."""
    row = first_row(df.agg(*[F.max(F.abs(nan_to_null(c))).alias(c) for c in cols]))
    digits = {}
    for c in cols:
        m = row.get(c)
        digits[c] = None if m is None else len(str(int(m)))
    return digits


def decimal_scale(df: DataFrame, cols: list[str], fit: dict | None = None) -> DataFrame:
    """x / 10^d with d the digit count of the column's largest |x|, so |x| < 1."""
    digits = fit if fit is not None else fit_decimal_scale(df, cols)
    out = {}
    for c in cols:
        d = digits[c]
        x = nan_to_null(F.col(c).cast("double"))
        out[c] = F.lit(None).cast("double") if d is None else x / F.lit(float(10 ** d))
    return df.withColumns(out)
