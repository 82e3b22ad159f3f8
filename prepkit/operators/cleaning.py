"""Missing-value handling: dropping, constant / mean / class-mean /
regression filling, and sentinel encoding for stores without NULL.

Fills follow one shape: one aggregate computes model-sized statistics, which
are applied as literals (global statistics) or through a checked broadcast
join (per-class statistics), and a single projection does the filling.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from prepkit.functions.columns import nan_to_null, present
from prepkit.operators.joins import first_row, join_small

_FLOATS = ("double", "float")


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for tables where equal keys are delivered copies.

    Nearly all keys differ, so comparing rows before they are dealt out by key
    would only fill a table with all rows of a task. The number of parts is fixed,
    as merged ones would need more memory.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).dropDuplicates([key])


def nans_to_nulls(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Fold NaN into NULL in floating columns so both count as missing."""
    types = dict(df.dtypes)
    cols = [c for c in (cols or df.columns) if types[c] in _FLOATS]
    return df.withColumns({c: nan_to_null(c) for c in cols}) if cols else df


def _missing(df: DataFrame, c: str):
    if dict(df.dtypes)[c] in _FLOATS:
        return ~present(c)
    return F.col(c).isNull()


def drop_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``cols`` (default: all)."""
    cols = cols or df.columns
    cond = None
    for c in cols:
        m = _missing(df, c)
        cond = m if cond is None else (cond | m)
    return df.filter(~cond) if cond is not None else df


def fill_constant(df: DataFrame, value=0, cols: list[str] | None = None) -> DataFrame:
    """Fill every missing value with a constant, text columns included.

    Numeric columns take the value in their own type; text columns take its
    text form (so 0 becomes the text '0').
    """
    cols = cols or df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in cols:
        t = fields[c]
        if isinstance(t, NumericType):
            filled = F.lit(value).cast(t)
            out[c] = F.when(present(c) if t.typeName() in _FLOATS else F.col(c).isNotNull(),
                            F.col(c)).otherwise(filled)
        elif isinstance(t, StringType):
            out[c] = F.coalesce(F.col(c), F.lit(str(value)))
    return df.withColumns(out)


def column_means(df: DataFrame, cols: list[str]) -> dict:
    """Means of the present (not NULL, not NaN) values of each column."""
    return first_row(df.agg(*[F.avg(nan_to_null(c)).alias(c) for c in cols]))


def fill_mean(df: DataFrame, cols: list[str], means: dict | None = None) -> DataFrame:
    """Fill missing values (NULL or NaN) of numeric ``cols`` with the column mean.

    A column with no present value stays NULL.
    """
    means = means if means is not None else column_means(df, cols)
    return df.withColumns(
        {
            c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(means[c]).cast("double"))
            for c in cols
        }
    )


def fill_group_mean(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Fill missing values with the mean of the row's class ``by``.

    Rows whose class key is NULL, and classes with no present value, stay
    unfilled. Class statistics are joined back with a checked broadcast, so
    a class holding most rows does not skew a shuffle.
    """
    stats = df.groupBy(by).agg(*[F.avg(nan_to_null(c)).alias(f"_mean_{c}") for c in cols])
    stats = stats.filter(F.col(by).isNotNull())
    joined = join_small(df, stats, by, "left")
    filled = joined.withColumns(
        {c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.col(f"_mean_{c}")) for c in cols}
    )
    return filled.select(*df.columns)


def fit_line(df: DataFrame, x: str, y: str) -> tuple[float | None, float | None]:
    """Least-squares (intercept, slope) of y on x over complete pairs."""
    row = first_row(
        df.agg(
            F.regr_intercept(nan_to_null(y), nan_to_null(x)).alias("a"),
            F.regr_slope(nan_to_null(y), nan_to_null(x)).alias("b"),
        )
    )
    return row.get("a"), row.get("b")


def _fitted(a, b, x: str):
    if a is None or b is None:
        return F.lit(None).cast("double")
    return F.lit(a) + F.lit(b) * nan_to_null(F.col(x).cast("double"))


def fill_regression(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fill a missing y from x and a missing x from y.

    Two separate least-squares lines are fitted over complete pairs
    (y on x, and x on y). A row with both missing stays missing, and an
    undefined fit leaves the values it would fill as NULL.
    """
    a1, b1 = fit_line(df, x, y)
    a2, b2 = fit_line(df, y, x)
    xv = nan_to_null(F.col(x).cast("double"))
    yv = nan_to_null(F.col(y).cast("double"))
    return df.withColumns(
        {
            y: F.when(yv.isNull() & xv.isNotNull(), _fitted(a1, b1, x)).otherwise(yv),
            x: F.when(xv.isNull() & yv.isNotNull(), _fitted(a2, b2, y)).otherwise(xv),
        }
    )


def null_to_sentinel(df: DataFrame, cols: list[str], value: int = -1) -> DataFrame:
    """Encode NULL as ``value`` for a store that cannot hold NULL."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in cols})


def sentinel_to_null(df: DataFrame, cols: list[str], value: int = -1) -> DataFrame:
    """Decode ``value`` back to NULL."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.nullif(F.col(c), F.lit(value).cast(types[c])) for c in cols})


def spelling_table(df: DataFrame, c: str, count: str = "rows") -> DataFrame:
    """(spelling, repaired, count): each stored spelling of text column ``c``, its
    composed Unicode form (NFC) without outer white space, and its rows.

    Spark has no function for composed Unicode, so Python does it, once per
    spelling rather than once per row.
    """

    @F.pandas_udf("string")
    def repair(texts: pd.Series) -> pd.Series:
        return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip())

    spellings = df.groupBy(F.col(c).alias("spelling")).agg(F.count(F.lit(1)).alias(count))
    return spellings.select("spelling", repair("spelling").alias("repaired"), count)
