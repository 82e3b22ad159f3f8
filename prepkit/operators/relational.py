"""Relational building blocks: cubes, histograms, distinct counts, shares,
top-n lists, positions within bins, and generic projections, joins, pivots
and unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, IntegralType, NumericType, TimestampType

from prepkit.functions.columns import bin_index
from prepkit.operators.joins import first_row, join_small
from prepkit.operators.ordering import sequence_number

TOTAL_LABEL = "총계"  # label of a rolled-up dimension in cube output ("grand total")


def data_cube(
    df: DataFrame,
    dims: list[str],
    measures: dict[str, Column],
    total_label: str = TOTAL_LABEL,
    counts: dict[str, Column] | None = None,
) -> DataFrame:
    """Aggregate over all 2^d groupings of ``dims``; returns (gid, …dims, …measures).

    ``measures`` are summed, ``counts`` are counted. ``gid`` is Spark's
    grouping id (first dimension is the most significant bit); a rolled-up
    dimension shows ``total_label``, while a NULL in a kept dimension stays
    NULL as its own group.

    The rows are first aggregated at the finest grain, so the 2^d expansion
    runs over one row per dimension combination instead of over input rows.
    """
    counts = counts or {}
    fine = df.groupBy(*[F.col(d) for d in dims]).agg(
        *[F.sum(c).alias(name) for name, c in measures.items()],
        *[F.count(c).alias(name) for name, c in counts.items()],
    )
    cube = fine.cube(*dims).agg(
        F.grouping_id(*dims).alias("gid"),
        *[F.sum(name).alias(name) for name in measures],
        *[F.sum(name).alias(name) for name in counts],
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    labelled = [
        F.when(F.col(f"_g_{d}") == 1, F.lit(total_label)).otherwise(F.col(d).cast("string")).alias(d)
        for d in dims
    ]
    return cube.select(
        F.col("gid").cast("int").alias("gid"),
        *labelled,
        *[F.col(m) for m in measures],
        *[F.col(c).cast("long").alias(c) for c in counts],
    )


def histogram(df: DataFrame, x: str | Column, width: int = 100) -> DataFrame:
    """(bin, lower, records) over the non-empty bins floor(x / width)."""
    xc = F.col(x) if isinstance(x, str) else x
    return (
        df.select(xc.alias("_x"))
        .filter(F.col("_x").isNotNull())
        .groupBy(bin_index("_x", width).alias("bin"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("bin", (F.col("bin") * width).cast("long").alias("lower"), "records")
    )


def equal_width_histogram(df: DataFrame, x: str, bins: int = 20) -> DataFrame:
    """(bin, lower, upper, rows) for ``bins`` equal-width bins from min to max.

    Bin i covers [min + (i-1) w, min + i w); the last bin also holds max.
    Empty bins are included with 0 rows. If max = min, every row is in the
    last bin and all edges equal min.
    """
    spark = df.sparkSession
    values = df.select(F.col(x).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    stats = first_row(values.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")))
    lo, hi = stats.get("lo"), stats.get("hi")
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("rows"))
    w = (hi - lo) / bins
    if w > 0:
        idx = F.least(F.floor((F.col("_x") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    else:
        idx = F.lit(bins)
    counts = values.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    # Both sides have at most `bins` rows.
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    ).orderBy("bin")


def column_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, whole, number, text, rows): how often each column has each value.

    Whole numbers and times (in microseconds) are in ``whole``, other numbers in
    ``number`` and everything else in ``text``; all three are NULL for NULL. Only
    these narrow rows are aggregated, first within each task.
    """
    entries = []
    for name in cols:
        kind, value = df.schema[name].dataType, F.col(f"`{name}`")
        whole = number = text = F.lit(None)
        if isinstance(kind, (DoubleType, FloatType)):
            number = value + F.lit(0.0)  # turns -0.0 into 0.0
        elif isinstance(kind, IntegralType):
            whole = value
        elif isinstance(kind, TimestampType):
            whole = F.unix_micros(value)
        elif isinstance(kind, BinaryType):
            text = F.hex(value)
        else:
            text = value.cast("string")
        entries.append(F.struct(
            F.lit(name).alias("column_name"), whole.cast("long").alias("whole"),
            number.cast("double").alias("number"), text.cast("string").alias("text"),
        ))
    return df.select(F.inline(F.array(*entries))).groupBy("column_name", "whole", "number", "text").agg(
        F.count(F.lit(1)).alias("rows")
    )


def _for_every_column(df: DataFrame, cols: list[str], found: DataFrame) -> DataFrame:
    """``found`` with a row for each column, also if the table is empty."""
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").na.fill(0, [c for c in found.columns if not c.endswith("_value")])


def count_distinct_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, distinct_values): exact distinct non-NULL values per column, in one scan."""
    is_null = F.isnull("whole") & F.isnull("number") & F.isnull("text")
    found = column_values(df, cols).groupBy("column_name").agg(F.count_if(~is_null).alias("distinct_values"))
    return _for_every_column(df, cols, found)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, nans, distinct_values, min_value and max_value.

    NULL and NaN are no values; text compares exactly as stored. The number
    range is NULL for columns that hold no numbers. One scan serves all columns.
    """
    numbers = [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
    is_null = F.isnull("whole") & F.isnull("number") & F.isnull("text")
    is_nan = F.coalesce(F.isnan("number"), F.lit(False))
    # Decimals are kept as text.
    value = F.coalesce(F.col("whole").cast("double"), F.when(~is_nan, F.col("number")), F.col("text").try_cast("double"))
    value = F.when(F.col("column_name").isin(numbers), value)

    def rows_with(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    found = column_values(df, df.columns).groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        rows_with(is_null).alias("nulls"),
        rows_with(is_nan).alias("nans"),
        F.count_if(~is_null & ~is_nan).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return _for_every_column(df, df.columns, found)


def latest_rows(df: DataFrame, keys: list[str], newest: list[str]) -> DataFrame:
    """Per key the row with the largest ``newest`` columns, all its columns as stored.

    A partial aggregation keeps one row per key and task, so no key is ever
    gathered or sorted. ``newest`` must tell the rows of a key apart.
    """
    rest = newest + [c for c in df.columns if c not in keys + newest]
    top = df.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_row"))
    return top.select(*keys, "_row.*").select(*keys, *[c for c in df.columns if c not in keys])


def counts_with_share(df: DataFrame, by: list[str], name: str = "count") -> DataFrame:
    """Rows per group and the group's share of all rows."""
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    total = first_row(counts.agg(F.sum(name).alias("t"))).get("t") or 0
    return counts.withColumn("share", F.col(name) / F.lit(float(total)) if total else F.lit(None))


def top_n(df: DataFrame, order: list[Column], n: int = 10, place: str = "place") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based place.

    Each partition keeps only its own first n rows before the merge, so the
    cost is a partial sort, never a global one.
    """
    head = df.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return head.withColumn(place, F.row_number().over(Window.orderBy(*order)).cast("int"))


def position_in_bin(df: DataFrame, x: str, key: str, width: int = 500,
                    bin_name: str = "bin", name: str = "position") -> DataFrame:
    """1-based place of each row inside its bin floor(x / width), ordered by x then key.

    Uses range-partitioned numbering, so a bin holding most rows is spread
    over many tasks.
    """
    binned = df.filter(F.col(x).isNotNull()).withColumn(bin_name, bin_index(x, width))
    numbered = sequence_number(binned, [x, key], [bin_name], name=name)
    return numbered.withColumn(name, F.col(name) + 1)


# ---------------------------------------------------------------------------
# Generic projections, joins and set operations
# ---------------------------------------------------------------------------

def select_columns(df: DataFrame, names: list[str] | None = None,
                   between: tuple[str, str] | None = None,
                   positions: list[int] | None = None,
                   rename: dict[str, str] | None = None) -> DataFrame:
    """Project by names, by an inclusive range of names, or by positions; rename."""
    cols = list(names or [])
    if between is not None:
        lo, hi = df.columns.index(between[0]), df.columns.index(between[1])
        cols += df.columns[lo:hi + 1]
    if positions is not None:
        cols += [df.columns[i] for i in positions]
    cols = cols or df.columns
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in cols])


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows matching a condition (a Column or a SQL predicate)."""
    return df.filter(F.expr(condition) if isinstance(condition, str) else condition)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign new values to columns in the rows matching ``condition``."""
    return df.withColumns(
        {c: F.when(condition, v).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def inner_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Multi-key equi-join."""
    return left.join(right, on, "inner")


def left_join_fill(left: DataFrame, right: DataFrame, on: list[str], defaults: dict) -> DataFrame:
    """Left outer join; columns of unmatched rows take the given defaults."""
    joined = left.join(right, on, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def take_rows(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows of ``df`` whose key appears in ``keys`` (a semi join)."""
    return df.join(keys.select(*on).distinct(), on, "left_semi")


def concat_columns(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Put two tables aligned on ``key`` side by side (full outer join)."""
    return left.join(right, key, "full")


def group_aggregate(df: DataFrame, by: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Grouped (or, with no keys, global) aggregates."""
    exprs = [v.alias(k) for k, v in aggs.items()]
    return df.groupBy(*by).agg(*exprs) if by else df.agg(*exprs)


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def pivot_conditional(df: DataFrame, key: list[str], tag: str, tags: list, value: str) -> DataFrame:
    """Long to wide: one column per tag holding min(value) of that tag."""
    return df.groupBy(*key).pivot(tag, tags).agg(F.min(value))


def partition_aggregate(df: DataFrame, by: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Attach each row's group aggregates (as a window would), computed by a
    partial aggregation and a checked broadcast join, so a group holding most
    rows is never gathered into one task."""
    stats = df.groupBy(*by).agg(*[v.alias(k) for k, v in aggs.items()])
    return join_small(df, stats, by, "left")


def partition_row_number(df: DataFrame, by: list[str], order_by: list[str],
                         name: str = "row_number") -> DataFrame:
    """1-based position within each group in ``order_by`` order (which must be total)."""
    return sequence_number(df, order_by, by, name=name).withColumn(name, F.col(name) + 1)


def counts_with_total(df: DataFrame, by: list[str], name: str = "count") -> DataFrame:
    """Group counts with the overall count attached as ``total``."""
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    total = first_row(counts.agg(F.sum(name).alias("t"))).get("t") or 0
    return counts.withColumn("total", F.lit(total).cast("long"))


def sort_rows(df: DataFrame, by: list[str]) -> DataFrame:
    """Ascending sort with NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in by])


def head(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """The first n rows in ``order_by`` order."""
    return df.orderBy(*order_by).limit(n)


def union_all(frames: list[DataFrame], tag: str | None = None, tags: list[str] | None = None) -> DataFrame:
    """Bag union by column name, optionally tagging each row with its branch."""
    out = None
    for i, f in enumerate(frames):
        if tag is not None:
            f = f.withColumn(tag, F.lit(tags[i] if tags else str(i)))
        out = f if out is None else out.unionByName(f)
    return out
