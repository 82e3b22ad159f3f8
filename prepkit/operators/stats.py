"""Correlation, regression, contingency tables and chi-square tests.

Pairwise statistics use Spark's ``regr_*`` aggregates, which keep exactly the
rows where both sides are present and merge partial moments, so one pass of
partial aggregation serves any number of column pairs and groups. The full
correlation matrix comes from matrix products instead.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.functions.columns import bin_index, nan_to_null
from prepkit.functions.distributions import chi2_sf_col, t_two_sided_p
from prepkit.operators.joins import first_row, join_small

# Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _as_doubles(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast to double once, NaN folded into NULL, before the aggregates."""
    return df.withColumns({c: nan_to_null(F.col(c).cast("double")) for c in cols})


def _moment_aggs(a: str, b: str, tag: str, means: bool = True) -> list[Column]:
    y, x = F.col(b), F.col(a)
    aggs = [
        F.regr_count(y, x).alias(f"n_{tag}"),
        F.regr_sxx(y, x).alias(f"sxx_{tag}"),
        F.regr_syy(y, x).alias(f"syy_{tag}"),
        F.regr_sxy(y, x).alias(f"sxy_{tag}"),
    ]
    if means:
        aggs += [F.regr_avgx(y, x).alias(f"ax_{tag}"), F.regr_avgy(y, x).alias(f"ay_{tag}")]
    return aggs


def _r(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, sxy / F.sqrt(sxx * syy))


def _pair_sums(df: DataFrame, cols: list[str]) -> DataFrame:
    """(i, j, n, sx, sy, sxx, syy, sxy) for every two columns, over the rows where both are present.

    Each task multiplies its batches as matrices: the values with 0 for missing
    ones, their squares, and a mask of what is present. Values are taken from
    their column's mean, so that large ones lose nothing.
    """
    centre = df.agg(*[F.avg(c) for c in cols]).first()
    means, d = np.array([m or 0.0 for m in centre]), len(cols)
    names = ["n", "sx", "sy", "sxx", "syy", "sxy"]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(names), d, d))
        for batch in batches:
            x = batch.to_numpy(dtype=float) - means
            present = ~np.isnan(x)
            x, there = np.where(present, x, 0.0), present.astype(float)
            one, square = x.T @ there, (x * x).T @ there
            sums += np.stack([there.T @ there, one, one.T, square, square.T, x.T @ x])
        place = np.indices((d, d)).reshape(2, -1)
        yield pd.DataFrame({"i": place[0], "j": place[1], **dict(zip(names, sums.reshape(len(names), -1)))})

    parts = df.select(*cols).mapInPandas(add_up, "i int, j int, " + ", ".join(f"{n} double" for n in names))
    return parts.groupBy("i", "j").agg(*[F.sum(n).alias(n) for n in names])


def correlation_matrix(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Pearson matrix as rows (…by, col_a, col_b, r, n), diagonal included.

    Each pair uses the rows where both columns are present; r is NULL when
    fewer than two such rows exist or a side is constant over them.
    """
    df = _as_doubles(df.select(*(by or []), *cols), cols)
    if by:
        return _grouped_correlations(df, cols, by)
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    xx, yy, xy = (F.col(s) - a * b / n for s, a, b in (("sxx", sx, sx), ("syy", sy, sy), ("sxy", sx, sy)))
    # What rounding leaves of a constant column's spread is no spread.
    varies = (n >= 2) & (xx > 1e-12 * F.col("sxx")) & (yy > 1e-12 * F.col("syy"))
    r = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), xy / F.sqrt(xx * yy))))
    name = F.array(*map(F.lit, cols))
    return _pair_sums(df, cols).select(
        F.get(name, "i").alias("col_a"), F.get(name, "j").alias("col_b"),
        F.when(F.col("i") == F.col("j"), F.when(varies, 1.0)).otherwise(r).alias("r"), n.cast("long").alias("n"),
    )


def _grouped_correlations(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """Correlations per group, with one aggregate for each pair of columns."""
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    aggs = []
    for i, j in pairs:
        aggs += _moment_aggs(cols[i], cols[j], f"{i}_{j}", means=False)
    grouped = df.groupBy(*by).agg(*aggs)
    entries = []
    for i, j in pairs:
        t = f"{i}_{j}"
        r = _r(F.col(f"n_{t}"), F.col(f"sxx_{t}"), F.col(f"syy_{t}"), F.col(f"sxy_{t}"))
        if i == j:
            r = F.when(r.isNotNull(), F.lit(1.0))
        n = F.col(f"n_{t}").cast("long")
        for a, b in {(i, j), (j, i)}:
            entries.append(F.struct(F.lit(cols[a]).alias("col_a"), F.lit(cols[b]).alias("col_b"), r.alias("r"), n.alias("n")))
    return grouped.select(*by, F.inline(F.array(*entries)))


def target_correlations(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """(feature, r, n): each feature's Pearson r with ``target`` over complete pairs."""
    aggs = []
    for i, f in enumerate(features):
        aggs += _moment_aggs(f, target, str(i), means=False)
    grouped = _as_doubles(df.select(*features, target), features + [target]).agg(*aggs)
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            _r(F.col(f"n_{i}"), F.col(f"sxx_{i}"), F.col(f"syy_{i}"), F.col(f"sxy_{i}")).alias("r"),
            F.col(f"n_{i}").cast("long").alias("n"),
        )
        for i, f in enumerate(features)
    ]
    return grouped.select(F.inline(F.array(*entries)))


def select_candidates(
    df: DataFrame,
    features: list[str],
    target: str,
    names: list[str] | None = None,
    min_abs_r: float | None = None,
) -> DataFrame:
    """Candidate predictors of ``target``: a fixed list, or |r| >= min_abs_r."""
    corr = target_correlations(df, features, target)
    if names is not None:
        corr = corr.filter(F.col("feature").isin(names))
    if min_abs_r is not None:
        corr = corr.filter(F.abs(F.col("r")) >= F.lit(min_abs_r))
    return corr.select("feature", "r")


def _regression_row(m: dict, tag: str) -> dict:
    """Slope, intercept, r, p_value, stderr and n from pairwise moments."""
    n = m.get(f"n_{tag}") or 0
    sxx, syy, sxy = m.get(f"sxx_{tag}"), m.get(f"syy_{tag}"), m.get(f"sxy_{tag}")
    ax, ay = m.get(f"ax_{tag}"), m.get(f"ay_{tag}")
    out = {"slope": None, "intercept": None, "r": None, "p_value": None, "stderr": None, "n": int(n)}
    if n >= 2 and sxx is not None and sxx > 0:
        out["slope"] = sxy / sxx
        out["intercept"] = ay - sxy / sxx * ax
        if syy is not None and syy > 0:
            out["r"] = sxy / math.sqrt(sxx * syy)
    if n >= 3 and out["r"] is not None:
        r = out["r"]
        out["stderr"] = math.sqrt(max(0.0, 1 - r * r) * syy / sxx / (n - 2))
        if out["stderr"] > 0:
            out["p_value"] = t_two_sided_p(out["slope"] / out["stderr"], n - 2)
        else:
            out["p_value"] = 0.0
    return out


_REGRESSION_SCHEMA = (
    "slope double, intercept double, r double, p_value double, stderr double, n bigint"
)


def linear_regression(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: slope, intercept, r, p_value, stderr and n of y on x.

    p_value is two-sided, from Student's t on slope / stderr with n - 2
    degrees of freedom. Undefined values are NULL. The moments come from one
    distributed aggregate; the handful of numbers is finished on the driver.
    """
    m = first_row(_as_doubles(df.select(x, y), [x, y]).agg(*_moment_aggs(x, y, "0")))
    row = _regression_row(m, "0")
    return df.sparkSession.createDataFrame([tuple(row.values())], _REGRESSION_SCHEMA)


def feature_regressions(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """One simple regression of ``target`` on each feature separately."""
    aggs = []
    for i, f in enumerate(features):
        aggs += _moment_aggs(f, target, str(i))
    m = first_row(_as_doubles(df.select(*features, target), features + [target]).agg(*aggs))
    rows = [(f, *_regression_row(m, str(i)).values()) for i, f in enumerate(features)]
    return df.sparkSession.createDataFrame(rows, "feature string, " + _REGRESSION_SCHEMA)


def fitted_lines(df: DataFrame, key: str, features: list[str], target: str) -> DataFrame:
    """Per row and feature (feature present): x, target as stored, fitted value."""
    coef = {r["feature"]: r for r in feature_regressions(df, features, target)
            .select("feature", "slope", "intercept").collect()}
    entries = []
    for f in features:
        slope, intercept = coef[f]["slope"], coef[f]["intercept"]
        x = nan_to_null(F.col(f).cast("double"))
        fitted = (F.lit(intercept) + F.lit(slope) * x) if slope is not None else F.lit(None).cast("double")
        entries.append(F.struct(F.lit(f).alias("feature"), x.alias("x"), fitted.alias("fitted")))
    return (
        df.select(key, F.col(target).cast("double").alias(target), F.inline(F.array(*entries)))
        .filter(F.col("x").isNotNull())
        .select(key, "feature", "x", target, "fitted")
    )


def scatter_grid(df: DataFrame, x: str, y: str, width: int = 100) -> DataFrame:
    """Counts on a grid of cells (floor(x / width), floor(y / width))."""
    return (
        df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(bin_index(x, width).alias("bx"), bin_index(y, width).alias("by"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def pair_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Observed counts of seen (a, b) pairs, rows with a NULL category dropped."""
    return (
        df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(a, b)
        .agg(F.count(F.lit(1)).alias("observed"))
    )


def contingency_table(df: DataFrame, a: str, b: str, block: int = 1000) -> DataFrame:
    """Dense (a, b, observed, expected) over every pair of seen categories.

    Unseen pairs have observed 0; expected = total(a) * total(b) / n. The
    counts come from one partial aggregation; the margins come from those
    counts. Both lists of categories are dealt into blocks of about ``block``,
    and every two blocks meet, so no task or row holds a whole list. Without a
    complete pair the table is empty.
    """
    counts = pair_counts(df, a, b)
    ra = counts.groupBy(a).agg(F.sum("observed").alias("_ra"))
    cb = counts.groupBy(b).agg(F.sum("observed").alias("_cb"))
    lists = counts.agg(
        F.count_distinct(a).alias("a"), F.count_distinct(b).alias("b"), F.sum("observed").alias("n")
    ).first()
    blocks = {c: max(1, math.ceil(lists[name] / block)) for c, name in ((a, "a"), (b, "b"))}

    def dealt(margin: DataFrame, own: str, other: str) -> DataFrame:
        return margin.withColumns({
            f"_block_{own}": F.pmod(F.xxhash64(own), F.lit(blocks[own])).cast("int"),
            f"_block_{other}": F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))),
        })

    grid = dealt(ra, a, b).join(dealt(cb, b, a), [f"_block_{a}", f"_block_{b}"])
    table = join_small(grid, counts, [a, b], "left")
    return table.select(
        a, b,
        F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed"),
        (F.col("_ra").cast("double") * F.col("_cb") / F.lit(lists["n"])).alias("expected"),
    )


def chi_square_from_counts(counts: DataFrame, a: str, b: str, by: list[str] | None = None) -> DataFrame:
    """Chi-square independence test from seen-pair counts, per group ``by``.

    ``counts`` has columns (…by, a, b, observed). The statistic
    sum over all cells (o - e)^2 / e equals sum over *seen* cells o^2 / e - n,
    so unseen pairs never need to be materialised. dof = (rows - 1) *
    (columns - 1), counting the categories seen in the group; no continuity
    correction. p_value is NULL when dof is 0.
    """
    by = list(by or [])
    ra = counts.groupBy(*by, a).agg(F.sum("observed").alias("_ra"))
    cb = counts.groupBy(*by, b).agg(F.sum("observed").alias("_cb"))
    cells = join_small(join_small(counts, ra, [*by, a]), cb, [*by, b])
    observed = F.col("observed").cast("double")
    q = observed * observed / (F.col("_ra").cast("double") * F.col("_cb"))
    if by:
        rows = ra.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), F.sum("_ra").alias("_n"))
        cols = cb.groupBy(*by).agg(F.count(F.lit(1)).alias("_cols"))
        partial = cells.groupBy(*by).agg(F.sum(q).alias("_q0"))
        summary = join_small(join_small(partial, rows, by), cols, by)
        summary = summary.withColumn("_q", F.col("_q0") * F.col("_n"))
    else:
        r = first_row(ra.agg(F.count(F.lit(1)).alias("_rows"), F.sum("_ra").alias("_n")))
        c = first_row(cb.agg(F.count(F.lit(1)).alias("_cols")))
        n = r.get("_n") or 0
        summary = cells.agg(F.sum(q).alias("_q0")).select(
            (F.col("_q0") * F.lit(float(n))).alias("_q"),
            F.lit(r.get("_rows") or 0).cast("long").alias("_rows"),
            F.lit(c.get("_cols") or 0).cast("long").alias("_cols"),
            F.lit(n).cast("long").alias("_n"),
        )
    dof = ((F.col("_rows") - 1) * (F.col("_cols") - 1)).cast("long")
    stat = F.col("_q") - F.col("_n")
    return summary.select(
        *by,
        stat.alias("statistic"),
        dof.alias("dof"),
        F.when(dof > 0, chi2_sf_col(stat, dof)).alias("p_value"),
        F.col("_n").cast("long").alias("n"),
        F.col("_rows").cast("long").alias("rows"),
        F.col("_cols").cast("long").alias("columns"),
    )


def chi_square_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: statistic, dof, p_value, n, and the category counts of a and b."""
    return chi_square_from_counts(pair_counts(df, a, b), a, b)
