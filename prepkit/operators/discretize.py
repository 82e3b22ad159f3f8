"""Discretisation: entropy splitting, ChiMerge, the 3-4-5 rule, quantile cuts,
and assigning rows to intervals.

``entropy_split`` and ``chimerge`` hold the two iterative methods.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.columns import nan_to_null
from prepkit.operators.chimerge import merged_starts
from prepkit.operators.joins import first_row, join_small
from prepkit.operators.ordering import sequence_number
from prepkit.operators.stats import chi_square_from_counts


def rank_rows(df: DataFrame, x: str, key: str, name: str = "rank") -> DataFrame:
    """0-based rank of each row with non-NULL x, ordered by x then key."""
    return sequence_number(df.filter(F.col(x).isNotNull()), [x, key], name=name)


# ---------------------------------------------------------------------------
# ChiMerge
# ---------------------------------------------------------------------------

def base_interval_counts(ranked: DataFrame, label: str, size: int = 30) -> tuple[DataFrame, int]:
    """Counts of (interval k, label) for the full ``size``-row rank intervals.

    Interval k holds ranks size*k .. size*k + size - 1, for k < floor(N / size).
    Returns the counts and the number of intervals.
    """
    n = ranked.count()
    k_max = n // size
    counts = (
        ranked.filter(F.col("rank") < k_max * size)
        .groupBy(F.floor(F.col("rank") / size).cast("long").alias("k"), F.col(label))
        .agg(F.count(F.lit(1)).alias("observed"))
    )
    return counts, k_max


def pair_tests(counts: DataFrame, label: str, ordinal: str, n_intervals: int,
               p_threshold: float = 0.35) -> DataFrame:
    """Chi-square test of each disjoint pair (2t, 2t+1) of adjacent intervals.

    ``counts`` has (ordinal, label, observed). Only labels present in a pair
    enter its table, so dof = c - 1; p_value is NULL when dof is 0, and the
    pair merges when p_value > ``p_threshold``. One row per pair.
    """
    paired = (
        counts.filter(F.col(ordinal) < 2 * (n_intervals // 2))
        .withColumn("pair", F.floor(F.col(ordinal) / 2).cast("long"))
        .withColumn("side", (F.col(ordinal) % 2).cast("int"))
    )
    tests = chi_square_from_counts(paired.select("pair", "side", label, "observed"), "side", label,
                                   by=["pair"])
    return tests.select(
        (F.col("pair") * 2).alias("left"),
        "statistic",
        "dof",
        "p_value",
        F.coalesce(F.col("p_value") > F.lit(p_threshold), F.lit(False)).alias("merge"),
    )


def interval_chi_square(ranked: DataFrame, label: str, size: int = 30,
                        p_threshold: float = 0.35) -> DataFrame:
    """One ChiMerge pass over the initial ``size``-row rank intervals."""
    counts, k_max = base_interval_counts(ranked, label, size)
    return pair_tests(counts, label, "k", k_max, p_threshold)


def chimerge_cuts(ranked: DataFrame, x: str, label: str, size: int = 30,
                  p_threshold: float = 0.35) -> DataFrame:
    """(position, value): for each boundary b other than 0 that ChiMerge leaves,
    rank b - 1 and the value of x there."""
    counts, k_max = base_interval_counts(ranked, label, size)
    starts = merged_starts(counts.withColumnRenamed("k", "start"), label, p_threshold)
    last = ranked.sparkSession.range(k_max, k_max + 1).select(F.col("id").alias("start"))
    bounds = starts.unionByName(last).filter(F.col("start") > 0)
    positions = bounds.select((F.col("start") * size - 1).alias("rank"))
    picked = join_small(ranked.select("rank", F.col(x).alias("value")), positions, "rank")
    return picked.select(F.col("rank").cast("long").alias("position"), F.col("value").cast("long"))


def count_below(rows: DataFrame, x: str, key: str, cuts: DataFrame, cut_col: str,
                out: str = "interval") -> DataFrame:
    """Add ``out`` = number of cut values strictly below x, for any number of cuts.

    Rows and cuts are merged in one sorted order (a cut sorts after rows of
    the same value) and a distributed running count of cuts does the
    lookup, so neither side has to fit in memory. Rows with NULL x get NULL.
    """
    x_type = rows.schema[x].dataType
    tagged_rows = rows.filter(F.col(x).isNotNull()).select(
        F.col(x).alias("_x"), F.lit(0).alias("_is_cut"), F.col(key).cast("string").alias("_k"),
        F.struct(*rows.columns).alias("_row"),
    )
    tagged_cuts = cuts.select(
        F.col(cut_col).cast(x_type).alias("_x"), F.lit(1).alias("_is_cut"),
        F.col(cut_col).cast("string").alias("_k"),
        F.lit(None).cast(tagged_rows.schema["_row"].dataType).alias("_row"),
    ).distinct()
    merged = sequence_number(tagged_rows.unionByName(tagged_cuts), ["_x", "_is_cut", "_k"],
                             name="_p", running_sums=["_is_cut"])
    found = merged.filter(F.col("_is_cut") == 0).select("_row.*", F.col("_is_cut_cum").cast("int").alias(out))
    missing = rows.filter(F.col(x).isNull()).withColumn(out, F.lit(None).cast("int"))
    return found.unionByName(missing)


def count_below_values(x: str, cuts: list[int | float]) -> F.Column:
    """Number of the given (few) cut values strictly below x; NULL for NULL x."""
    arr = F.array(*[F.lit(c) for c in sorted(cuts)]) if cuts else F.array().cast("array<double>")
    xc = F.col(x)
    return F.when(xc.isNotNull(), F.size(F.filter(arr, lambda c: c < xc)).cast("int"))


# ---------------------------------------------------------------------------
# 3-4-5 rule
# ---------------------------------------------------------------------------

def leading_digit_count(lo: int, hi: int) -> int:
    """Number of distinct leading digits among the integers lo..hi (lo >= 0).

    Worked out per power of ten instead of by enumeration: for each digit
    count k and leading digit d, the integers d*10^(k-1) .. (d+1)*10^(k-1)-1
    either meet [lo, hi] or not. Zero has the leading digit 0.
    """
    if lo > hi:
        return 0
    digits = set()
    if lo == 0:
        digits.add(0)
    for k in range(1, len(str(hi)) + 1):
        base = 10 ** (k - 1)
        for d in range(1, 10):
            a, b = d * base, (d + 1) * base - 1
            if a <= hi and b >= lo:
                digits.add(d)
    return len(digits)


def _round_half_even(fr: Fraction) -> int:
    return round(fr)


def split_345(lo: int, hi: int) -> list[int]:
    """Endpoints of one 3-4-5 split of [lo, hi]; endpoints above hi become hi."""
    m = leading_digit_count(lo, hi)
    span = Fraction(hi - lo)
    if m in (3, 6, 9):
        w = _round_half_even(span / 3)
        pts = [lo, lo + w, lo + 2 * w, hi]
    elif m == 7:
        w = _round_half_even(span / 7)
        pts = [lo, lo + 2 * w, lo + 5 * w, hi]
    elif m in (2, 4, 8):
        w = _round_half_even(span / 4)
        pts = [lo, lo + w, lo + 2 * w, lo + 3 * w, hi]
    elif m in (1, 5, 10):
        w = _round_half_even(span / 5)
        pts = [lo, lo + w, lo + 2 * w, lo + 3 * w, lo + 4 * w, hi]
    else:
        return []
    return [min(p, hi) for p in pts]


def intuitive_points(lo: int, hi: int, depth: int = 2) -> list[int]:
    """Distinct sorted endpoints of the last level of a depth-level 3-4-5 split."""
    parts = [(lo, hi)]
    for level in range(1, depth + 1):
        if level == depth:
            pts = set()
            for a, b in parts:
                pts.update(split_345(a, b))
            return sorted(pts)
        nxt = []
        for a, b in parts:
            e = split_345(a, b)
            nxt += list(zip(e[:-1], e[1:]))
        parts = nxt
    return []


def intuitive_cuts(df: DataFrame, x: str, depth: int = 2) -> DataFrame:
    """(value): the 3-4-5 rule cut points of x over its range, ``depth`` levels.

    Only the minimum and maximum are needed, so the table is read by one
    aggregate; the cut arithmetic works on those two numbers. The input must
    be non-negative integers.
    """
    spark = df.sparkSession
    stats = first_row(df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")))
    lo, hi = stats.get("lo"), stats.get("hi")
    if lo is None:
        return spark.createDataFrame([], "value bigint")
    if lo < 0:
        raise ValueError("intuitive_cuts needs non-negative values")
    lo, hi = math.floor(lo), math.ceil(hi)
    pts = intuitive_points(int(lo), int(hi), depth)
    return spark.createDataFrame([(int(p),) for p in pts], "value bigint")


def apply_cuts(df: DataFrame, x: str, cuts: list[int | float], out: str = "interval") -> DataFrame:
    """Add ``out`` = number of cut values strictly below x (a short cut list)."""
    return df.withColumn(out, count_below_values(x, cuts))


def approx_quantile_cuts(df: DataFrame, x: str, intervals: int = 20, accuracy: int = 10000) -> DataFrame:
    """(j, value) for j = 1..intervals-1: approximate equal-frequency cut points.

    Each value is observed and its rank lies within about N / accuracy of
    j * N / intervals; the sketches merge across partitions.
    """
    probs = [j / intervals for j in range(1, intervals)]
    q = df.agg(F.percentile_approx(nan_to_null(F.col(x)), probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("j", "value")).select(
        (F.col("j") + 1).cast("int").alias("j"), F.col("value").cast(df.schema[x].dataType).alias("value")
    )
