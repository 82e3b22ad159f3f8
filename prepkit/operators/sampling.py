"""Exact, repeatable sampling and splitting.

Every row gets a uniform number u in [0, 1) from a 64-bit hash of
(seed, key), so draws depend only on the seed and the key: the same under
any partitioning and on any retry. Ties in u are broken by the key.

- ``sample_exact`` keeps the n smallest u: each task keeps its own n
  smallest rows before the merge, so no sort of the whole table is needed.
- ``stratified_sample`` draws an exact quota per stratum. Quotas sum to at
  most n, so at most n strata get one and the quota table is bounded by n.
  Only rows below a generous per-stratum threshold of u are candidates, so
  the per-stratum ranking runs over about n rows, however large a stratum is;
  a stratum short of candidates is retried with a wider threshold.
- ``smallest_fraction`` marks exactly the k = ceil(f * N) smallest u by
  counting rows per u-bucket and ranking only inside the bucket that holds
  the k-th row.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.operators.joins import first_row, join_small
from prepkit.operators.ordering import sequence_number

_U = "_u"
_MASK = 0x7FFFFFFFFFFFFFFF
_TWO_63 = float(2 ** 63)


def uniform_of(seed: int, *cols: str) -> Column:
    """A uniform number in [0, 1) from a hash of the seed and some columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit(_MASK)).cast("double") / F.lit(_TWO_63)


def uniform(key: str, seed: int) -> Column:
    """A uniform number in [0, 1) from a hash of (seed, key)."""
    return uniform_of(seed, key)


def sample_exact(df: DataFrame, key: str, n: int = 2000, seed: int = 0) -> DataFrame:
    """Exactly min(n, N) distinct rows, uniformly without replacement.

    ``key`` must be unique in ``df``.
    """
    return df.withColumn(_U, uniform(key, seed)).orderBy(_U, key).limit(n).drop(_U)


def stratified_sample(
    df: DataFrame, stratum: str, key: str, n: int = 2000, seed: int = 0
) -> DataFrame:
    """Draw floor(stratum rows * n / N) rows from each stratum, exactly.

    Rows are drawn uniformly without replacement inside the stratum; rows
    with a NULL stratum are not sampled and do not count towards N. ``key``
    must be unique in ``df``.
    """
    rows = df.filter(F.col(stratum).isNotNull())
    sizes = rows.groupBy(stratum).agg(F.count(F.lit(1)).alias("_cnt"))
    total = first_row(sizes.agg(F.sum("_cnt").alias("t"))).get("t") or 0
    if total == 0:
        return rows.limit(0)
    quotas = (
        sizes.withColumn("_q", F.floor(F.col("_cnt") * F.lit(n) / F.lit(total)).cast("long"))
        .filter(F.col("_q") > 0)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    widen = 1.0
    while True:
        # The quota table holds at most n rows (quotas sum to at most n).
        slack = (F.col("_q") + F.lit(4.0) * F.sqrt(F.col("_q")) + F.lit(10.0)) * F.lit(widen)
        threshold = F.least(F.lit(1.0), slack / F.col("_cnt"))
        cand = (
            rows.join(F.broadcast(quotas), stratum)
            .withColumn(_U, uniform(key, seed))
            .filter(F.col(_U) < threshold)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        found = cand.groupBy(stratum).agg(F.count(F.lit(1)).alias("_c"))
        # From the quotas' side, so that a stratum without any candidate counts as short too.
        short = (
            quotas.join(found, stratum, "left")
            .filter(F.coalesce("_c", F.lit(0)) < F.least("_q", "_cnt"))
            .count()
        )
        if short == 0:
            break
        if widen > 1e12:
            raise ValueError(f"{key} does not tell the rows of every stratum apart")
        cand.unpersist()
        widen *= 4.0
    w = Window.partitionBy(stratum).orderBy(_U, key)
    picked = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= F.col("_q"))
    return picked.drop("_r", "_q", "_cnt", _U)


def smallest_fraction(
    df: DataFrame, key: str, fraction: float, seed: int = 0, out: str = "selected",
    buckets: int = 65536,
) -> DataFrame:
    """Mark exactly ceil(fraction * N) rows, those with the smallest hash u.

    ``key`` must be unique in ``df``.
    """
    with_u = df.withColumn(_U, uniform(key, seed)).withColumn(
        "_b", F.floor(F.col(_U) * buckets).cast("long")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # One row per non-empty bucket: bounded by `buckets`.
    counts = with_u.groupBy("_b").agg(F.count(F.lit(1)).alias("_c")).orderBy("_b").collect()
    total = sum(r["_c"] for r in counts)
    k = math.ceil(Fraction(str(fraction)) * total)
    below, cut_bucket, need = 0, None, 0
    for r in counts:
        if below + r["_c"] >= k:
            cut_bucket, need = r["_b"], k - below
            break
        below += r["_c"]
    if k <= 0 or cut_bucket is None:
        return with_u.withColumn(out, F.lit(k > 0)).drop(_U, "_b")
    edge = with_u.filter(F.col("_b") == cut_bucket)
    ranked = sequence_number(edge, [_U, key], name="_pos").select(
        key, (F.col("_pos") < need).alias("_in_edge")
    )
    marked = join_small(with_u, ranked, key, "left")
    return marked.withColumn(
        out,
        F.when(F.col("_b") < cut_bucket, F.lit(True))
        .when(F.col("_b") == cut_bucket, F.col("_in_edge"))
        .otherwise(F.lit(False)),
    ).drop(_U, "_b", "_in_edge")


def train_test_split(
    df: DataFrame, key: str, test_size: float = 0.3, seed: int = 0, part: str = "part"
) -> DataFrame:
    """Label exactly ceil(test_size * N) rows 'test' and the rest 'train'."""
    marked = smallest_fraction(df, key, test_size, seed, out="_test")
    return marked.withColumn(
        part, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_test")
