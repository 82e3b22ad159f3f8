"""Foot traffic: visitor totals, histograms, smoothing, cubes, correlation,
sampling and clustering.

``foot_traffic`` is the largest table. A record may be delivered twice
(identical rows with the same ``record_id``) and one cell holds about a tenth
of all rows; jobs keep one row per record and never window over a cell or a
bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.columns import bin_index, row_total, utc_date, utc_hour
from prepkit.operators.cleaning import dedupe
from prepkit.operators.kmeans import kmeans_labels
from prepkit.operators.relational import TOTAL_LABEL, data_cube, histogram
from prepkit.operators.sampling import sample_exact as draw_exact
from prepkit.operators.sampling import stratified_sample
from prepkit.operators.smoothing import (
    smooth_bin_approx_median,
    smooth_bin_boundary as snap_to_edge,
    smooth_bin_mean as bin_mean,
    smooth_bin_median as bin_median,
)
from prepkit.operators.stats import correlation_matrix, scatter_grid
from prepkit.plans.sql_templates import correlation_sql
from prepkit.sources.catalog import stored, write_table
from prepkit.sources.tables import FOOT_COUNTS, read_table

WIDTH = 500
SAMPLE_SIZE = 2000
SEED = 42
CLUSTERS = 10

_TOTAL_SQL = " + ".join(FOOT_COUNTS)


def records(spark: SparkSession, base: str) -> DataFrame:
    """One row per record (re-deliveries are identical copies)."""
    return dedupe(read_table(spark, base, "foot_traffic"), "record_id")


def _with_total(spark: SparkSession, base: str, rows: DataFrame | None = None) -> DataFrame:
    return (records(spark, base) if rows is None else rows).withColumn("total", row_total(FOOT_COUNTS))


def row_total_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Visitors per record over the ten sex-by-age columns (NULL if any is NULL)."""
    return _with_total(spark, base).select("record_id", "total")


ROW_TOTAL_SQL = f"SELECT DISTINCT record_id, {_TOTAL_SQL} AS total FROM foot_traffic"


def histogram_visitor_totals(spark: SparkSession, base: str, width: int = 100,
                             rows: DataFrame | None = None) -> DataFrame:
    """Records per non-empty bin of total visitors (width 100)."""
    return histogram(_with_total(spark, base, rows), "total", width)


VISITOR_HISTOGRAM_SQL = f"""
WITH t AS (SELECT DISTINCT record_id, {_TOTAL_SQL} AS total FROM foot_traffic)
SELECT CAST(floor(total / 100) AS BIGINT) AS bin, CAST(floor(total / 100) * 100 AS BIGINT) AS lower,
       count(*) AS records
FROM t WHERE total IS NOT NULL GROUP BY 1, 2
"""


def scatter_grid_counts(spark: SparkSession, base: str, width: int = 100) -> DataFrame:
    """Records per cell of a 100-by-100 grid of m20 versus f20."""
    return scatter_grid(records(spark, base), "m20", "f20", width)


SCATTER_GRID_SQL = """
WITH t AS (SELECT DISTINCT record_id, m20, f20 FROM foot_traffic)
SELECT CAST(floor(m20 / 100) AS BIGINT) AS bx, CAST(floor(f20 / 100) AS BIGINT) AS "by", count(*) AS records
FROM t WHERE m20 IS NOT NULL AND f20 IS NOT NULL GROUP BY 1, 2
"""


def _f20(spark: SparkSession, base: str) -> DataFrame:
    return records(spark, base).select("record_id", "f20")


def smooth_bin_mean(spark: SparkSession, base: str) -> DataFrame:
    """f20 replaced by the rounded mean of its bin of width 500."""
    return bin_mean(_f20(spark, base), "f20", WIDTH)


SMOOTH_MEAN_SQL = """
WITH t AS (SELECT DISTINCT record_id, f20 FROM foot_traffic),
m AS (SELECT floor(f20 / 500) AS b, round(avg(f20)) AS s FROM t WHERE f20 IS NOT NULL GROUP BY 1)
SELECT t.record_id, t.f20, CAST(m.s AS BIGINT) AS f20_smoothed
FROM t LEFT JOIN m ON floor(t.f20 / 500) = m.b
"""


def smooth_bin_median(spark: SparkSession, base: str) -> DataFrame:
    """f20 replaced by the rounded exact median of its bin of width 500."""
    return bin_median(_f20(spark, base), "f20", WIDTH)


SMOOTH_MEDIAN_SQL = """
WITH t AS (SELECT DISTINCT record_id, f20 FROM foot_traffic),
m AS (SELECT floor(f20 / 500) AS b, round(median(f20)) AS s FROM t WHERE f20 IS NOT NULL GROUP BY 1)
SELECT t.record_id, t.f20, CAST(m.s AS BIGINT) AS f20_smoothed
FROM t LEFT JOIN m ON floor(t.f20 / 500) = m.b
"""


def smooth_bin_boundary(spark: SparkSession, base: str) -> DataFrame:
    """f20 snapped to the nearer edge of its bin (upper edge on ties)."""
    return snap_to_edge(_f20(spark, base), "f20", WIDTH)


SMOOTH_BOUNDARY_SQL = """
WITH t AS (SELECT DISTINCT record_id, f20, floor(f20 / 500) AS b FROM foot_traffic)
SELECT record_id, f20,
       CAST(CASE WHEN f20 - 500 * b < 500 * (b + 1) - f20 THEN 500 * b ELSE 500 * (b + 1) END AS BIGINT)
         AS f20_smoothed
FROM t
"""


def approx_bin_median(spark: SparkSession, base: str) -> DataFrame:
    """f20 replaced by an approximate median (an observed value) of its bin."""
    return smooth_bin_approx_median(_f20(spark, base), "f20", WIDTH)


def approx_distinct_cells(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct cells per district (HyperLogLog++, 1% target error)."""
    return read_table(spark, base, "foot_traffic").groupBy("district").agg(
        F.approx_count_distinct("cell_id", rsd=0.01).cast("long").alias("cells")
    )


def foot_traffic_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson matrix of the ten sex-by-age columns (100 ordered pairs)."""
    return correlation_matrix(records(spark, base), FOOT_COUNTS)


FOOT_CORRELATION_SQL = (
    "WITH t AS (SELECT DISTINCT * FROM foot_traffic) "
    + correlation_sql("t", FOOT_COUNTS)
)


def district_visitor_cube(spark: SparkSession, base: str) -> DataFrame:
    """Visitors and records by district and UTC hour of day, all four groupings."""
    df = _with_total(spark, base).withColumn(
        "hour", F.lpad(utc_hour("observed_at").cast("string"), 2, "0")
    )
    return data_cube(
        df, ["district", "hour"], {"visitors": F.col("total")}, counts={"records": F.lit(1)}
    ).select("gid", "district", "hour", F.col("visitors").cast("long"), "records")


DISTRICT_CUBE_SQL = f"""
WITH t AS (SELECT DISTINCT record_id, district, strftime(timezone('UTC', observed_at), '%H') AS hour,
                  {_TOTAL_SQL} AS total FROM foot_traffic)
SELECT CAST(GROUPING(district, hour) AS INTEGER) AS gid,
       CASE WHEN GROUPING(district) = 1 THEN '{TOTAL_LABEL}' ELSE district END AS district,
       CASE WHEN GROUPING(hour) = 1 THEN '{TOTAL_LABEL}' ELSE hour END AS hour,
       CAST(sum(total) AS BIGINT) AS visitors, count(*) AS records
FROM t GROUP BY CUBE (district, hour)
"""


def sample_exact(spark: SparkSession, base: str, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Exactly min(2000, N) distinct records drawn uniformly without replacement."""
    return draw_exact(records(spark, base).select("record_id", "cell_id"), "record_id", n, seed)


def sample_by_histogram(spark: SparkSession, base: str, n: int = SAMPLE_SIZE,
                        seed: int = SEED, rows: DataFrame | None = None) -> DataFrame:
    """Stratified sample with strata the visitor-total bins of width 100."""
    binned = _with_total(spark, base, rows).filter(F.col("total").isNotNull()).select(
        "record_id", bin_index("total", 100).alias("bin")
    )
    return stratified_sample(binned, "bin", "record_id", n, seed).select("record_id", "bin")


def _clusters(rows: DataFrame, seed: int = SEED):
    return kmeans_labels(rows, "record_id", FOOT_COUNTS, CLUSTERS, seed)


def kmeans_clusters(spark: SparkSession, base: str, seed: int = SEED,
                    sizes_table: str = "foot_traffic_cluster_sizes") -> DataFrame:
    """k-means (k = 10) on the unscaled counts of complete records.

    Writes the size of each cluster as ``sizes_table``.
    """
    labels, sizes = _clusters(records(spark, base), seed)
    write_table(sizes, sizes_table)
    return labels


def sample_by_cluster(spark: SparkSession, base: str, n: int = SAMPLE_SIZE, seed: int = SEED,
                      labels: DataFrame | None = None) -> DataFrame:
    """Stratified sample with the k-means clusters as strata."""
    if labels is None:
        labels, _ = _clusters(records(spark, base), seed)
    return stratified_sample(labels, "cluster", "record_id", n, seed).select("record_id", "cluster")


def foot_traffic_reduction(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """The four data reductions run together, as one tagged result.

    (method, stratum, record_id, records): 'exact' sample rows, 'histogram'
    bins with their record counts (record_id NULL), 'histogram_sample' and
    'cluster_sample' stratified draws with their stratum.
    """
    # Removing repeated deliveries moves the whole table, so it is done once for all.
    rows = stored(records(spark, base).select("record_id", *FOOT_COUNTS))
    exact = draw_exact(rows.select("record_id"), "record_id", SAMPLE_SIZE, seed).select(
        F.lit("exact").alias("method"), F.lit(None).cast("long").alias("stratum"),
        "record_id", F.lit(1).cast("long").alias("records"),
    )
    hist = histogram_visitor_totals(spark, base, rows=rows).select(
        F.lit("histogram").alias("method"), F.col("bin").alias("stratum"),
        F.lit(None).cast("long").alias("record_id"), "records",
    )
    by_hist = sample_by_histogram(spark, base, seed=seed, rows=rows).select(
        F.lit("histogram_sample").alias("method"), F.col("bin").alias("stratum"),
        "record_id", F.lit(1).cast("long").alias("records"),
    )
    labels, _ = _clusters(rows, seed)
    by_cluster = sample_by_cluster(spark, base, seed=seed, labels=labels).select(
        F.lit("cluster_sample").alias("method"), F.col("cluster").cast("long").alias("stratum"),
        "record_id", F.lit(1).cast("long").alias("records"),
    )
    return exact.unionByName(hist).unionByName(by_hist).unionByName(by_cluster)


def cell_hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean visitors per cell and UTC hour of day over the records that have a total."""
    return _with_total(spark, base).groupBy("cell_id", utc_hour("observed_at").alias("hour")).agg(
        F.avg("total").alias("visitors_mean"), F.count("total").alias("records")
    )


HOURLY_PROFILE_SQL = f"""
WITH t AS (SELECT DISTINCT record_id, cell_id, CAST(hour(timezone('UTC', observed_at)) AS INTEGER) AS hour,
                  {_TOTAL_SQL} AS total FROM foot_traffic)
SELECT cell_id, hour, avg(total) AS visitors_mean, count(total) AS records FROM t GROUP BY cell_id, hour
"""

PUBLISHED_AFTER_HOURS = 48  # a day's totals are published this long after the day begins


def late_load_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Cells and days whose published visitor totals changed by records loaded
    after publication, with the published and the corrected total."""
    day = utc_date("observed_at")
    published_at = F.unix_date(day).cast("long") * 86400 + PUBLISHED_AFTER_HOURS * 3600
    visitors = sum((F.coalesce(F.col(c), F.lit(0)) for c in FOOT_COUNTS), F.lit(0))
    marked = records(spark, base).select(
        "cell_id", day.alias("day"), visitors.alias("visitors"),
        (F.unix_seconds("loaded_at") >= published_at).alias("late"),
    )
    return marked.groupBy("cell_id", "day").agg(
        F.sum(F.when(F.col("late"), 0).otherwise(F.col("visitors"))).cast("long").alias("published"),
        F.sum("visitors").cast("long").alias("corrected"),
        F.count_if("late").alias("late_records"),
    ).filter(F.col("late_records") > 0)


LATE_CORRECTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT record_id, cell_id, date_trunc('day', timezone('UTC', observed_at)) AS start,
                  timezone('UTC', loaded_at) AS loaded, {" + ".join(f"coalesce({c}, 0)" for c in FOOT_COUNTS)} AS v
           FROM foot_traffic),
m AS (SELECT *, loaded >= start + INTERVAL 48 HOUR AS late FROM t)
SELECT cell_id, CAST(start AS DATE) AS day,
       CAST(coalesce(sum(v) FILTER (WHERE NOT late), 0) AS BIGINT) AS published,
       CAST(sum(v) AS BIGINT) AS corrected, count(*) FILTER (WHERE late) AS late_records
FROM m GROUP BY cell_id, start HAVING late_records > 0
"""
