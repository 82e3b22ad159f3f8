"""Port traffic: loading reports, smoothing, normalisation, cubes and rankings.

``port_traffic`` has monthly vessel movements per terminal; arrival counts are
heavily skewed and one port holds about a third of the reports, so per-bin
and per-port statistics reach the rows through broadcasts of small
aggregates, and positions inside a bin use range-partitioned numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.columns import utc_date, utc_year
from prepkit.operators.joins import join_small
from prepkit.operators.relational import (
    TOTAL_LABEL,
    data_cube,
    equal_width_histogram,
    latest_rows,
    pivot_conditional,
    position_in_bin,
    top_n,
)
from prepkit.operators.scaling import decimal_scale, min_max_scale, z_score
from prepkit.operators.smoothing import (
    smooth_bin_boundary,
    smooth_bin_mean,
    smooth_bin_median,
    smooth_regression,
)
from prepkit.sources.catalog import create_view, load_table, write_table
from prepkit.sources.tables import read_table

WIDTH = 500


def _traffic(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "port_traffic")


def _with_coast(spark: SparkSession, base: str) -> DataFrame:
    ports = read_table(spark, base, "ports").select("port_code", "coast", "port_name")
    return join_small(_traffic(spark, base), ports, "port_code", "left")


def port_traffic_cube(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals over all eight groupings of (coast, port_code, year)."""
    df = _with_coast(spark, base).withColumn("year", utc_year("period_month").cast("string"))
    return data_cube(df, ["coast", "port_code", "year"], {"arrivals": F.col("arrivals")}).select(
        "gid", "coast", "port_code", "year", F.col("arrivals").cast("long")
    )


PORT_TRAFFIC_CUBE_SQL = f"""
WITH t AS (SELECT p.coast, t.port_code, CAST(year(timezone('UTC', t.period_month)) AS VARCHAR) AS year,
                  t.arrivals
           FROM port_traffic t LEFT JOIN ports p ON t.port_code = p.port_code)
SELECT CAST(GROUPING(coast, port_code, year) AS INTEGER) AS gid,
       CASE WHEN GROUPING(coast) = 1 THEN '{TOTAL_LABEL}' ELSE coast END AS coast,
       CASE WHEN GROUPING(port_code) = 1 THEN '{TOTAL_LABEL}' ELSE port_code END AS port_code,
       CASE WHEN GROUPING(year) = 1 THEN '{TOTAL_LABEL}' ELSE year END AS year,
       CAST(sum(arrivals) AS BIGINT) AS arrivals
FROM t GROUP BY CUBE (coast, port_code, year)
"""


def top_ports_by_arrivals(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The n ports with the most arrivals (ties by port_code) and their names."""
    totals = _traffic(spark, base).groupBy("port_code").agg(F.sum("arrivals").alias("arrivals"))
    top = top_n(totals, [F.desc("arrivals"), F.asc("port_code")], n)
    names = read_table(spark, base, "ports").select("port_code", "port_name")
    return join_small(top, names, "port_code", "left").select(
        "place", "port_code", "port_name", F.col("arrivals").cast("long")
    )


TOP_PORTS_SQL = """
WITH s AS (SELECT port_code, CAST(sum(arrivals) AS BIGINT) AS arrivals FROM port_traffic GROUP BY port_code),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY arrivals DESC, port_code) AS INTEGER) AS place FROM s)
SELECT r.place, r.port_code, p.port_name, r.arrivals
FROM r LEFT JOIN ports p ON r.port_code = p.port_code WHERE r.place <= 10
"""


def rank_within_bin(spark: SparkSession, base: str) -> DataFrame:
    """1-based position of each report inside its arrivals bin of width 500."""
    ranked = position_in_bin(_traffic(spark, base), "arrivals", "report_id", WIDTH)
    return ranked.select("report_id", "bin", "position")


RANK_WITHIN_BIN_SQL = """
SELECT report_id, CAST(floor(arrivals / 500) AS BIGINT) AS bin,
       CAST(row_number() OVER (PARTITION BY floor(arrivals / 500) ORDER BY arrivals, report_id) AS BIGINT)
         AS position
FROM port_traffic
"""


def smooth_regression_tonnage(spark: SparkSession, base: str) -> DataFrame:
    """Arrival tonnage replaced by its least-squares fit on arrivals."""
    df = _traffic(spark, base).select("report_id", "arrivals", "arrival_tonnage")
    return smooth_regression(df, "arrivals", "arrival_tonnage", out="fitted")


FITTED_TONNAGE_SQL = """
WITH f AS (SELECT regr_intercept(arrival_tonnage, arrivals) AS a, regr_slope(arrival_tonnage, arrivals) AS b
           FROM port_traffic)
SELECT report_id, arrivals, arrival_tonnage, a + b * arrivals AS fitted FROM port_traffic CROSS JOIN f
"""


def histogram_equal_bins(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of arrival tonnage, empty bins included."""
    return equal_width_histogram(_traffic(spark, base), "arrival_tonnage", bins)


EQUAL_BINS_SQL = """
WITH v AS (SELECT CAST(arrival_tonnage AS DOUBLE) AS x FROM port_traffic WHERE arrival_tonnage IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)),
x AS (SELECT CASE WHEN s.w > 0 THEN least(CAST(floor((v.x - s.lo) / s.w) AS INTEGER) + 1, 20) ELSE 20 END AS bin
      FROM v CROSS JOIN s),
c AS (SELECT bin, count(*) AS n FROM x GROUP BY bin)
SELECT b.bin, s.lo + (b.bin - 1) * s.w AS lower, s.lo + b.bin * s.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS "rows"
FROM b CROSS JOIN s LEFT JOIN c ON b.bin = c.bin
"""


def named_view_query(spark: SparkSession, base: str, view: str = "coast_monthly_traffic") -> DataFrame:
    """Create or replace a named view of monthly arrivals and departures per
    coast, then query it by name."""
    monthly = _with_coast(spark, base).groupBy("coast", "period_month").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
    )
    create_view(monthly, view)
    return spark.sql(
        f"SELECT coast, period_month, CAST(arrivals AS BIGINT) AS arrivals, "
        f"CAST(departures AS BIGINT) AS departures FROM {view}"
    )


COAST_MONTHLY_SQL = """
SELECT p.coast, t.period_month, CAST(sum(t.arrivals) AS BIGINT) AS arrivals,
       CAST(sum(t.departures) AS BIGINT) AS departures
FROM port_traffic t LEFT JOIN ports p ON t.port_code = p.port_code
GROUP BY p.coast, t.period_month
"""


def table_load_rerun(spark: SparkSession, base: str, table: str = "port_reports") -> DataFrame:
    """Load all reports into a named table twice in a row; one copy remains.

    The table is created if absent and emptied otherwise; a run stopped
    part way may leave it empty, and a rerun then leaves every row once.
    """
    reports = _traffic(spark, base)
    load_table(reports, table)
    return load_table(reports, table)


ALL_REPORTS_SQL = "SELECT * FROM port_traffic"


def port_traffic_normalisation(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals and departures by min-max, z-score and decimal scaling, side by side."""
    cols = ["arrivals", "departures"]
    kinds = ["minmax", "z", "decimal"]
    df = _traffic(spark, base).select(
        "report_id", *[F.col(c).alias(f"{c}_{k}") for c in cols for k in kinds]
    )
    # Each scaler is fitted by one aggregate and applied as literals, so the
    # three scalings end up in a single projection over the reports.
    df = min_max_scale(df, [f"{c}_minmax" for c in cols])
    df = z_score(df, [f"{c}_z" for c in cols])
    df = decimal_scale(df, [f"{c}_decimal" for c in cols])
    return df.select(
        "report_id", "arrivals_minmax", "arrivals_z", "arrivals_decimal",
        "departures_minmax", "departures_z", "departures_decimal",
    )


NORMALISED_TRAFFIC_SQL = """
WITH s AS (SELECT min(arrivals) AS amin, max(arrivals) AS amax, avg(arrivals) AS amean,
                  stddev_pop(arrivals) AS asd, length(CAST(max(abs(arrivals)) AS VARCHAR)) AS ad,
                  min(departures) AS dmin, max(departures) AS dmax, avg(departures) AS dmean,
                  stddev_pop(departures) AS dsd, length(CAST(max(abs(departures)) AS VARCHAR)) AS dd
           FROM port_traffic)
SELECT report_id,
       CASE WHEN amax = amin THEN 0.0 ELSE (arrivals - amin) / CAST(amax - amin AS DOUBLE) END AS arrivals_minmax,
       CASE WHEN asd = 0 THEN 0.0 ELSE (arrivals - amean) / asd END AS arrivals_z,
       arrivals / power(10, ad) AS arrivals_decimal,
       CASE WHEN dmax = dmin THEN 0.0 ELSE (departures - dmin) / CAST(dmax - dmin AS DOUBLE) END AS departures_minmax,
       CASE WHEN dsd = 0 THEN 0.0 ELSE (departures - dmean) / dsd END AS departures_z,
       departures / power(10, dd) AS departures_decimal
FROM port_traffic CROSS JOIN s
"""


def _smoothed(df: DataFrame, cols: list[str]) -> DataFrame:
    for c in cols:
        df = smooth_bin_mean(df, c, WIDTH, out=f"{c}_mean")
        df = smooth_bin_median(df, c, WIDTH, out=f"{c}_median")
        df = smooth_bin_boundary(df, c, WIDTH, out=f"{c}_edge")
    return df


def port_traffic_smoothing(spark: SparkSession, base: str) -> DataFrame:
    """Load reports into a table, smooth arrivals and departures by bin mean,
    bin median and bin boundary (width 500), and write the result as a table.

    Each column is binned on its own values.
    """
    reports = load_table(_traffic(spark, base), "port_reports_raw")
    cols = ["arrivals", "departures"]
    smoothed = _smoothed(reports.select("report_id", *cols), cols).select(
        "report_id",
        "arrivals", "arrivals_mean", "arrivals_median", "arrivals_edge",
        "departures", "departures_mean", "departures_median", "departures_edge",
    )
    return write_table(smoothed, "port_reports_smoothed")


PORT_SMOOTHING_SQL = """
WITH t AS (SELECT report_id, arrivals, departures,
                  floor(arrivals / 500) AS ab, floor(departures / 500) AS db FROM port_traffic),
am AS (SELECT ab, round(avg(arrivals)) AS m, round(median(arrivals)) AS md FROM t GROUP BY ab),
dm AS (SELECT db, round(avg(departures)) AS m, round(median(departures)) AS md FROM t GROUP BY db)
SELECT t.report_id,
       t.arrivals, CAST(am.m AS BIGINT) AS arrivals_mean, CAST(am.md AS BIGINT) AS arrivals_median,
       CAST(CASE WHEN t.arrivals - 500 * t.ab < 500 * (t.ab + 1) - t.arrivals THEN 500 * t.ab
                 ELSE 500 * (t.ab + 1) END AS BIGINT) AS arrivals_edge,
       t.departures, CAST(dm.m AS BIGINT) AS departures_mean, CAST(dm.md AS BIGINT) AS departures_median,
       CAST(CASE WHEN t.departures - 500 * t.db < 500 * (t.db + 1) - t.departures THEN 500 * t.db
                 ELSE 500 * (t.db + 1) END AS BIGINT) AS departures_edge
FROM t JOIN am ON t.ab = am.ab JOIN dm ON t.db = dm.db
"""


def smoothed_then_scaled_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals smoothed by bin mean (width 500), then min-max scaled."""
    df = smooth_bin_mean(_traffic(spark, base).select("report_id", "arrivals"), "arrivals", WIDTH,
                         out="smoothed")
    scaled = min_max_scale(df.withColumn("scaled", F.col("smoothed")), ["scaled"])
    return scaled.select("report_id", F.col("smoothed").cast("long"), "scaled")


SMOOTHED_SCALED_SQL = """
WITH t AS (SELECT report_id, arrivals, floor(arrivals / 500) AS b FROM port_traffic),
m AS (SELECT b, CAST(round(avg(arrivals)) AS BIGINT) AS smoothed FROM t GROUP BY b),
s AS (SELECT t.report_id, m.smoothed FROM t JOIN m ON t.b = m.b),
r AS (SELECT min(smoothed) AS lo, max(smoothed) AS hi FROM s)
SELECT report_id, smoothed,
       CASE WHEN hi = lo THEN 0.0 ELSE (smoothed - lo) / CAST(hi - lo AS DOUBLE) END AS scaled
FROM s CROSS JOIN r
"""


def restated_port_reports(spark: SparkSession, base: str) -> DataFrame:
    """The latest report per terminal and month, so that restated figures count once."""
    return latest_rows(_traffic(spark, base), ["terminal_code", "period_month"], ["reported_at", "report_id"])


LATEST_REPORTS_SQL = """
SELECT terminal_code, period_month, report_id, port_code, arrivals, arrival_tonnage, departures,
       departure_tonnage, reported_at
FROM port_traffic
QUALIFY row_number() OVER (PARTITION BY terminal_code, period_month ORDER BY reported_at DESC, report_id DESC) = 1
"""


def port_seasonal_table(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals per port and year with the twelve months side by side (m01 to
    m12, NULL without a report) and their total; restated figures count once."""
    monthly = restated_port_reports(spark, base).groupBy(
        "port_code", utc_year("period_month").alias("year"), F.month(utc_date("period_month")).alias("month")
    ).agg(F.sum("arrivals").alias("arrivals"))
    months = [f"m{m:02d}" for m in range(1, 13)]
    wide = pivot_conditional(monthly, ["port_code", "year"], "month", list(range(1, 13)), "arrivals")
    wide = wide.toDF("port_code", "year", *months)
    names = read_table(spark, base, "ports").select("port_code", "port_name")
    total = sum((F.coalesce(F.col(m), F.lit(0)) for m in months), F.lit(0))
    return join_small(wide, names, "port_code", "left").select(
        "port_code", "year", "port_name", *months, total.cast("long").alias("total")
    )


SEASONAL_TABLE_SQL = (
    f"WITH r AS ({LATEST_REPORTS_SQL}), "
    "t AS (SELECT port_code, CAST(year(timezone('UTC', period_month)) AS INTEGER) AS year, "
    "month(timezone('UTC', period_month)) AS month, arrivals FROM r) "
    "SELECT t.port_code, t.year, any_value(p.port_name) AS port_name, "
    + ", ".join(f"CAST(sum(arrivals) FILTER (WHERE month = {m}) AS BIGINT) AS m{m:02d}" for m in range(1, 13))
    + ", CAST(sum(arrivals) AS BIGINT) AS total FROM t LEFT JOIN ports p ON t.port_code = p.port_code "
    "GROUP BY t.port_code, t.year"
)
