"""Spring-water quality tests: missing-value handling and cleaning.

``water_tests`` may deliver a test more than once (equal ``test_id`` means an
identical row), and bacteria / nitrate are missing as NULL or NaN. Every job
first keeps one row per test and treats NaN as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.columns import nan_to_null, utc_year
from prepkit.operators.cleaning import (
    dedupe,
    drop_missing,
    fill_constant,
    fill_group_mean,
    fill_mean,
    fill_regression,
    nans_to_nulls,
)
from prepkit.operators.joins import first_row, join_small
from prepkit.operators.stats import linear_regression
from prepkit.sources.catalog import write_table
from prepkit.sources.tables import read_declared, read_table

PASS, FAIL = "적합", "부적합"  # the two valid verdicts: "pass" and "fail"
OUT = ["test_id", "verdict", "bacteria", "nitrate"]


def distinct_tests(spark: SparkSession, base: str) -> DataFrame:
    """One row per test, NaN measurements turned into NULL."""
    return nans_to_nulls(dedupe(read_table(spark, base, "water_tests"), "test_id"))


def drop_missing_tests(spark: SparkSession, base: str) -> DataFrame:
    """Tests with no missing value in any column (blank-padded verdicts and
    -1 nitrate markers are values, not missing)."""
    return drop_missing(distinct_tests(spark, base)).select(*OUT)


TESTS_WITHOUT_MISSING_SQL = """
WITH t AS (SELECT DISTINCT * FROM water_tests)
SELECT test_id, verdict, bacteria, nitrate FROM t
WHERE spring_name IS NOT NULL AND district IS NOT NULL AND sampled_at IS NOT NULL
  AND verdict IS NOT NULL
  AND bacteria IS NOT NULL AND NOT isnan(bacteria)
  AND nitrate IS NOT NULL AND NOT isnan(nitrate)
"""


def fill_constant_tests(spark: SparkSession, base: str) -> DataFrame:
    """Missing bacteria / nitrate become 0.0 and a missing verdict the text '0'."""
    return fill_constant(distinct_tests(spark, base).select(*OUT), 0, ["verdict", "bacteria", "nitrate"])


TESTS_FILLED_WITH_ZERO_SQL = """
WITH t AS (SELECT DISTINCT test_id, verdict, bacteria, nitrate FROM water_tests)
SELECT test_id, coalesce(verdict, '0') AS verdict,
       CASE WHEN bacteria IS NULL OR isnan(bacteria) THEN 0.0 ELSE bacteria END AS bacteria,
       CASE WHEN nitrate IS NULL OR isnan(nitrate) THEN 0.0 ELSE nitrate END AS nitrate
FROM t
"""


def fill_mean_tests(spark: SparkSession, base: str) -> DataFrame:
    """Missing bacteria / nitrate take the mean over the tests where present."""
    return fill_mean(distinct_tests(spark, base).select(*OUT), ["bacteria", "nitrate"])


TESTS_FILLED_WITH_MEAN_SQL = """
WITH t AS (SELECT DISTINCT test_id, verdict,
                  CASE WHEN isnan(bacteria) THEN NULL ELSE bacteria END AS bacteria,
                  CASE WHEN isnan(nitrate) THEN NULL ELSE nitrate END AS nitrate
           FROM water_tests),
m AS (SELECT avg(bacteria) AS mb, avg(nitrate) AS mn FROM t)
SELECT test_id, verdict, coalesce(bacteria, mb) AS bacteria, coalesce(nitrate, mn) AS nitrate
FROM t CROSS JOIN m
"""


def fill_class_mean_tests(spark: SparkSession, base: str) -> DataFrame:
    """Missing values take the mean of the test's verdict class (as stored)."""
    return fill_group_mean(distinct_tests(spark, base).select(*OUT), ["bacteria", "nitrate"], "verdict")


TESTS_FILLED_WITH_CLASS_MEAN_SQL = """
WITH t AS (SELECT DISTINCT test_id, verdict,
                  CASE WHEN isnan(bacteria) THEN NULL ELSE bacteria END AS bacteria,
                  CASE WHEN isnan(nitrate) THEN NULL ELSE nitrate END AS nitrate
           FROM water_tests),
m AS (SELECT verdict, avg(bacteria) AS mb, avg(nitrate) AS mn FROM t
      WHERE verdict IS NOT NULL GROUP BY verdict)
SELECT t.test_id, t.verdict, coalesce(t.bacteria, m.mb) AS bacteria,
       coalesce(t.nitrate, m.mn) AS nitrate
FROM t LEFT JOIN m ON t.verdict = m.verdict
"""


def fill_regression_tests(spark: SparkSession, base: str) -> DataFrame:
    """Fill nitrate from bacteria and bacteria from nitrate by two separate
    least-squares lines fitted on complete pairs."""
    return fill_regression(distinct_tests(spark, base).select(*OUT), "bacteria", "nitrate")


TESTS_FILLED_BY_REGRESSION_SQL = """
WITH t AS (SELECT DISTINCT test_id, verdict,
                  CASE WHEN isnan(bacteria) THEN NULL ELSE bacteria END AS bacteria,
                  CASE WHEN isnan(nitrate) THEN NULL ELSE nitrate END AS nitrate
           FROM water_tests),
f AS (SELECT regr_intercept(nitrate, bacteria) AS a1, regr_slope(nitrate, bacteria) AS b1,
             regr_intercept(bacteria, nitrate) AS a2, regr_slope(bacteria, nitrate) AS b2
      FROM t)
SELECT test_id, verdict,
       CASE WHEN bacteria IS NULL AND nitrate IS NOT NULL THEN a2 + b2 * nitrate ELSE bacteria END
         AS bacteria,
       CASE WHEN nitrate IS NULL AND bacteria IS NOT NULL THEN a1 + b1 * bacteria ELSE nitrate END
         AS nitrate
FROM t CROSS JOIN f
"""


def class_mean_attach(spark: SparkSession, base: str) -> DataFrame:
    """Each test with its verdict class's mean bacteria and test count.

    Tests with a NULL verdict form one class of their own.
    """
    tests = distinct_tests(spark, base).select("test_id", "verdict", "bacteria")
    stats = tests.groupBy(F.col("verdict").alias("_class")).agg(
        F.avg("bacteria").alias("class_mean"), F.count(F.lit(1)).alias("class_tests")
    )
    joined = join_small(tests, stats, F.col("verdict").eqNullSafe(F.col("_class")), "left")
    return joined.select("test_id", "verdict", "bacteria", "class_mean",
                         F.col("class_tests").cast("long"))


CLASS_MEAN_ATTACHED_SQL = """
WITH t AS (SELECT DISTINCT test_id, verdict,
                  CASE WHEN isnan(bacteria) THEN NULL ELSE bacteria END AS bacteria
           FROM water_tests),
m AS (SELECT verdict, avg(bacteria) AS class_mean, count(*) AS class_tests FROM t GROUP BY verdict)
SELECT t.test_id, t.verdict, t.bacteria, m.class_mean, CAST(m.class_tests AS BIGINT) AS class_tests
FROM t JOIN m ON t.verdict IS NOT DISTINCT FROM m.verdict
"""


def linear_regression_tests(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares fit of nitrate on bacteria with r, stderr and p-value."""
    return linear_regression(distinct_tests(spark, base), "bacteria", "nitrate")


def water_quality_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Raw tests to a cleaned table.

    Reads with the declared schema, keeps one row per test, trims the
    verdict, sets aside (quarantines) tests whose verdict is missing or not
    one of the two valid values, treats NaN and negative measurements as
    missing, and fills missing bacteria / nitrate with the mean of the
    verdict class. Writes the quarantine and the cleaned tests as tables.
    """
    raw = dedupe(read_declared(spark, base, "water_tests"), "test_id")
    trimmed = raw.withColumn("verdict", F.trim(F.col("verdict")))
    valid = F.col("verdict").isin(PASS, FAIL)
    write_table(trimmed.filter(~F.coalesce(valid, F.lit(False))), "water_tests_quarantine")
    kept = trimmed.filter(valid).withColumns(
        {c: F.when(nan_to_null(c) >= 0, F.col(c)) for c in ("bacteria", "nitrate")}
    )
    cleaned = fill_group_mean(kept.select(*OUT), ["bacteria", "nitrate"], "verdict")
    return write_table(cleaned, "water_tests_clean")


CLEANED_TESTS_SQL = """
WITH t AS (SELECT DISTINCT test_id, trim(verdict) AS verdict,
                  CASE WHEN bacteria >= 0 AND NOT isnan(bacteria) THEN bacteria END AS bacteria,
                  CASE WHEN nitrate >= 0 AND NOT isnan(nitrate) THEN nitrate END AS nitrate
           FROM water_tests),
k AS (SELECT * FROM t WHERE verdict IN ('적합', '부적합')),
m AS (SELECT verdict, avg(bacteria) AS mb, avg(nitrate) AS mn FROM k GROUP BY verdict)
SELECT k.test_id, k.verdict, coalesce(k.bacteria, m.mb) AS bacteria,
       coalesce(k.nitrate, m.mn) AS nitrate
FROM k JOIN m ON k.verdict = m.verdict
"""


def fill_method_comparison(spark: SparkSession, base: str, measure_from: int = 2025) -> DataFrame:
    """How far each way of filling would miss values that are known.

    Estimates are fitted on tests sampled before ``measure_from`` and compared
    with the known values of the later ones: root mean squared error per column
    and method. Negative measurements are markers, not values.
    """
    tests = distinct_tests(spark, base).withColumn("verdict", F.trim("verdict")).filter(
        F.col("verdict").isin(PASS, FAIL) & (F.col("bacteria") >= 0) & (F.col("nitrate") >= 0)
    )
    later = utc_year("sampled_at") >= measure_from
    pairs = [("bacteria", "nitrate"), ("nitrate", "bacteria")]
    aggs = []
    for y, x in pairs:
        aggs += [F.avg(y).alias(f"{y}_mean"), F.regr_slope(y, x).alias(f"{y}_slope"),
                 F.regr_intercept(y, x).alias(f"{y}_intercept")]
        aggs += [F.avg(F.when(F.col("verdict") == v, F.col(y))).alias(f"{y}_{v}") for v in (PASS, FAIL)]
    fit = {name: F.lit(v).cast("double") for name, v in first_row(tests.filter(~later).agg(*aggs)).items()}
    out, entries = [], []
    for y, x in pairs:
        estimates = {
            "constant": F.lit(0.0),
            "mean": fit[f"{y}_mean"],
            "class_mean": F.when(F.col("verdict") == PASS, fit[f"{y}_{PASS}"]).otherwise(fit[f"{y}_{FAIL}"]),
            "regression": fit[f"{y}_intercept"] + fit[f"{y}_slope"] * F.col(x),
        }
        for method, estimate in estimates.items():
            tag = f"{y}_{method}"
            miss = estimate - F.col(y)
            out += [F.count(miss).alias(f"n_{tag}"), F.sqrt(F.avg(miss * miss)).alias(f"e_{tag}")]
            entries.append(F.struct(F.lit(y).alias("column_name"), F.lit(method).alias("method"),
                                    F.col(f"n_{tag}").alias("tests"), F.col(f"e_{tag}").alias("rmse")))
    return tests.filter(later).agg(*out).select(F.inline(F.array(*entries)))


def _fill_errors_sql(y: str, x: str) -> str:
    estimates = {
        "constant": "0.0",
        "mean": f"(SELECT avg({y}) FROM fit)",
        "class_mean": f"(SELECT avg(f.{y}) FROM fit f WHERE f.verdict = m.verdict)",
        "regression": f"(SELECT regr_intercept({y}, {x}) FROM fit) + (SELECT regr_slope({y}, {x}) FROM fit) * {x}",
    }
    return " UNION ALL ".join(
        f"SELECT '{y}' AS column_name, '{method}' AS method, count(e - y) AS tests, sqrt(avg((e - y) ** 2)) AS rmse "
        f"FROM (SELECT {estimate} AS e, {y} AS y FROM measured m)"
        for method, estimate in estimates.items()
    )


FILL_ERRORS_SQL = (
    "WITH t AS (SELECT DISTINCT test_id, year(timezone('UTC', sampled_at)) AS year, trim(verdict) AS verdict, "
    "bacteria, nitrate FROM water_tests WHERE trim(verdict) IN ('적합', '부적합') AND bacteria >= 0 AND nitrate >= 0 "
    "AND NOT isnan(bacteria) AND NOT isnan(nitrate)), "
    "fit AS (SELECT * FROM t WHERE year < 2025), measured AS (SELECT * FROM t WHERE year >= 2025) "
    + _fill_errors_sql("bacteria", "nitrate") + " UNION ALL " + _fill_errors_sql("nitrate", "bacteria")
)
