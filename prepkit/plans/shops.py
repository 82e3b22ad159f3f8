"""Designated small businesses: distinct counts, shares, contingency tables
and the independence of designation kind and city.

Cities are Zipf-skewed and compared exactly as stored (a trailing blank or a
decomposed Unicode spelling is another category).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.cleaning import spelling_table
from prepkit.operators.joins import join_small
from prepkit.operators.relational import count_distinct_columns, counts_with_share
from prepkit.operators.stats import chi_square_test, contingency_table
from prepkit.sources.catalog import insert_select, load_table, write_table
from prepkit.sources.tables import read_table

TEXT_COLUMNS = ["shop_name", "city", "designation", "address"]


def _shops(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shops")


def count_distinct_shops(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct non-NULL values of each text column of shops."""
    return count_distinct_columns(_shops(spark, base), TEXT_COLUMNS)


DISTINCT_TEXT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM shops"
    for c in TEXT_COLUMNS
)


def shop_counts_with_share(spark: SparkSession, base: str) -> DataFrame:
    """Shops per city and the city's share of all shops."""
    return counts_with_share(_shops(spark, base), ["city"], name="shops").select(
        "city", F.col("shops").cast("long"), "share"
    )


CITY_SHARES_SQL = """
SELECT city, count(*) AS shops, count(*) / sum(count(*)) OVER () AS share FROM shops GROUP BY city
"""


def contingency_table_shops(spark: SparkSession, base: str) -> DataFrame:
    """Observed and expected counts for every pair of seen city and designation."""
    return contingency_table(_shops(spark, base), "city", "designation")


CITY_DESIGNATION_TABLE_SQL = """
WITH t AS (SELECT city, designation FROM shops WHERE city IS NOT NULL AND designation IS NOT NULL),
o AS (SELECT city, designation, count(*) AS observed FROM t GROUP BY ALL),
a AS (SELECT city, count(*) AS ra FROM t GROUP BY city),
b AS (SELECT designation, count(*) AS cb FROM t GROUP BY designation),
n AS (SELECT count(*) AS n FROM t)
SELECT a.city, b.designation, CAST(coalesce(o.observed, 0) AS BIGINT) AS observed,
       a.ra * b.cb / CAST(n.n AS DOUBLE) AS expected
FROM a CROSS JOIN b CROSS JOIN n
LEFT JOIN o ON o.city = a.city AND o.designation = b.designation
"""


def shop_designation_independence(spark: SparkSession, base: str,
                                  table: str = "shop_register") -> DataFrame:
    """Load shops into a table, then test designation against city (chi-square)."""
    loaded = load_table(_shops(spark, base), table)
    test = chi_square_test(loaded, "city", "designation")
    return test.select(
        "statistic", "dof", "p_value", "n",
        F.col("rows").alias("cities"), F.col("columns").alias("designations"),
    )


def city_designation_counts(shops: DataFrame) -> DataFrame:
    """Shops per (city, designation) as stored; a NULL designation is its own group."""
    return shops.groupBy("city", "designation").agg(F.count(F.lit(1)).alias("shops"))


def insert_select_append(spark: SparkSession, base: str, table: str = "shop_counts") -> DataFrame:
    """Append the per-(city, designation) counts into the existing ``table``
    by insert-select and return the table's contents."""
    return insert_select(city_designation_counts(_shops(spark, base)), table)


SHOP_COUNTS_SQL = "SELECT city, designation, count(*) AS shops FROM shops GROUP BY city, designation"

SHOP_COUNTS_DDL = "city string, designation string, shops bigint"


def city_spelling_repair(spark: SparkSession, base: str, table: str = "shops_repaired") -> DataFrame:
    """Bring the spellings of a city together: write all shops with their repaired
    city as ``table`` and return the table of stored and repaired spellings."""
    shops = _shops(spark, base)
    spellings = spelling_table(shops, "city", "shops").withColumnRenamed("repaired", "city")
    repaired = join_small(
        shops.withColumnRenamed("city", "spelling"), spellings.select("spelling", "city"), "spelling", "left"
    )
    write_table(repaired.select(*shops.columns), table)
    cities = spellings.groupBy("city").agg(F.sum("shops").alias("city_shops"))
    return join_small(spellings, cities, "city").select("spelling", "city", "shops", "city_shops")


CITY_SPELLINGS_SQL = r"""
WITH s AS (SELECT city AS spelling, regexp_replace(nfc_normalize(city), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city,
                  count(*) AS shops FROM shops GROUP BY ALL)
SELECT spelling, city, shops, CAST(sum(shops) OVER (PARTITION BY city) AS BIGINT) AS city_shops FROM s
"""
