"""Districts: foot traffic and spring-water tests side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.columns import utc_date
from prepkit.plans import foot, water
from prepkit.sources.tables import FOOT_COUNTS


def district_monthly_panel(spark: SparkSession, base: str) -> DataFrame:
    """Visitors, water tests and failed tests per district and UTC month.

    Each table is added up by itself before the two meet, so neither can
    multiply the other's rows. A district and month of one table only is kept.
    """
    def month(at: str) -> F.Column:
        return F.trunc(utc_date(at), "month").alias("month")

    # A record without any count adds nothing, not 0.
    counted = F.aggregate(F.array_compact(F.array(*FOOT_COUNTS)), F.lit(0).cast("long"), lambda a, b: a + b)
    visitors = F.when(F.coalesce(*FOOT_COUNTS).isNotNull(), counted)
    people = foot.records(spark, base).groupBy("district", month("observed_at")).agg(F.sum(visitors).alias("visitors"))
    tests = water.distinct_tests(spark, base).groupBy("district", month("sampled_at")).agg(
        F.count(F.lit(1)).alias("tests"), F.count_if(F.trim("verdict") == water.FAIL).alias("failed")
    )
    both = people.unionByName(tests, allowMissingColumns=True)
    return both.groupBy("district", "month").agg(
        F.sum("visitors").alias("visitors"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tests", "failed")]
    )


DISTRICT_PANEL_SQL = f"""
WITH f AS (SELECT DISTINCT ON (record_id) * FROM foot_traffic),
p AS (SELECT district, CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS month,
             CAST(sum(list_sum([{", ".join(FOOT_COUNTS)}])) AS BIGINT) AS visitors FROM f GROUP BY ALL),
w AS (SELECT DISTINCT ON (test_id) * FROM water_tests),
t AS (SELECT district, CAST(date_trunc('month', timezone('UTC', sampled_at)) AS DATE) AS month,
             count(*) AS tests, count(*) FILTER (trim(verdict) = '{water.FAIL}') AS failed FROM w GROUP BY ALL)
SELECT coalesce(p.district, t.district) AS district, coalesce(p.month, t.month) AS month, visitors,
       coalesce(tests, 0) AS tests, coalesce(failed, 0) AS failed
FROM p FULL JOIN t ON p.district IS NOT DISTINCT FROM t.district AND p.month = t.month
"""
