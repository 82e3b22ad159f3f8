"""Removal of rows that were delivered again."""

from prepkit.operators.cleaning import dedupe


def test_each_key_once_and_the_work_stays_dealt_out(spark):
    df = spark.range(5000).selectExpr("id % 3000 AS id", "id % 3000 * 2 AS twice").union(spark.createDataFrame([(None, 1), (None, 1)], "id long, twice long"))
    found = dedupe(df, "id")
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted((r["id"], r["twice"]) for r in found.na.drop().collect()) == [(i, 2 * i) for i in range(3000)]
    assert found.count() == 3001
