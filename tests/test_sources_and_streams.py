"""Sources, sinks and the streaming jobs."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows
from prepkit.operators.cleaning import sentinel_to_null
from prepkit.plans import ports, universities
from prepkit.sources import catalog
from prepkit.sources.csv import read_csv, write_csv
from prepkit.streaming import aggregates, jobs


def test_ms949_csv_round_trip(spark):
    # Made-up rows for the test; the second name has an extended Hangul syllable.
    rows = [(1, "부산똠", None), (2, "서울", 7)]
    df = spark.createDataFrame(rows, "id long, name string, n long")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, "id long, name string, n long")
    assert sorted(tuple(r) for r in back.rows.collect()) == rows
    assert back.quarantine.count() == 0


def test_csv_returns_odd_texts_unchanged(spark):
    texts = ["", None, " a ", "\tb", ' "x"', '"', '""', "a,b", "two\nlines", "two\r\nlines", "\r", "\n", "\\", '\\"', "NULL", "가"]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(spark.createDataFrame(rows, "id long, a string, b string"), path, rows_per_file=50)
    back = read_csv(spark, path, "id long, a string, b string")
    assert sorted(tuple(r) for r in back.rows.collect()) == rows
    assert back.quarantine.count() == 0


def test_csv_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        # Made-up export with one line whose count is not a number.
        fh.write("id,n\n1,5\n2,five\n3,\n")
    read = read_csv(spark, folder, "id long, n long", encoding="UTF-8")
    assert sorted(tuple(r) for r in read.rows.collect()) == [(1, 5), (3, None)]
    assert read.quarantine.count() == 1


def test_load_table_rerun_keeps_one_copy(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    first = ports.table_load_rerun(spark, base, table="rerun_check").count()
    again = ports.table_load_rerun(spark, base, table="rerun_check").count()
    assert first == again == duck(base).sql("SELECT count(*) FROM port_traffic").fetchall()[0][0]


def test_stopped_load_leaves_one_copy_after_a_rerun(spark):
    rows = spark.range(100)
    catalog.load_table(rows, "stopped_check")
    # A made-up fault that stops the refill part way.
    broken = rows.select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        catalog.load_table(broken, "stopped_check")
    assert catalog.load_table(rows, "stopped_check").distinct().count() == 100
    assert spark.table("stopped_check").count() == 100


def test_sentinel_round_trip(spark, data_dir):
    base = f"{data_dir}/odd"
    universities.sentinel_roundtrip(spark, base, table="encoded_check")
    decoded = universities.read_decoded_counts(spark, "encoded_check")
    expected = duck(base).sql(
        "SELECT record_id, registered, attending, on_leave, faculty FROM universities").fetchall()
    assert same_rows([tuple(r) for r in decoded.collect()], expected)


def test_insert_select_appends(spark, data_dir):
    from prepkit.plans import shops
    base = f"{data_dir}/sf0.001"
    catalog.create_empty_table(spark, "append_check", shops.SHOP_COUNTS_DDL)
    shops.insert_select_append(spark, base, "append_check")
    twice = shops.insert_select_append(spark, base, "append_check")
    assert twice.groupBy().sum("shops").first()[0] == 2 * spark.read.parquet(f"{base}/shops.parquet").count()


def test_stream_restart_neither_loses_nor_doubles(spark, data_dir):
    base = f"{data_dir}/odd"
    source = tempfile.mkdtemp(prefix="stream-src-")
    parts = spark.read.parquet(f"{base}/foot_traffic.parquet").repartition(6)
    staged = tempfile.mkdtemp(prefix="stream-stage-")
    parts.write.mode("overwrite").parquet(staged + "/all")
    files = sorted(glob.glob(staged + "/all/*.parquet"))
    run_dir = aggregates.new_run_dir(spark, "restart_check")
    for f in files[:3]:
        shutil.copy(f, source)
    aggregates.run_cell_totals(spark, source, run_dir, max_files=1)
    for f in files[3:]:
        shutil.copy(f, source)
    # Files delivered again must not be counted twice either.
    shutil.copy(files[0], os.path.join(source, "again.parquet"))
    got = aggregates.run_cell_totals(spark, source, run_dir, max_files=2)
    expected = duck(base).sql(jobs.CELL_DAY_TOTALS_SQL).fetchall()
    assert same_rows([tuple(r) for r in got.collect()], expected)


def test_decode_helper(spark):
    df = spark.createDataFrame([(1, -1), (2, 5)], "k long, v long")
    assert [r["v"] for r in sentinel_to_null(df, ["v"]).orderBy("k").collect()] == [None, 5]
