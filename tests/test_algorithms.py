"""Iterative and statistical operators against direct Python versions,
hand-worked cases, and their laws."""

import math
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from prepkit.functions.distributions import chi2_sf, t_two_sided_p
from prepkit.operators.chimerge import merged_starts
from prepkit.operators import discretize, gaps, smoothing, scaling, stats, wavelet
from prepkit.operators.entropy_split import entropy_cuts
from prepkit.plans import universities


def test_chi2_and_t_tails():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(6.666666666666667, 1) == pytest.approx(0.009823, rel=1e-3)
    assert chi2_sf(1000.0, 900) == pytest.approx(0.0109, rel=0.05)
    assert chi2_sf(1.0, 0) is None
    assert t_two_sided_p(2.228138851986273, 10) == pytest.approx(0.05, rel=1e-9)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_chi_square_test_hand_worked(spark):
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 20 + [("b", "y")] * 10
    df = spark.createDataFrame(rows, "a string, b string")
    r = stats.chi_square_test(df, "a", "b").first()
    assert r["statistic"] == pytest.approx(6.6667, abs=1e-4)
    assert r["dof"] == 1
    assert r["p_value"] == pytest.approx(0.00982, abs=1e-5)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_discretisation_matches_direct_versions(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = duckdb.sql(
        f"SELECT registered, region FROM '{base}/universities.parquet' "
        "WHERE registered IS NOT NULL ORDER BY registered, record_id"
    ).fetchall()
    values = [r[0] for r in rows]
    labels = [r[1] for r in rows]
    got = sorted(tuple(r) for r in universities.entropy_cuts(spark, base).collect())
    assert got == brute.entropy_cuts(values)
    got = sorted(r[0] for r in universities.chimerge_cuts(spark, base).collect())
    assert got == brute.chimerge_positions(labels, chi2_sf)
    got = sorted(r[0] for r in universities.intuitive_cuts(spark, base).collect())
    assert got == brute.intuitive_points(min(values), max(values))


@pytest.mark.parametrize("task_rows", [3, 40, 10_000])
def test_entropy_cuts_do_not_depend_on_where_ranges_are_split(spark, task_rows):
    random = Random(6)
    values = [0, 0, 0, *(int(random.lognormvariate(5, 2)) for _ in range(500)), *[77] * 60]
    rows = spark.createDataFrame([*enumerate(values), (9_000, None)], "id long, x long")
    cuts = entropy_cuts(rows, "x", "id", threshold=4.5, task_rows=task_rows)
    assert sorted(tuple(r) for r in cuts.collect()) == brute.entropy_cuts(values, 4.5)
    assert entropy_cuts(rows.limit(2), "x", "id").count() == 0


def test_intuitive_hand_worked():
    assert discretize.intuitive_points(100, 399, depth=1) == [100, 200, 300, 399]
    assert discretize.leading_digit_count(0, 9) == 10
    assert discretize.leading_digit_count(95, 1050) == 9


def test_apply_cuts_law(spark, data_dir):
    rows = universities.apply_cuts(spark, f"{data_dir}/sf0.01").collect()
    cuts = universities.intuitive_cuts(spark, f"{data_dir}/sf0.01").count()
    present = sorted((r["registered"], r["interval"]) for r in rows if r["registered"] is not None)
    assert all(a[1] <= b[1] for a, b in zip(present, present[1:]))
    assert all(0 <= i <= cuts - 1 for _, i in present)
    assert all(r["interval"] is None for r in rows if r["registered"] is None)


def test_count_below_matches_literal_lookup(spark):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([5, 1, 9, 3, 3, None, 7])], "k long, x long")
    cuts = spark.createDataFrame([(3,), (7,), (7,)], "c long")
    got = {r["k"]: r["interval"] for r in discretize.count_below(rows, "x", "k", cuts, "c").collect()}
    assert got == {0: 1, 1: 0, 2: 2, 3: 0, 4: 0, 5: None, 6: 1}


def test_smoothing_hand_worked(spark):
    df = spark.createDataFrame([(1, 100), (2, 101), (3, 102), (4, 400), (5, None)], "k long, x long")
    mean = {r["k"]: r["m"] for r in smoothing.smooth_bin_mean(df, "x", 500, out="m").collect()}
    median = {r["k"]: r["m"] for r in smoothing.smooth_bin_median(df, "x", 500, out="m").collect()}
    assert mean == {1: 176, 2: 176, 3: 176, 4: 176, 5: None}
    assert median == {1: 102, 2: 102, 3: 102, 4: 102, 5: None}
    edges = spark.createDataFrame([(1, 249), (2, 250), (3, 500), (4, -1)], "k long, x long")
    snapped = {r["k"]: r["e"] for r in smoothing.smooth_bin_boundary(edges, "x", 500, out="e").collect()}
    assert snapped == {1: 0, 2: 500, 3: 500, 4: 0}


def test_even_median_and_hot_bin(spark):
    # One bin holds almost every row; the median is the mean of the middle pair.
    rows = [(i, 7) for i in range(1000)] + [(1000, 9), (1001, 9)] + [(2000 + i, 9) for i in range(998)]
    df = spark.createDataFrame(rows, "k long, x long")
    m = smoothing.smooth_bin_median(df, "x", 500, out="m").select("m").distinct().collect()
    assert [r["m"] for r in m] == [8]


def test_scaling_hand_worked(spark):
    df = spark.createDataFrame([(1, 1.0, 5), (2, 3.0, 1000), (3, None, None)], "k long, a double, b long")
    z = {r["k"]: r["a"] for r in scaling.z_score(df, ["a"]).collect()}
    assert z == {1: -1.0, 2: 1.0, 3: None}
    d = {r["k"]: r["b"] for r in scaling.decimal_scale(df, ["b"]).collect()}
    assert d == {1: 0.0005, 2: 0.1, 3: None}
    const = spark.createDataFrame([(1, 2.0), (2, 2.0)], "k long, a double")
    assert {r["a"] for r in scaling.min_max_scale(const, ["a"]).collect()} == {0.0}
    assert {r["a"] for r in scaling.z_score(const, ["a"]).collect()} == {0.0}


def test_haar_hand_worked_and_blocks(spark):
    s = math.sqrt(2)
    sig = spark.createDataFrame([("s", 0, 1.0), ("s", 1, 2.0), ("s", 2, 3.0)], "g string, idx long, value double")
    got = {(r["kind"], r["level"], r["idx"]): r["value"] for r in wavelet.haar_decompose(sig, ["g"], 1).collect()}
    assert got[("a", 1, 0)] == pytest.approx(3 / s) and got[("a", 1, 1)] == pytest.approx(4 / s)
    assert got[("d", 1, 0)] == pytest.approx(-1 / s) and got[("d", 1, 1)] == pytest.approx(2 / s)
    # Signals longer than one block, odd lengths, and one shorter than a block.
    rng = np.random.default_rng(7)
    signals = {"long": rng.normal(size=45).tolist(), "exact": rng.normal(size=16).tolist(),
               "short": rng.normal(size=5).tolist()}
    rows = [(g, i, float(v)) for g, vals in signals.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g string, idx long, value double")
    got = {(r["g"], r["kind"], r["level"], r["idx"]): r["value"]
           for r in wavelet.haar_decompose(df, ["g"], 3).collect()}
    expected = {(g, *k): v for g, vals in signals.items() for k, v in brute.haar(vals, 3).items()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_air_wavelet_matches_direct_version(spark, data_dir):
    from prepkit.plans import air
    base = f"{data_dir}/sf0.001"
    stacked = air.air_signal_stack(spark, base).collect()
    signals = {}
    for r in stacked:
        signals.setdefault(r["station_code"], {})[r["idx"]] = r["value"]
    got = {(r["station_code"], r["kind"], r["level"], r["idx"]): r["value"]
           for r in air.air_quality_wavelet(spark, base).collect()}
    expected = {}
    for g, m in signals.items():
        vals = [m[i] for i in range(len(m))]
        expected.update({(g, *k): v for k, v in brute.haar(vals, 12).items()})
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_chimerge_passes_match(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = duckdb.sql(
        f"SELECT region FROM '{base}/universities.parquet' "
        "WHERE registered IS NOT NULL ORDER BY registered, record_id"
    ).fetchall()
    got = sorted(r[0] for r in universities.chimerge_cuts(spark, base).collect())
    assert got == brute.chimerge_positions([r[0] for r in rows], chi2_sf)


def test_relational_helpers(spark):
    from prepkit.operators import relational as R
    df = spark.createDataFrame([(1, "a", 5), (2, "a", None), (3, "b", 7)], "k long, g string, v long")
    assert R.select_columns(df, between=("g", "v")).columns == ["g", "v"]
    assert R.select_columns(df, positions=[0], rename={"k": "key"}).columns == ["key"]
    upd = R.update_where(df, F.col("v").isNull(), {"v": F.lit(0).cast("long")})
    assert sorted(r["v"] for r in upd.collect()) == [0, 5, 7]
    sizes = R.partition_aggregate(df, ["g"], {"n": F.count(F.lit(1))})
    assert {r["k"]: r["n"] for r in sizes.collect()} == {1: 2, 2: 2, 3: 1}
    rn = R.partition_row_number(df, ["g"], ["k"])
    assert {r["k"]: r["row_number"] for r in rn.collect()} == {1: 1, 2: 2, 3: 1}
    wide = R.pivot_conditional(df, ["g"], "k", [1, 3], "v")
    assert {r["g"]: (r["1"], r["3"]) for r in wide.collect()} == {"a": (5, None), "b": (None, 7)}
    both = R.union_all([df.limit(1), df.limit(1)], tag="branch", tags=["x", "y"])
    assert sorted(r["branch"] for r in both.collect()) == ["x", "y"]
    filled = R.left_join_fill(df.select("g"), df.groupBy("g").count().filter("g = 'a'"), ["g"], {"count": 0})
    assert sorted(r["count"] for r in filled.collect()) == [0, 2, 2]
    assert R.take_rows(df, df.filter("k = 3").select("k"), ["k"]).count() == 1
    assert R.counts_with_total(df, ["g"]).select("total").distinct().first()[0] == 3


def test_chi_square_of_counts_beyond_billions(spark):
    from prepkit.operators import stats
    n = 4_000_000_000
    counts = spark.createDataFrame(
        [("x", "u", n), ("x", "v", 2 * n), ("y", "u", 2 * n), ("y", "v", n)], "a string, b string, observed long"
    )
    row = stats.chi_square_from_counts(counts, "a", "b").first().asDict()
    assert any(v == pytest.approx(6 * n / 9, rel=1e-6) for v in row.values() if isinstance(v, float))


def test_contingency_table_without_a_complete_pair_is_empty(spark):
    from prepkit.operators import stats
    rows = spark.createDataFrame([("x", None), (None, "u")], "a string, b string")
    assert stats.contingency_table(rows, "a", "b").collect() == []


def test_a_stratum_without_candidates_is_drawn_again(spark, monkeypatch):
    from prepkit.operators import sampling
    rows = spark.range(4000).withColumn("part", (F.col("id") < 2000).cast("int"))
    # Hashes that are all large in one stratum leave it without candidates at first.
    monkeypatch.setattr(
        sampling, "uniform", lambda key, seed: F.when(F.col(key) < 2000, 0.9 + F.col(key) / 1e5).otherwise(F.col(key) / 4000)
    )
    picked = sampling.stratified_sample(rows, "part", "id", 20)
    assert {r["part"]: r["count"] for r in picked.groupBy("part").count().collect()} == {0: 10, 1: 10}


@pytest.mark.parametrize("per_task", [3, 7, 1000])
def test_chimerge_across_tasks(spark, per_task):
    random = Random(per_task)
    # Classes whose shares change now and then, so that some neighbours are alike and others not.
    labels = [random.choices("abcd", [1 + 9 * (i // 200 % 4 == j) for j in range(4)])[0] for i in range(1800)]
    rows = [(i // 30, label) for i, label in enumerate(labels)]
    counts = spark.createDataFrame(rows, "start long, label string").groupBy("start", "label").agg(
        F.count("*").alias("observed"))
    found = sorted(r["start"] for r in merged_starts(counts, "label", per_task=per_task).collect())
    assert [30 * s - 1 for s in found if s] + [1799] == brute.chimerge_positions(labels, chi2_sf)


def test_chimerge_of_few_intervals(spark):
    schema = "start long, label string, observed long"
    assert merged_starts(spark.createDataFrame([], schema), "label").collect() == []
    one_class = spark.createDataFrame([(0, "a", 30), (1, "a", 30)], schema)  # no degree of freedom, so no merge
    assert sorted(r[0] for r in merged_starts(one_class, "label").collect()) == [0, 1]


def test_correlation_of_missing_and_constant_values(spark):
    nan, big = float("nan"), 1e9
    rows = [(1.0, big, 5.0, None), (2.0, big + 2, 5.0, 1.0), (None, big + 1, 5.0, 7.0), (4.0, big + 3, 5.0, nan), (3.0, nan, 5.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = {(r["col_a"], r["col_b"]): (r["r"], r["n"]) for r in stats.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    x = np.array([[np.nan if v is None else v for v in row] for row in rows])
    for (a, b), (r, n) in found.items():
        i, j = "abcd".index(a), "abcd".index(b)
        both = x[~np.isnan(x[:, i]) & ~np.isnan(x[:, j])]
        assert n == len(both)
        if "c" in (a, b) or n < 2:
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(both[:, i], both[:, j])[0, 1])
    assert len(found) == 16


def test_contingency_table_in_small_blocks(spark):
    random = Random(6)
    rows = [(random.choice("abcdefghijk"), random.choice("uvwxyz")) for _ in range(90)] + [(None, "u"), ("a", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    assert sorted(stats.contingency_table(df, "a", "b", block=2).collect()) == sorted(stats.contingency_table(df, "a", "b").collect())
    found = {(r["a"], r["b"]): r["observed"] for r in stats.contingency_table(df, "a", "b", block=2).collect()}
    assert found == {(a, b): rows.count((a, b)) for a in {r[0] for r in rows} - {None} for b in {r[1] for r in rows} - {None}}


def test_long_series_are_filled_without_windows_that_shrink(spark):
    rows = [("a", i, float(i) if i % 3 else None) for i in range(1, 12)]
    df = spark.createDataFrame(rows, "by string, at long, v double").withColumn("at", F.timestamp_seconds("at"))
    filled = gaps.fill_by_time(df, ["v"], "by", "at")
    assert [r["v"] for r in filled.orderBy("at").collect()] == pytest.approx([float(i) for i in range(1, 12)])
    assert "currentrow$(), unboundedfollowing$()" not in filled._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("smooth", [smoothing.smooth_bin_mean, smoothing.smooth_bin_median, smoothing.smooth_bin_approx_median])
def test_a_bin_with_most_rows_stays_spread_over_the_tasks(spark, smooth):
    df = spark.range(2000).select("id", F.when(F.col("id") < 1990, F.col("id") % 5).otherwise(F.col("id")).alias("x"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        smoothed = smooth(df, "x")
        assert smoothed.filter("x < 5 and x_smoothed = 2").count() == 1990
        assert "hashpartitioning(_bin_x" not in smoothed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
