"""Statistics, approximate results and reports against direct calculations in NumPy."""

import math

import numpy as np
import pytest

from conftest import duck
from prepkit.operators import models
from prepkit.plans import brokers, colleges, foot, shops, specimens, universities, water

BROKER_SQL = (
    "SELECT return_on_capital, return_on_equity, equity_ratio, debt_ratio, equity_turnover FROM broker_ratios "
    "WHERE return_on_capital IS NOT NULL AND return_on_equity IS NOT NULL AND equity_ratio IS NOT NULL "
    "AND debt_ratio IS NOT NULL AND equity_turnover IS NOT NULL"
)


def rows_of(base: str, sql: str) -> np.ndarray:
    return np.array(duck(base).sql(sql).fetchall(), dtype=float)


def t_tails(t: float, dof: int) -> float:
    """Two-sided tail of Student's t by Simpson's rule over the middle."""
    x = np.linspace(0, abs(t), 20001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    y = scale * (1 + x * x / dof) ** (-(dof + 1) / 2)
    area = (x[1] - x[0]) / 3 * (y[0] + y[-1] + 4 * y[1:-1:2].sum() + 2 * y[2:-1:2].sum())
    return max(0.0, 1 - 2 * area)


def check_line(row, x: np.ndarray, y: np.ndarray) -> None:
    n = len(x)
    slope, intercept = np.polyfit(x, y, 1)
    left = y - intercept - slope * x
    stderr = math.sqrt((left @ left) / (n - 2) / ((x - x.mean()) @ (x - x.mean())))
    assert row["n"] == n
    assert row["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-12)
    assert row["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-9)
    assert row["r"] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-6, abs=1e-9)
    assert row["stderr"] == pytest.approx(stderr, rel=1e-6)
    assert row["p_value"] == pytest.approx(t_tails(slope / stderr, n - 2), abs=1e-7)


def test_simple_regressions(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    for row in colleges.feature_regressions(spark, base).collect():
        f = row["feature"]
        xy = rows_of(base, f"SELECT {f}, tc FROM college_indicators WHERE {f} IS NOT NULL AND tc IS NOT NULL")
        check_line(row, xy[:, 0], xy[:, 1])
    xy = rows_of(base, "SELECT DISTINCT ON (test_id) bacteria, nitrate FROM water_tests WHERE bacteria IS NOT NULL "
                       "AND nitrate IS NOT NULL AND NOT isnan(bacteria) AND NOT isnan(nitrate)")
    check_line(water.linear_regression_tests(spark, base).first(), xy[:, 0], xy[:, 1])


def filled_standardised(base: str, cols: list[str]) -> np.ndarray:
    x = rows_of(base, f"SELECT {', '.join(cols)} FROM college_indicators")
    x = np.where(np.isnan(x), np.nanmean(x, axis=0), x)
    return (x - x.mean(axis=0)) / x.std(axis=0)


def test_screening_and_joint_regression(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    z = filled_standardised(base, colleges.CANDIDATES + ["tc"])
    x, y = z[:, :6], z[:, 6]
    for row in colleges.college_feature_screening(spark, base).collect():
        check_line(row, x[:, colleges.CANDIDATES.index(row["feature"])], y)
    beta, rss, _, _ = np.linalg.lstsq(np.column_stack([x, np.ones(len(y))]), y, rcond=None)
    errors = np.sqrt(rss[0] / (len(y) - 7) * np.diag(np.linalg.inv(x.T @ x)))
    got = {r["feature"]: r for r in colleges.employment_rate_model(spark, base).collect()}
    assert list(got) == colleges.CANDIDATES
    for f, b, e in zip(colleges.CANDIDATES, beta, errors):
        assert got[f]["coefficient"] == pytest.approx(b, abs=1e-9)
        assert got[f]["stderr"] == pytest.approx(e, rel=1e-6)
        assert got[f]["t_value"] == pytest.approx(b / e, rel=1e-6)
        assert got[f]["r_squared"] == pytest.approx(1 - rss[0] / (y @ y), rel=1e-6)


@pytest.mark.parametrize("rows", [
    [(float(i), 2.0 * i, float(i % 3)) for i in range(-5, 6)],  # the features depend on each other
    [(1.0, 2.0, 3.0), (2.0, 1.0, 1.0)],                         # too few rows
    [],
])
def test_joint_regression_without_a_fit(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, y double")
    got = models.multiple_regression(df, ["a", "b"], "y").collect()
    assert [tuple(r) for r in got] == [(f, None, None, None, None, len(rows)) for f in ("a", "b")]


def test_component_grid(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    x = rows_of(base, BROKER_SQL)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    values, vectors = np.linalg.eigh(np.cov(z.T, bias=True))
    vectors = vectors[:, np.argsort(values)[::-1][:3]]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(3)])
    cells, counts = np.unique(np.floor(z @ vectors / 0.5 + 0.5).astype(int), axis=0, return_counts=True)
    got = {(r["b1"], r["b2"], r["b3"]): r["filings"] for r in brokers.component_score_grid(spark, base).collect()}
    assert got == {tuple(map(int, c)): int(n) for c, n in zip(cells, counts)}


@pytest.mark.parametrize("job,table,a,b", [
    (universities.chi_square_region_system, "universities", "region", "system"),
    (shops.shop_designation_independence, "shops", "city", "designation"),
])
def test_chi_square(spark, data_dir, job, table, a, b):
    base = f"{data_dir}/sf0.01"
    pairs = duck(base).sql(f"SELECT {a}, {b} FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL").fetchall()
    left, right = sorted({p[0] for p in pairs}), sorted({p[1] for p in pairs})
    observed = np.zeros((len(left), len(right)))
    at_left, at_right = {v: i for i, v in enumerate(left)}, {v: i for i, v in enumerate(right)}
    for p, q in pairs:
        observed[at_left[p], at_right[q]] += 1
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(pairs)
    row = job(spark, base).first()
    assert row["statistic"] == pytest.approx(((observed - expected) ** 2 / expected).sum(), rel=1e-9)
    assert row["dof"] == (len(left) - 1) * (len(right) - 1)
    assert row["n"] == len(pairs)
    assert 0 <= row["p_value"] <= 1


def test_approximate_results_stay_near_the_exact_ones(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = dict(duck(base).sql("SELECT district, count(DISTINCT cell_id) FROM foot_traffic GROUP BY 1").fetchall())
    for r in foot.approx_distinct_cells(spark, base).collect():
        assert abs(r["cells"] - exact[r["district"]]) <= max(1, 0.05 * exact[r["district"]])
    values = rows_of(base, "SELECT registered FROM universities WHERE registered IS NOT NULL ORDER BY 1")[:, 0]
    cuts = universities.approx_quantile_cuts(spark, base).collect()
    assert [r["j"] for r in cuts] == list(range(1, 20))
    for r in cuts:
        low, high = np.searchsorted(values, r["value"], "left"), np.searchsorted(values, r["value"], "right")
        assert low - 2 <= r["j"] * len(values) / 20 <= high + 2
    medians = {}
    for r in foot.approx_bin_median(spark, base).collect():
        if r["f20"] is not None:
            medians.setdefault(r["f20"] // 500, ([], set()))[0].append(r["f20"])
            medians[r["f20"] // 500][1].add(r[2])
    for seen, smoothed in medians.values():
        assert len(smoothed) == 1
        share = np.mean(np.array(seen) <= smoothed.pop())
        assert share >= 0.49


def test_reported_tables(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    labels = foot.kmeans_clusters(spark, base, sizes_table="sizes_check").groupBy("cluster").count().collect()
    sizes = {r["cluster"]: r["size"] for r in spark.table("sizes_check").collect()}
    assert sizes == {r["cluster"]: r["count"] for r in labels}
    n = sum(sizes.values())
    drawn = foot.sample_by_cluster(spark, base).groupBy("cluster").count().collect()
    quotas = {c: min(s, s * 2000 // n) for c, s in sizes.items()}  # a small table may hold fewer rows than asked for
    assert {r["cluster"]: r["count"] for r in drawn} == {c: q for c, q in quotas.items() if q}
    predicted = specimens.specimen_species_tree(spark, base, accuracy_table="accuracy_check").collect()
    report = spark.table("accuracy_check").first()
    assert report["test_rows"] == len(predicted)
    assert report["accuracy"] == pytest.approx(np.mean([r["species"] == r["predicted"] for r in predicted]))
    assert report["accuracy"] >= 0.9
