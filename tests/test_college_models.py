"""Regression jobs on college indicators against plain least squares in NumPy."""

import duckdb
import numpy as np
import pytest

from prepkit.operators.models import fit_equation, forward_selection, predict_by_equation
from prepkit.plans import colleges
from prepkit.sources.tables import COLLEGE_FEATURES


def filled(rows, means=None):
    x = np.array(rows, dtype=float)
    return np.where(np.isnan(x), np.nanmean(x, axis=0) if means is None else means, x)


def r_squared(x, y):
    design = np.column_stack([np.ones(len(y)), x])
    left = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
    return 1 - (left @ left) / ((y - y.mean()) @ (y - y.mean()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forward_selection_takes_the_best_of_all_fits(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    cols = ", ".join([*COLLEGE_FEATURES, "tc"])
    data = filled(duckdb.sql(f"SELECT {cols} FROM '{base}/college_indicators.parquet'").fetchall())
    chosen = []
    for row in colleges.indicator_forward_selection(spark, base).orderBy("step").collect():
        fits = {i: round(r_squared(data[:, [*chosen, i]], data[:, -1]), 9) for i in range(12) if i not in chosen}
        chosen.append(COLLEGE_FEATURES.index(row["feature"]))
        assert row["r_squared"] == pytest.approx(max(fits.values()), abs=1e-8)
        assert fits[chosen[-1]] == pytest.approx(max(fits.values()), abs=2e-9)
    assert sorted(chosen) == list(range(12))


def test_selection_without_anything_to_explain(spark):
    rows = [(float(i % 3), 2.0 * (i % 3), 0.0, float(i % 3), 0.0) for i in range(9)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double, same double")
    steps = forward_selection(df, ["c", "b", "a"], "y").collect()
    assert [r["feature"] for r in steps] == ["b", "c", "a"]
    assert [r["r_squared"] for r in steps] == pytest.approx([1, 1, 1])
    assert [tuple(r) for r in forward_selection(df, ["c", "b"], "same").collect()] == [(1, "c", None), (2, "b", None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_uses_earlier_surveys_only(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    cols = ", ".join(colleges.CANDIDATES)
    table = f"FROM '{base}/college_indicators.parquet' WHERE survey_year"
    latest = f"(SELECT max(survey_year) FROM '{base}/college_indicators.parquet')"
    raw = np.array(duckdb.sql(f"SELECT {cols}, tc {table} < {latest}").fetchall(), dtype=float)
    past, means = filled(raw), np.nanmean(raw, axis=0)[:-1]
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(past)), past[:, :-1]]), past[:, -1], rcond=None)[0]
    now = duckdb.sql(f"SELECT record_id, {cols} {table} = {latest}").fetchall()
    expected = dict(zip([r[0] for r in now], beta[0] + filled([r[1:] for r in now], means) @ beta[1:]))
    got = {r["record_id"]: r["predicted"] for r in colleges.college_rate_forecast(spark, base).collect()}
    assert got == pytest.approx(expected, rel=1e-8)


def test_no_prediction_without_a_unique_equation(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i)) for i in range(5)], "a double, b double, y double")
    for rows in (df, df.limit(0)):
        predicted = predict_by_equation(df, fit_equation(rows, ["a", "b"], "y"))
        assert {r["predicted"] for r in predicted.collect()} == {None}
