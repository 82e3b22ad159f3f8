"""k-means on rows made for the tests: its laws, few different rows, and few passes."""

import numpy as np
import pytest

from prepkit.operators import kmeans

SCHEMA = "id long, a double, b double"


def clusters(spark, rows, k, **kwargs):
    df = spark.createDataFrame(rows, SCHEMA)
    centres = kmeans.fit_centres(df, ["a", "b"], k, **kwargs)
    return centres, df.select("id", kmeans.nearest_centre(["a", "b"], centres).alias("cluster")).collect()


@pytest.mark.parametrize("unsure_rows", [0, 50, 20_000])
def test_centres_are_the_means_of_their_rows(spark, unsure_rows):
    random = np.random.default_rng(1)
    x = np.round(np.vstack([random.normal(m, 1.5, (700, 2)) for m in ((0, 0), (5, 1), (2, 6), (30, 30))]), 2)
    rows = [(i, *map(float, p)) for i, p in enumerate(x)]
    centres, labels = clusters(spark, rows, 6, sample_rows=300, unsure_rows=unsure_rows)
    own = np.array([r["cluster"] for r in sorted(labels)])
    means = np.array([x[own == c].mean(axis=0) for c in range(6)])
    apart = kmeans.distances(x, means)
    assert np.all(apart[np.arange(len(x)), own] <= apart.min(axis=1) * (1 + 1e-6) + 1e-12)
    assert np.allclose(means, centres, rtol=1e-5, atol=1e-5)


@pytest.mark.parametrize("different, k, expected", [(4, 10, 4), (1, 3, 1), (5, 5, 5), (3, 1, 1), (0, 4, 0)])
def test_few_different_rows(spark, different, k, expected):
    rows = [(i, float(i % different), 1.0) for i in range(12 if different else 0)]
    labels, sizes = kmeans.kmeans_labels(spark.createDataFrame(rows, SCHEMA), "id", ["a", "b"], k)
    found = {r["cluster"]: r["size"] for r in sizes.collect()}
    assert len(found) == expected and sum(found.values()) == labels.count() == len(rows)


def test_a_far_row_missing_from_the_sample_and_missing_values(spark):
    rows = [(i, float(i % 3), 0.0) for i in range(3000)] + [(3000, 1e6, 1e6), (3001, None, 1.0), (3002, float("nan"), 1.0)]
    labels, sizes = kmeans.kmeans_labels(spark.createDataFrame(rows, SCHEMA), "id", ["a", "b"], 4)
    assert sorted(r["size"] for r in sizes.collect()) == [1, 1000, 1000, 1000]
    assert labels.count() == 3001


def test_few_passes_when_many_rows_lie_between_clusters(spark, monkeypatch):
    passes = []
    one_pass = kmeans._pass
    monkeypatch.setattr(kmeans, "_pass", lambda *args: passes.append(1) or one_pass(*args))
    x = np.random.default_rng(3).random((30_000, 2))
    rows = [(i, *map(float, p)) for i, p in enumerate(x)]
    centres, labels = clusters(spark, rows, 8, sample_rows=300, unsure_rows=1000)
    own = np.array([r["cluster"] for r in sorted(labels)])
    assert np.allclose([x[own == c].mean(axis=0) for c in range(8)], centres, atol=1e-6)
    assert len(passes) <= 20


def test_one_pass_adds_up_all_rows_and_fetches_some(spark):
    x = np.random.default_rng(5).integers(0, 9, (4000, 2)) + 0.1
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)] + [(-1, None, 1.0)], SCHEMA)
    blocks = kmeans._packed(df.repartition(3), "id", ["a", "b"], 0)
    centres = np.array([[1.0, 1.0], [7.0, 3.0], [4.0, 8.0]])
    own = kmeans.distances(x, centres).argmin(axis=1)
    for share in (1.0, 0.3):
        counts, sums, cost, near = kmeans._pass(blocks, ["x0", "x1"], centres, np.full((3, kmeans._CLASSES), share), 1)
        assert np.allclose(sums, [[(own == c).sum(), *x[own == c].sum(axis=0)] for c in range(3)])
        assert counts.sum() == 4000 and np.isclose(cost, ((x - centres[own]) ** 2).sum())
        assert len(near) <= 81 and np.isclose(near["weight"].sum(), 4000, rtol=0.0 if share == 1 else 0.15)
