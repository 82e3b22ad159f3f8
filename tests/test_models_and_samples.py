"""Laws of the models and the exact samplers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepkit.operators import sampling
from prepkit.plans import brokers, colleges, foot, specimens


def test_pca_laws(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    var = brokers.broker_ratio_pca(spark, base).orderBy("component").collect()
    ratios = [r["ratio"] for r in var]
    assert sum(ratios) == pytest.approx(1.0)
    assert all(a >= b - 1e-12 for a, b in zip(ratios, ratios[1:]))
    k = sum(r["selected"] for r in var)
    assert var[k - 1]["cumulative"] >= 0.95 - 1e-12
    assert k == 1 or var[k - 2]["cumulative"] < 0.95
    load = brokers.pca_loadings(spark, base).collect()
    m = np.zeros((k, 5))
    feats = sorted({r["feature"] for r in load})
    for r in load:
        m[r["component"] - 1, feats.index(r["feature"])] = r["loading"]
    assert np.allclose(m @ m.T, np.eye(k), atol=1e-9)
    scores = brokers.pca_scores(spark, base).groupBy("component").agg(
        F.avg("score").alias("mean"), F.var_pop("score").alias("var")).orderBy("component").collect()
    total = sum(ratios)
    for r in scores:
        assert r["mean"] == pytest.approx(0.0, abs=1e-9)
    comps = colleges.college_components(spark, base).collect()
    assert sum(r["ratio"] for r in comps) == pytest.approx(1.0)
    assert total == pytest.approx(1.0)


def test_kmeans_laws(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    labels = foot.kmeans_clusters(spark, base)
    recs = foot.records(spark, base).dropna(subset=foot.FOOT_COUNTS)
    joined = recs.join(labels, "record_id").collect()
    x = np.array([[r[c] for c in foot.FOOT_COUNTS] for r in joined], dtype=float)
    lab = np.array([r["cluster"] for r in joined])
    assert len(joined) == recs.count()
    assert set(lab) == set(range(10))
    centres = np.array([x[lab == c].mean(axis=0) for c in range(10)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)


def test_tree_accuracy_and_nodes(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    acc = specimens.tree_accuracy(spark, base).first()
    assert acc["accuracy"] >= 0.9
    nodes = {r["node"]: r for r in specimens.tree_node_summary(spark, base).collect()}
    for nid, r in nodes.items():
        assert r["depth"] <= 3
        if r["feature"] is not None:
            assert nodes[2 * nid]["rows"] + nodes[2 * nid + 1]["rows"] == r["rows"]
        assert sum(r["counts"]) == r["rows"]


def test_exact_samples(spark, data_dir):
    base = f"{data_dir}/odd"
    recs = foot.records(spark, base)
    s1 = {r["record_id"] for r in foot.sample_exact(spark, base).collect()}
    assert len(s1) == min(2000, recs.count())
    shuffled = recs.repartition(7).select("record_id", "cell_id")
    s2 = {r["record_id"] for r in sampling.sample_exact(shuffled, "record_id", 2000, foot.SEED).collect()}
    assert s1 == s2
    strat = foot.sample_by_histogram(spark, base).collect()
    totals = foot._with_total(spark, base).filter(F.col("total").isNotNull())
    n = totals.count()
    sizes = {r["bin"]: r["c"] for r in totals.groupBy(F.floor(F.col("total") / 100).alias("bin"))
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {}
    for r in strat:
        got[r["bin"]] = got.get(r["bin"], 0) + 1
    assert got == {b: c * 2000 // n for b, c in sizes.items() if c * 2000 // n > 0}
    assert len({r["record_id"] for r in strat}) == len(strat)


def test_quota_rule_hand_worked(spark):
    rows = [(i, "a") for i in range(5)] + [(10 + i, "b") for i in range(3)] + [(20 + i, "c") for i in range(2)]
    df = spark.createDataFrame(rows, "k long, s string")
    got = sampling.stratified_sample(df, "s", "k", n=5, seed=1).groupBy("s").count().collect()
    assert {r["s"]: r["count"] for r in got} == {"a": 2, "b": 1, "c": 1}


def test_train_test_split_exact(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    parts = specimens.train_test_split(spark, base).groupBy("part").count().collect()
    counts = {r["part"]: r["count"] for r in parts}
    n = sum(counts.values())
    assert counts["test"] == math.ceil(3 * n / 10)
