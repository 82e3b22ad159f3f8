"""Models: principal components, least squares and a decision tree.

Only model-sized results reach the driver: a d x d covariance matrix or the
nodes of a shallow tree. Rows stay distributed.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.functions.columns import nan_to_null

# Ship this module's code with the pandas functions, so Python workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------------------
# Principal components
# ---------------------------------------------------------------------------


@dataclass
class PCAFit:
    features: list[str]
    eigenvalues: np.ndarray      # decreasing
    components: np.ndarray       # rows are unit eigenvectors, signed
    k: int                       # smallest count reaching the threshold

    @property
    def ratios(self) -> np.ndarray:
        total = float(np.sum(self.eigenvalues))
        return self.eigenvalues / total if total else np.zeros_like(self.eigenvalues)


def covariance_matrix(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Population covariance matrix of ``cols`` over complete rows.

    Each task multiplies its Arrow batches into a partial Gram matrix, column
    sums and a count (NumPy); Spark sums those d x d partials, and only the
    summed matrix reaches the driver.
    """
    d = len(cols)

    def partial(batches):
        gram = np.zeros((d, d))
        sums = np.zeros(d)
        n = 0
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64")
            gram += x.T @ x
            sums += x.sum(axis=0)
            n += len(x)
        i = np.concatenate([np.repeat(np.arange(d), d), np.arange(d), [-1]])
        j = np.concatenate([np.tile(np.arange(d), d), np.full(d, -1), [-1]])
        v = np.concatenate([gram.ravel(), sums, [float(n)]])
        yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "v": v})

    parts = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(
        partial, "i int, j int, v double"
    )
    cells = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    gram = np.zeros((d, d))
    sums = np.zeros(d)
    n = 0.0
    for r in cells:
        if r["i"] >= 0 and r["j"] >= 0:
            gram[r["i"], r["j"]] = r["v"]
        elif r["i"] >= 0:
            sums[r["i"]] = r["v"]
        else:
            n = r["v"]
    if n == 0:
        return np.zeros((d, d))
    mean = sums / n
    return gram / n - np.outer(mean, mean)


def fit_pca(standardised: DataFrame, cols: list[str], threshold: float = 0.95) -> PCAFit:
    """Eigen-decompose the covariance of already standardised columns.

    Components come in decreasing eigenvalue order, each signed so its
    loading of largest absolute value is positive.
    """
    cov = covariance_matrix(standardised, cols)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = values[order]
    comps = vectors[:, order].T.copy()
    for c in comps:
        if c[int(np.argmax(np.abs(c)))] < 0:
            c *= -1.0
    total = float(np.sum(values))
    ratios = values / total if total else np.zeros_like(values)
    cumulative = np.cumsum(ratios)
    reach = np.nonzero(cumulative >= threshold - 1e-12)[0]
    k = int(reach[0]) + 1 if len(reach) else len(values)
    return PCAFit(cols, values, comps, k)


def pca_variance(spark, fit: PCAFit) -> DataFrame:
    """(component, ratio, cumulative, selected) per component."""
    ratios = fit.ratios
    cumulative = np.cumsum(ratios)
    rows = [(i + 1, float(ratios[i]), float(cumulative[i]), i < fit.k) for i in range(len(ratios))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double, selected boolean")


def pca_loadings(spark, fit: PCAFit) -> DataFrame:
    """(component, feature, loading) for the selected components."""
    rows = [
        (i + 1, f, float(fit.components[i][j]))
        for i in range(fit.k)
        for j, f in enumerate(fit.features)
    ]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def pca_scores(standardised: DataFrame, key: str, fit: PCAFit) -> DataFrame:
    """(key, component, score): projections on the selected components."""
    entries = []
    for i in range(fit.k):
        score: Column = F.lit(0.0)
        for j, f in enumerate(fit.features):
            score = score + F.col(f) * F.lit(float(fit.components[i][j]))
        entries.append(F.struct(F.lit(i + 1).alias("component"), score.alias("score")))
    return standardised.select(key, F.inline(F.array(*entries)))


def component_grid(standardised: DataFrame, fit: PCAFit, components: int = 3, width: float = 0.5,
                   name: str = "rows") -> DataFrame:
    """Rows per cell (b1, b2, ...) of a grid over the first component scores.

    Cell 0 is centred on score 0; only cells with rows are returned.
    """
    cells = []
    for i in range(components):
        score = sum((F.col(f) * F.lit(float(w)) for f, w in zip(fit.features, fit.components[i])), F.lit(0.0))
        cells.append(F.floor(score / width + 0.5).cast("long").alias(f"b{i + 1}"))
    return standardised.groupBy(*cells).agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------------------
# Least squares on several features
# ---------------------------------------------------------------------------


def multiple_regression(standardised: DataFrame, features: list[str], target: str) -> DataFrame:
    """(feature, coefficient, stderr, t_value, r_squared, n) of ``target`` on all
    ``features`` at once, with an intercept.

    Spark sums the covariance matrix of the standardised columns; the small
    system is solved on the driver. All but feature and n are NULL where the fit
    is undefined: too few rows, a constant or empty column, or features that
    depend linearly on each other.
    """
    cols = features + [target]
    counts = standardised.agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(c) for c in cols]).first()
    n, k = counts["n"], len(features)
    undefined = [(f, None, None, None, None, n) for f in features]
    rows = undefined
    if n > k + 1 and all(counts[c] == n for c in cols):
        cov = covariance_matrix(standardised, cols)
        sxx, sxy, syy = cov[:k, :k], cov[:k, k], cov[k, k]
        if syy > 0 and np.linalg.eigvalsh(sxx)[0] > 1e-10:
            inverse = np.linalg.inv(sxx)
            beta = inverse @ sxy
            left = max(0.0, float(syy - beta @ sxy))  # residual sum of squares / n
            errors = np.sqrt(left / (n - k - 1) * np.diag(inverse))
            rows = [
                (f, float(b), float(e), float(b / e) if e > 0 else None, float(1 - left / syy), n)
                for f, b, e in zip(features, beta, errors)
            ]
    return standardised.sparkSession.createDataFrame(
        rows, "feature string, coefficient double, stderr double, t_value double, r_squared double, n bigint"
    )


def forward_selection(standardised: DataFrame, features: list[str], target: str) -> DataFrame:
    """(step, feature, r_squared): features in the order in which each explains most beside those before it.

    ``r_squared`` is that of ``target`` on all features up to the step, with an
    intercept; it is compared after rounding to 9 decimals, the first in
    ``features`` wins a tie. A feature that is constant or depends linearly on
    the chosen ones adds nothing. For a constant target it is NULL throughout.

    The rows are read once, for the covariance matrix. Taking a feature out of
    what the others have left to explain needs that matrix only.
    """
    cov = covariance_matrix(standardised.fillna(0.0, features + [target]), features + [target])
    total, r_squared = float(cov[-1, -1]), 0.0
    remaining, rows = list(range(len(features))), []
    for step in range(1, len(features) + 1):
        own = np.diag(cov)[remaining]
        # Rounding leaves a little of a dependent column; a standardised one has a variance of 1.
        adds = np.where(own > 1e-10, cov[remaining, -1] ** 2 / np.maximum(own, 1e-10) / (total or 1.0), 0.0)
        chosen = int(np.round(r_squared + adds, 9).argmax())
        r_squared = min(1.0, r_squared + float(adds[chosen]))
        at = remaining.pop(chosen)
        rows.append((step, features[at], r_squared if total > 0 else None))
        if own[chosen] > 1e-10:
            cov = cov - np.outer(cov[:, at], cov[at]) / cov[at, at]
    return standardised.sparkSession.createDataFrame(rows, "step int, feature string, r_squared double")


INTERCEPT = "intercept"


def fit_equation(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """(term, mean, coefficient): the least-squares equation of ``target`` on all ``features`` at once.

    Missing values (NULL or NaN) take their column's mean, which is kept with
    its coefficient. The intercept is a term without a mean. Coefficients are
    NULL where a column has no value or the fit has no unique solution.
    """
    cols = features + [target]
    values = df.select([nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    means = values.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    beta, intercept = [None] * len(features), None
    if None not in means.values():
        cov = covariance_matrix(values.select([F.coalesce(F.col(c) - means[c], F.lit(0.0)).alias(c) for c in cols]), cols)
        sd = np.sqrt(np.diag(cov))[:-1]
        if sd.min() > 0 and np.linalg.eigvalsh(cov[:-1, :-1] / np.outer(sd, sd))[0] > 1e-10:
            beta = np.linalg.solve(cov[:-1, :-1] / np.outer(sd, sd), cov[:-1, -1] / sd) / sd
            beta = [float(b) for b in beta]
            intercept = means[target] - sum(b * means[f] for b, f in zip(beta, features))
    rows = [(f, means[f], b) for f, b in zip(features, beta)]
    return df.sparkSession.createDataFrame([*rows, (INTERCEPT, None, intercept)], "term string, mean double, coefficient double")


def predict_by_equation(df: DataFrame, equation: DataFrame, out: str = "predicted") -> DataFrame:
    """Add the value of a fitted equation to each row; a missing value takes the mean of the fit."""
    value = F.lit(0.0)
    for term, mean, coefficient in equation.collect():
        x = F.lit(1.0) if term == INTERCEPT else F.coalesce(nan_to_null(F.col(term).cast("double")), F.lit(mean))
        value = value + x * F.lit(coefficient).cast("double")
    return df.withColumn(out, value)


# ---------------------------------------------------------------------------
# Decision tree
# ---------------------------------------------------------------------------


@dataclass
class TreeFit:
    model: object
    features: list[str]
    labels: list[str]          # class names in index order (alphabetical)


def fit_tree(train: DataFrame, features: list[str], label: str, max_depth: int = 3,
             seed: int = 0) -> TreeFit:
    """Entropy decision tree on unscaled features (MLlib)."""
    labels = [r[0] for r in train.select(label).distinct().orderBy(label).collect()]
    index = {v: i for i, v in enumerate(labels)}
    mapping = F.create_map(*[x for v, i in index.items() for x in (F.lit(v), F.lit(float(i)))])
    data = VectorAssembler(inputCols=features, outputCol="_features").transform(
        train.select(*[F.col(f).cast("double").alias(f) for f in features],
                     mapping[F.col(label)].alias("_label"))
    )
    model = DecisionTreeClassifier(
        featuresCol="_features", labelCol="_label", impurity="entropy", maxDepth=max_depth, seed=seed
    ).fit(data)
    return TreeFit(model, features, labels)


def tree_nodes(fit: TreeFit) -> list[dict]:
    """Nodes of the fitted tree, numbered 1 for the root and 2i / 2i+1 for
    the children of node i (2i when feature <= threshold)."""
    out = []

    def walk(node, nid: int, depth: int):
        kind = node.getClass().getSimpleName()
        if kind == "InternalNode":
            split = node.split()
            feat = fit.features[split.featureIndex()]
            thr = float(split.threshold())
            out.append({"node": nid, "depth": depth, "feature": feat, "threshold": thr,
                        "prediction": None})
            walk(node.leftChild(), 2 * nid, depth + 1)
            walk(node.rightChild(), 2 * nid + 1, depth + 1)
        else:
            out.append({"node": nid, "depth": depth, "feature": None, "threshold": None,
                        "prediction": fit.labels[int(node.prediction())]})

    walk(fit.model._java_obj.rootNode(), 1, 0)
    return out


def _route(nodes: list[dict]) -> tuple[Column, Column]:
    """Column expressions for the leaf id and predicted class of each row."""
    by_id = {n["node"]: n for n in nodes}

    def leaf(nid: int) -> tuple[Column, Column]:
        n = by_id[nid]
        if n["feature"] is None:
            return F.lit(nid), F.lit(n["prediction"])
        cond = F.col(n["feature"]).cast("double") <= F.lit(n["threshold"])
        l_id, l_pred = leaf(2 * nid)
        r_id, r_pred = leaf(2 * nid + 1)
        return F.when(cond, l_id).otherwise(r_id), F.when(cond, l_pred).otherwise(r_pred)

    return leaf(1)


def tree_predict(fit: TreeFit, df: DataFrame, out: str = "predicted") -> DataFrame:
    """Predicted class name for each row, evaluated as a JVM expression."""
    _, pred = _route(tree_nodes(fit))
    return df.withColumn(out, pred)


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """(test_rows, accuracy): the share of rows predicted correctly."""
    return df.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )


def tree_summary(fit: TreeFit, train: DataFrame, label: str) -> DataFrame:
    """(node, depth, feature, threshold, rows, counts, entropy) per tree node.

    Rows are the training rows reaching the node; counts are per class in
    class-name order; entropy = -sum p log2 p.
    """
    nodes = tree_nodes(fit)
    leaf_id, _ = _route(nodes)
    max_depth = max(n["depth"] for n in nodes)
    path = F.array(*[F.shiftright(F.col("_leaf"), d) for d in range(max_depth + 1)])
    routed = train.withColumn("_leaf", leaf_id)
    ids = {n["node"] for n in nodes}
    counts = (
        routed.select(F.explode(F.array_distinct(path)).alias("node"), F.col(label))
        .filter(F.col("node").isin(list(ids)))
        .groupBy("node", label)
        .agg(F.count(F.lit(1)).alias("_c"))
        .collect()
    )
    per_node: dict[int, dict[str, int]] = {}
    for r in counts:
        per_node.setdefault(r["node"], {})[r[label]] = r["_c"]
    rows = []
    for n in sorted(nodes, key=lambda n: n["node"]):
        c = [int(per_node.get(n["node"], {}).get(lbl, 0)) for lbl in fit.labels]
        total = sum(c)
        ent = -sum((x / total) * math.log2(x / total) for x in c if x > 0) if total else 0.0
        rows.append((n["node"], n["depth"], n["feature"], n["threshold"], total, c, float(ent) + 0.0))
    spark = train.sparkSession
    return spark.createDataFrame(
        rows,
        "node int, depth int, feature string, threshold double, rows bigint, counts array<bigint>, entropy double",
    )
