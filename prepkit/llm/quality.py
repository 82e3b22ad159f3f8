"""Quality of texts, by regularised quadratic discriminant analysis.

A text is described by a few statistics, such as the share of symbols or of
repeated words, on a logarithmic scale. Each class of labelled texts gets a normal
distribution of them with its own covariance, shrunk towards that of all classes
together and towards equal variances. The score of a text follows from the
difference of its two log densities, that is, of its squared Mahalanobis distances.
Statistics have longer tails than normal distributions, so a logistic curve over
that difference, fitted to the labels, turns it into a probability.

Spark sums the moments of the labelled texts; the matrices are as small as the
number of statistics. Each class keeps its inverse Cholesky factor, so a score is
plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.sources.catalog import scratch_dir

FOLDS = 5
_SHRINKAGE = (0.0, 0.02, 0.1, 0.3, 0.6, 1.0)


def document_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text as logarithms, all finite; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    length = F.char_length(text)

    def characters(kind: str) -> Column:
        return length - F.char_length(F.regexp_replace(text, f"{kind}+", ""))

    words = F.filter(F.split(text, r"\s+"), lambda word: word != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    repeated = F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s++(?=\1(?!\S))"))
    symbols = characters(r"[^\p{L}\p{N}\s.,;:'-]")

    def share(part: Column, whole: Column) -> Column:
        return F.log((part + 0.5) / (whole + 1.0))

    return {
        "words": F.log(n + 1.0),
        "word_length": share(length, n),
        "distinct_words": share(distinct, n),
        "repeated_words": share(repeated, n),
        "symbols": share(symbols, length),
        "capitals": share(characters(r"\p{Lu}"), length),
        "digits": share(characters(r"\p{N}"), length),
        "stops": share(F.regexp_count(text, F.lit(r"[.!?](?!\S)")), n),
    }


def _statistic(name: str) -> Column:
    return F.col("statistics")[name]


@dataclass
class QualityModel:
    """Per class (0, 1): share of the labels, mean, and inverse Cholesky factor of the covariance."""

    names: list[str]
    shares: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]
    curve: tuple[float, float] = (0.0, 1.0)

    def log_density(self, of_class: int) -> Column:
        """Log of the class's share and density, without the constant both classes have."""
        factor, mean = self.factors[of_class], self.means[of_class]
        distance = F.lit(0.0)
        for row in factor:
            along = sum(
                (F.lit(float(w)) * (_statistic(name) - F.lit(float(m))) for w, name, m in zip(row, self.names, mean) if w),
                F.lit(0.0),
            )
            distance = distance + along * along
        constant = np.log(self.shares[of_class]) + np.log(np.diag(factor)).sum()
        return F.lit(float(constant)) - distance / 2

    def evidence(self) -> Column:
        """Difference of the log densities for class 1, on a scale that shortens its tails."""
        return F.asinh(self.log_density(1) - self.log_density(0))

    def score(self) -> Column:
        """Probability of class 1 for a row that has ``statistics``."""
        if not self.factors:
            return F.lit(self.shares[1])
        constant, slope = self.curve
        return 1 / (1 + F.exp(-(F.lit(constant) + F.lit(slope) * self.evidence())))


def _logistic_curve(evidence: np.ndarray, bad: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Constant and slope of the likeliest logistic curve for counts of both labels, by Newton steps."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    w, n = np.array([0.0, 1.0]), bad + good
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        # A weak pull towards the slope 1 keeps the curve finite where the classes don't overlap.
        slope = x.T @ (good - n * p) - (w - [0, 1])
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
        w = w + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


@dataclass
class _Moments:
    n: float
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: _Moments) -> _Moments:
        return _Moments(self.n + other.n, self.sums + other.sums, self.products + other.products)

    def __sub__(self, other: _Moments) -> _Moments:
        return _Moments(self.n - other.n, self.sums - other.sums, self.products - other.products)

    def mean(self) -> np.ndarray:
        return self.sums / self.n

    def scatter(self, around: np.ndarray) -> np.ndarray:
        """Sum of the products of the differences from a point."""
        cross = np.outer(around, self.sums)
        return self.products - cross - cross.T + self.n * np.outer(around, around)


def _shrunk(classes: list[_Moments], to_pooled: float, to_equal: float) -> list[np.ndarray]:
    """Covariance of each class, mixed with that of all classes and with equal variances."""
    scatters = [c.scatter(c.mean()) for c in classes]
    pooled = sum(scatters) / sum(c.n for c in classes)
    out = []
    for moments, scatter in zip(classes, scatters, strict=True):
        mixed = (1 - to_pooled) * scatter / moments.n + to_pooled * pooled
        size = len(mixed)
        equal = max(float(np.trace(mixed)) / size, 1e-6) * np.eye(size)
        out.append((1 - to_equal) * mixed + to_equal * equal)
    return out


def _likelihood(held: _Moments, mean: np.ndarray, covariance: np.ndarray) -> float:
    """Summed log density of rows of which only the moments are known."""
    sign, size = np.linalg.slogdet(covariance)
    if sign <= 0:
        return -np.inf
    return -(held.n * size + np.trace(np.linalg.solve(covariance, held.scatter(mean)))) / 2


def _best_shrinkage(folds: list[list[_Moments]]) -> tuple[float, float]:
    """The shrinkage under which held-out folds are likeliest; ``folds`` by class, then fold."""
    whole = [sum(own[1:], own[0]) for own in folds]
    best = (-np.inf, (1.0, 0.1))
    for choice in product(_SHRINKAGE, (0.0, 0.001, 0.01, 0.1)):
        total = 0.0
        for fold in range(FOLDS):
            rest = [every - own[fold] for every, own in zip(whole, folds, strict=True)]
            if min(r.n for r in rest) < 1:
                total = -np.inf
                break
            covariances = _shrunk(rest, *choice)
            total += sum(
                _likelihood(own[fold], r.mean(), c) for own, r, c in zip(folds, rest, covariances, strict=True)
            )
        best = max(best, (total, choice))
    return best[1]


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``statistics`` in place of the text, stored so that they are computed once."""
    scratch_dir(docs.sparkSession)
    statistics = F.struct(*[c.alias(name) for name, c in document_statistics(F.col(text_column)).items()])
    return docs.withColumn("statistics", statistics).drop(text_column).checkpoint()


def fit_quality(rows: DataFrame, label_column: str = "quality") -> QualityModel:
    """Learn from rows with ``statistics`` and a label of 0 or 1; other labels and NULL are ignored.

    All labelled rows count. If a class has no rows, every score is the share of
    class 1, and 0.5 without labels.
    """
    names = list(document_statistics(F.lit("")))
    label = F.col(label_column).cast("int")
    labelled = rows.filter(label.isin(0, 1))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    moments = (
        labelled.groupBy(label.alias("label"), F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).alias("fold"))
        .agg(
            F.count("*").alias("n"),
            *[F.sum(_statistic(a)) for a in names],
            *[F.sum(_statistic(a) * _statistic(b)) for a, b in pairs],
        )
        .collect()
    )
    size = len(names)
    folds = [[_Moments(0, np.zeros(size), np.zeros((size, size))) for _ in range(FOLDS)] for _ in (0, 1)]
    upper = np.triu_indices(size)
    for row in moments:
        products = np.zeros((size, size))
        products[upper] = row[3 + size:]
        products = products + np.triu(products, 1).T
        folds[row["label"]][row["fold"]] = _Moments(row["n"], np.array(row[3:3 + size], float), products)
    classes = [sum(own[1:], own[0]) for own in folds]
    total = sum(c.n for c in classes)
    shares = [c.n / total for c in classes] if total else [0.5, 0.5]
    if min(c.n for c in classes) == 0:
        return QualityModel(names, shares, [], [])
    covariances = _shrunk(classes, *_best_shrinkage(folds))
    # Equal rows leave a class without spread; a little is always assumed.
    factors = [np.linalg.inv(np.linalg.cholesky(c + 1e-6 * np.eye(size))) for c in covariances]
    model = QualityModel(names, shares, [c.mean() for c in classes], factors)
    # The evidence lies within about 40 of 0, so there are some hundreds of steps at most.
    steps = (
        labelled.groupBy(F.round(model.evidence(), 1).alias("evidence"))
        .agg(F.sum(1 - label).alias("bad"), F.sum(label).alias("good"))
        .sort("evidence")
        .collect()
    )
    model.curve = _logistic_curve(*np.array(steps, float).T)
    return model


def score_quality(rows: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) in place of ``statistics``.

    Columns of these names are replaced.
    """
    scored = rows.withColumn("score", model.score()).drop("statistics")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
