"""Brokerage ratios: min-max scaling, correlation and principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.models import PCAFit, component_grid, fit_pca, pca_loadings as loadings_of
from prepkit.operators.models import pca_scores as scores_of
from prepkit.operators.models import pca_variance
from prepkit.operators.outliers import outside_usual_range
from prepkit.operators.scaling import min_max_scale as scale_min_max
from prepkit.operators.scaling import z_score
from prepkit.operators.stats import correlation_matrix
from prepkit.plans.sql_templates import correlation_sql
from prepkit.sources.tables import BROKER_RATIOS, read_table

VARIANCE_TARGET = 0.95


def _ratios(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "broker_ratios")


def min_max_scale(spark: SparkSession, base: str) -> DataFrame:
    """Each ratio rescaled to [0, 1] by its own minimum and maximum."""
    return scale_min_max(_ratios(spark, base).select("filing_id", *BROKER_RATIOS), BROKER_RATIOS)


MIN_MAX_RATIOS_SQL = (
    "WITH s AS (SELECT "
    + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in BROKER_RATIOS)
    + " FROM broker_ratios) SELECT filing_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 "
        f"ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
        for c in BROKER_RATIOS
    )
    + " FROM broker_ratios CROSS JOIN s"
)


def correlation_matrix_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Pearson matrix of the five ratios (25 ordered pairs)."""
    return correlation_matrix(_ratios(spark, base), BROKER_RATIOS)


RATIO_CORRELATION_SQL = correlation_sql("broker_ratios", BROKER_RATIOS)


def _standardised(spark: SparkSession, base: str) -> DataFrame:
    complete = _ratios(spark, base).dropna(subset=BROKER_RATIOS)
    return z_score(complete.select("filing_id", *BROKER_RATIOS), BROKER_RATIOS)


def _fit(spark: SparkSession, base: str) -> tuple[PCAFit, DataFrame]:
    std = _standardised(spark, base)
    return fit_pca(std, BROKER_RATIOS, VARIANCE_TARGET), std


def broker_ratio_pca(spark: SparkSession, base: str) -> DataFrame:
    """Explained variance ratio per component and the count reaching 95%."""
    fit, _ = _fit(spark, base)
    return pca_variance(spark, fit)


def pca_loadings(spark: SparkSession, base: str) -> DataFrame:
    """Loadings of the components needed for 95% of the variance."""
    fit, _ = _fit(spark, base)
    return loadings_of(spark, fit)


def pca_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each complete filing projected on the components needed for 95%."""
    fit, std = _fit(spark, base)
    return scores_of(std, "filing_id", fit)


def component_score_grid(spark: SparkSession, base: str) -> DataFrame:
    """Filings per cell of a grid over their first three component scores."""
    fit, std = _fit(spark, base)
    return component_grid(std, fit, components=3, width=0.5, name="filings")


def ratio_outlier_report(spark: SparkSession, base: str) -> DataFrame:
    """Filings whose debt ratio lies far outside their own firm's usual range."""
    finite = _ratios(spark, base).filter(F.abs("debt_ratio") < float("inf"))
    return outside_usual_range(finite, "debt_ratio", "firm_code", "filing_id").select(
        "filing_id", "firm_code", "fiscal_year", "fiscal_quarter", "debt_ratio", "lower", "upper"
    )


RATIO_OUTLIERS_SQL = """
WITH f AS (SELECT * FROM broker_ratios WHERE isfinite(debt_ratio)),
q AS (SELECT firm_code, quantile_cont(debt_ratio, 0.25) AS q1, quantile_cont(debt_ratio, 0.75) AS q3
      FROM f GROUP BY firm_code),
r AS (SELECT firm_code, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper FROM q)
SELECT filing_id, f.firm_code, fiscal_year, fiscal_quarter, debt_ratio, lower, upper
FROM f JOIN r ON f.firm_code = r.firm_code
WHERE debt_ratio < lower - 0.000001 OR debt_ratio > upper + 0.000001
"""
