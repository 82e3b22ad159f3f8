"""College indicators: standardisation, correlation with the employment rate,
candidate screening, per-feature regressions and principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.models import (
    fit_equation,
    fit_pca,
    forward_selection,
    multiple_regression,
    pca_variance,
    predict_by_equation,
)
from prepkit.operators.relational import select_columns
from prepkit.operators.scaling import fill_and_standardise
from prepkit.operators.scaling import z_score as standardise
from prepkit.operators.stats import (
    feature_regressions as regress_each,
    fitted_lines as fitted_per_feature,
    select_candidates,
    target_correlations as correlate_each,
)
from prepkit.sources.catalog import write_table
from prepkit.sources.tables import COLLEGE_FEATURES, read_table

TARGET = "tc"
# The six predictors kept by the screening (indicator columns).
CANDIDATES = ["sc1", "sc5", "sc6", "sc8", "sc10", "sc12"]
MIN_ABS_R = 0.2
VARIANCE_TARGET = 0.95


def _colleges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "college_indicators")


def z_score(spark: SparkSession, base: str) -> DataFrame:
    """Each indicator and the employment rate standardised (population sd)."""
    cols = COLLEGE_FEATURES + [TARGET]
    return standardise(_colleges(spark, base).select("record_id", *cols), cols)


COLLEGE_Z_SQL = (
    "WITH s AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in COLLEGE_FEATURES + [TARGET])
    + " FROM college_indicators) SELECT record_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
        for c in COLLEGE_FEATURES + [TARGET]
    )
    + " FROM college_indicators CROSS JOIN s"
)


def target_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r of each raw indicator with the employment rate."""
    return correlate_each(_colleges(spark, base), COLLEGE_FEATURES, TARGET)


def _target_corr_sql(features: list[str]) -> str:
    parts = []
    for f in features:
        n, sxx = f"regr_count({TARGET}, {f})", f"regr_sxx({TARGET}, {f})"
        syy, sxy = f"regr_syy({TARGET}, {f})", f"regr_sxy({TARGET}, {f})"
        parts.append(
            f"SELECT '{f}' AS feature, CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 "
            f"THEN {sxy} / sqrt({sxx} * {syy}) END AS r, CAST({n} AS BIGINT) AS n FROM college_indicators"
        )
    return " UNION ALL ".join(parts)


TARGET_CORRELATIONS_SQL = _target_corr_sql(COLLEGE_FEATURES)


def candidate_features(spark: SparkSession, base: str) -> DataFrame:
    """Indicators whose |r| with the employment rate reaches 0.2."""
    return select_candidates(_colleges(spark, base), COLLEGE_FEATURES, TARGET, min_abs_r=MIN_ABS_R)


CANDIDATE_FEATURES_SQL = (
    f"SELECT feature, r FROM ({TARGET_CORRELATIONS_SQL}) WHERE abs(r) >= {MIN_ABS_R}"
)


def feature_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Simple regression of the employment rate on each raw indicator."""
    return regress_each(_colleges(spark, base), COLLEGE_FEATURES, TARGET).select(
        "feature", "slope", "intercept", "r", "p_value", "stderr", "n"
    )


def fitted_lines(spark: SparkSession, base: str) -> DataFrame:
    """Fitted employment rate of each record from each candidate's own line."""
    return fitted_per_feature(_colleges(spark, base), "record_id", CANDIDATES, TARGET).select(
        "record_id", "feature", "x", TARGET, "fitted"
    )


FITTED_LINES_SQL = " UNION ALL ".join(
    f"SELECT record_id, '{f}' AS feature, {f} AS x, {TARGET}, "
    f"regr_intercept({TARGET}, {f}) OVER () + regr_slope({TARGET}, {f}) OVER () * {f} AS fitted "
    f"FROM college_indicators QUALIFY {f} IS NOT NULL"
    for f in CANDIDATES
)


def _filled_standardised(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    return fill_and_standardise(_colleges(spark, base).select("record_id", *cols), cols)


def college_components(spark: SparkSession, base: str) -> DataFrame:
    """Variance share per principal component of the mean-filled, standardised
    indicators, and the count reaching 95%."""
    std = _filled_standardised(spark, base, COLLEGE_FEATURES)
    return pca_variance(spark, fit_pca(std, COLLEGE_FEATURES, VARIANCE_TARGET))


def college_feature_screening(spark: SparkSession, base: str) -> DataFrame:
    """Mean fill, standardise, correlate, keep the six candidates, and
    regress the standardised employment rate on each."""
    std = _filled_standardised(spark, base, COLLEGE_FEATURES + [TARGET])
    reg = regress_each(std, CANDIDATES, TARGET)
    return reg.select("feature", "r", "slope", "intercept", "p_value", "stderr", F.col("n").cast("long"))


# Places of the six candidates and the employment rate among the columns sc1 to tc.
MODEL_POSITIONS = [0, 4, 5, 7, 9, 11, 12]


def college_model_table(spark: SparkSession, base: str) -> DataFrame:
    """Modelling table of the screening: the filled, standardised candidates and
    the employment rate, each named with _n appended."""
    cols = select_columns(_colleges(spark, base), between=("sc1", "tc")).columns
    kept = [cols[i] for i in MODEL_POSITIONS]
    return select_columns(
        _filled_standardised(spark, base, kept), ["record_id", *kept], rename={c: f"{c}_n" for c in kept}
    )


_MODEL_COLUMNS = CANDIDATES + [TARGET]
MODEL_TABLE_SQL = (
    "WITH p AS (SELECT record_id, "
    + ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in _MODEL_COLUMNS)
    + " FROM college_indicators), f AS (SELECT record_id, "
    + ", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in _MODEL_COLUMNS)
    + " FROM p) SELECT record_id, "
    + ", ".join(f"({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () AS {c}_n" for c in _MODEL_COLUMNS)
    + " FROM f"
)


def employment_rate_model(spark: SparkSession, base: str) -> DataFrame:
    """The employment rate explained by the six candidates together: what each
    adds beside the others."""
    return multiple_regression(_filled_standardised(spark, base, CANDIDATES + [TARGET]), CANDIDATES, TARGET)


def indicator_forward_selection(spark: SparkSession, base: str) -> DataFrame:
    """All indicators in the order in which each adds most to explaining the employment rate."""
    return forward_selection(_filled_standardised(spark, base, COLLEGE_FEATURES + [TARGET]), COLLEGE_FEATURES, TARGET)


def college_rate_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Employment rates of the latest survey, predicted from the surveys before it.

    The fitted equation stays in the table ``college_rate_equation`` for later surveys.
    """
    colleges = _colleges(spark, base)
    latest = F.col("survey_year") == F.lit(colleges.agg(F.max("survey_year")).first()[0])
    equation = write_table(fit_equation(colleges.filter(~latest), CANDIDATES, TARGET), "college_rate_equation")
    return predict_by_equation(colleges.filter(latest), equation).select("record_id", "college_code", TARGET, "predicted")
