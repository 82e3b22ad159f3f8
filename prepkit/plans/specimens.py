"""Flower specimens: exact train/test split, an entropy decision tree and
standardisation fitted on one year and applied to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.columns import utc_year
from prepkit.operators.models import accuracy, fit_tree, tree_predict, tree_summary
from prepkit.operators.sampling import train_test_split as split_rows
from prepkit.operators.scaling import z_score
from prepkit.sources.catalog import write_table
from prepkit.sources.tables import SPECIMEN_MEASURES, read_table

SEED = 42
TEST_SIZE = 0.3
DEPTH = 3


def _specimens(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "specimens")


def train_test_split(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Exactly ceil(0.3 * N) specimens labelled 'test', the rest 'train'."""
    return split_rows(_specimens(spark, base), "specimen_id", TEST_SIZE, seed).select("specimen_id", "part")


def _labelled_split(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    complete = _specimens(spark, base).dropna(subset=SPECIMEN_MEASURES + ["species"])
    complete = complete.withColumn("species", F.lower(F.col("species")))
    return split_rows(complete, "specimen_id", TEST_SIZE, seed).persist()


def _fitted(spark: SparkSession, base: str, seed: int = SEED):
    split = _labelled_split(spark, base, seed)
    train = split.filter(F.col("part") == "train")
    test = split.filter(F.col("part") == "test")
    fit = fit_tree(train, SPECIMEN_MEASURES, "species", DEPTH, seed)
    return fit, train, test


def specimen_species_tree(spark: SparkSession, base: str, seed: int = SEED,
                          accuracy_table: str = "species_tree_accuracy") -> DataFrame:
    """Split 70/30, train a depth-3 entropy tree on the raw measures and predict
    the test rows. Writes the test accuracy as ``accuracy_table``."""
    fit, _, test = _fitted(spark, base, seed)
    predicted = tree_predict(fit, test).select("specimen_id", "species", "predicted")
    write_table(accuracy(predicted, "species", "predicted"), accuracy_table)
    return predicted


def tree_accuracy(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """(test_rows, accuracy) of the depth-3 species tree."""
    fit, _, test = _fitted(spark, base, seed)
    return accuracy(tree_predict(fit, test), "species", "predicted").select(
        F.col("test_rows").cast("long"), "accuracy"
    )


def tree_node_summary(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Per tree node: split, training rows, class counts and entropy."""
    fit, train, _ = _fitted(spark, base, seed)
    return tree_summary(fit, train, "species")


def z_score_fit_on_train(spark: SparkSession, base: str, fit_year: int = 2024,
                         apply_year: int = 2025) -> DataFrame:
    """Measures of the apply-year specimens standardised with the means and
    population deviations of the fit-year specimens."""
    df = _specimens(spark, base).withColumn("_year", utc_year("collected_at"))
    fit_rows = df.filter(F.col("_year") == fit_year)
    apply_rows = df.filter(F.col("_year") == apply_year)
    return z_score(apply_rows, SPECIMEN_MEASURES, fit_on=fit_rows).select("specimen_id", *SPECIMEN_MEASURES)


SPECIMENS_STANDARDISED_SQL = (
    "WITH s AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in SPECIMEN_MEASURES)
    + " FROM specimens WHERE year(timezone('UTC', collected_at)) = 2024) SELECT specimen_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
        for c in SPECIMEN_MEASURES
    )
    + " FROM specimens CROSS JOIN s WHERE year(timezone('UTC', collected_at)) = 2025"
)
