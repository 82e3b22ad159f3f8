"""A profile of every source table, to be read before any cleaning starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.operators.relational import column_profile, union_all
from prepkit.sources.tables import SCHEMAS, read_table


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing, NaN and distinct values and the number range of each column of each table."""
    names = list(SCHEMAS)
    return union_all([column_profile(read_table(spark, base, t)) for t in names], "table_name", names).select(
        "table_name", "column_name", "rows", "nulls", "nans", "distinct_values", "min_value", "max_value"
    )


def _column_sql(table: str, column: str, kind: str) -> str:
    nan = f"isnan({column})" if kind == "double" else "false"
    number = kind in ("double", "bigint", "int")
    value = f"CASE WHEN NOT {nan} THEN {column} END"
    low, high = (f"CAST({f}({value}) AS DOUBLE)" if number else "CAST(NULL AS DOUBLE)" for f in ("min", "max"))
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS \"rows\", "
        f"count(*) - count({column}) AS nulls, count(*) FILTER (WHERE {nan}) AS nans, "
        f"count(DISTINCT {value}) AS distinct_values, {low} AS min_value, {high} AS max_value FROM {table}"
    )


TABLE_PROFILE_SQL = " UNION ALL ".join(
    _column_sql(t, *column.split()) for t, ddl in SCHEMAS.items() for column in ddl.split(", ")
)
