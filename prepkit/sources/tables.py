"""Reading the workload tables.

Each table is one Parquet dataset named ``<base>/<name>.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the raw tables, used where a job must not trust the
# stored schema (raw loads with a quarantine) or must read text exports.
SCHEMAS: dict[str, str] = {
    "ports": "port_code string, port_name string, coast string, opened_year int, berths int",
    "port_traffic": (
        "report_id bigint, port_code string, terminal_code string, period_month timestamp, "
        "arrivals bigint, arrival_tonnage bigint, departures bigint, departure_tonnage bigint, "
        "reported_at timestamp"
    ),
    "foot_traffic": (
        "record_id bigint, cell_id string, district string, observed_at timestamp, "
        "loaded_at timestamp, m10 bigint, m20 bigint, m30 bigint, m40 bigint, m50 bigint, "
        "f10 bigint, f20 bigint, f30 bigint, f40 bigint, f50 bigint"
    ),
    "air_readings": (
        "reading_id bigint, station_code string, measured_at timestamp, so2 double, "
        "no2 double, co double, o3 double, pm10 double, received_at timestamp"
    ),
    "shops": (
        "shop_id bigint, shop_name string, city string, designation string, address string, "
        "designated_on timestamp"
    ),
    "water_tests": (
        "test_id bigint, spring_name string, district string, sampled_at timestamp, "
        "verdict string, bacteria double, nitrate double"
    ),
    "universities": (
        "record_id bigint, school_code string, school_name string, system string, "
        "region string, founder string, survey_year int, registered bigint, "
        "attending bigint, on_leave bigint, faculty bigint"
    ),
    "specimens": (
        "specimen_id bigint, sepal_length double, sepal_width double, petal_length double, "
        "petal_width double, species string, collected_at timestamp"
    ),
    "broker_ratios": (
        "filing_id bigint, firm_code string, fiscal_year int, fiscal_quarter int, "
        "return_on_capital double, return_on_equity double, equity_ratio double, "
        "debt_ratio double, equity_turnover double, filed_at timestamp"
    ),
    "college_indicators": (
        "record_id bigint, college_code string, survey_year int, "
        + ", ".join(f"sc{i} double" for i in range(1, 13))
        + ", tc double"
    ),
}

FOOT_COUNTS = ["m10", "m20", "m30", "m40", "m50", "f10", "f20", "f30", "f40", "f50"]
POLLUTANTS = ["so2", "no2", "co", "o3", "pm10"]
BROKER_RATIOS = [
    "return_on_capital",
    "return_on_equity",
    "equity_ratio",
    "debt_ratio",
    "equity_turnover",
]
COLLEGE_FEATURES = [f"sc{i}" for i in range(1, 13)]
UNIVERSITY_COUNTS = ["registered", "attending", "on_leave", "faculty"]
SPECIMEN_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_declared(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table with its declared schema rather than the stored one."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))
