"""The streaming jobs over the workload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.sources.tables import table_path
from prepkit.streaming.aggregates import new_run_dir, run_cell_totals, run_station_hourly


def _source(base: str, table: str) -> str:
    """Stream source path of a table. The file source needs a folder or a
    pattern; the trailing wildcard matches a single-file table as well as a
    folder of files."""
    return table_path(base, table) + "*"


def stream_cell_totals(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Foot traffic read as a stream: visitors and distinct records per cell and day.

    Give the ``run_dir`` of a stopped run to resume it; without one a new run starts.
    """
    return run_cell_totals(spark, _source(base, "foot_traffic"), run_dir or new_run_dir(spark, "cell_totals"))


CELL_DAY_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT * FROM foot_traffic)
SELECT cell_id, CAST(timezone('UTC', observed_at) AS DATE) AS day,
       CAST(sum(coalesce(m10, 0) + coalesce(m20, 0) + coalesce(m30, 0) + coalesce(m40, 0) + coalesce(m50, 0)
              + coalesce(f10, 0) + coalesce(f20, 0) + coalesce(f30, 0) + coalesce(f40, 0) + coalesce(f50, 0))
            AS BIGINT) AS visitors,
       count(*) AS records
FROM t GROUP BY 1, 2
"""


def stream_station_hourly_means(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Air readings read as a stream: hourly mean PM10 and reading count per station.

    Give the ``run_dir`` of a stopped run to resume it; without one a new run starts.
    """
    return run_station_hourly(spark, _source(base, "air_readings"), run_dir or new_run_dir(spark, "station_hourly"))


STATION_HOURLY_SQL = """
SELECT station_code, date_trunc('hour', measured_at) AS hour,
       avg(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) AS pm10_mean, count(*) AS readings
FROM air_readings GROUP BY 1, 2
"""
