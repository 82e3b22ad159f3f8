"""Air quality: per-station pollutant signals, Haar wavelets and correlation.

Readings are ordered per station by (measured_at, reading_id). One station
holds about a tenth of all rows, so ordering and the transform are spread
over range partitions and fixed-size blocks instead of one task per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.operators.cleaning import nans_to_nulls
from prepkit.operators.gaps import fill_by_time
from prepkit.operators.stats import correlation_matrix
from prepkit.operators.wavelet import haar_decompose, stack_columns
from prepkit.plans.sql_templates import correlation_sql
from prepkit.sources.tables import POLLUTANTS, read_table

LEVELS = 12


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "air_readings")


def air_signal_stack(spark: SparkSession, base: str) -> DataFrame:
    """Per station, so2, no2, co, o3 and pm10 of the complete readings joined
    end to end: idx = j * n + i."""
    return stack_columns(_readings(spark, base), POLLUTANTS, ["measured_at", "reading_id"],
                         ["station_code"])


SIGNAL_STACK_SQL = (
    "WITH c AS (SELECT station_code, reading_id, " + ", ".join(POLLUTANTS)
    + ", row_number() OVER (PARTITION BY station_code ORDER BY measured_at, reading_id) - 1 AS i, "
    + "count(*) OVER (PARTITION BY station_code) AS n FROM air_readings WHERE "
    + " AND ".join(f"{p} IS NOT NULL AND NOT isnan({p})" for p in POLLUTANTS)
    + ") "
    + " UNION ALL ".join(
        f"SELECT station_code, CAST({j} * n + i AS BIGINT) AS idx, {p} AS value FROM c"
        for j, p in enumerate(POLLUTANTS)
    )
)


def air_quality_wavelet(spark: SparkSession, base: str, levels: int = LEVELS) -> DataFrame:
    """12-level periodic Haar decomposition of each station's stacked signal."""
    signal = air_signal_stack(spark, base)
    return haar_decompose(signal, ["station_code"], levels).select(
        "station_code", "kind", "level", "idx", "value"
    )


def pollutant_correlation_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Per station, the Pearson matrix of the five pollutants (NaN as missing)."""
    return correlation_matrix(nans_to_nulls(_readings(spark, base)), POLLUTANTS, by=["station_code"])


STATION_CORRELATION_SQL = (
    "WITH t AS (SELECT station_code, "
    + ", ".join(f"CASE WHEN isnan({p}) THEN NULL ELSE {p} END AS {p}" for p in POLLUTANTS)
    + " FROM air_readings) "
    + correlation_sql("t", POLLUTANTS, by="station_code")
)


def air_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    """Missing pollutant readings filled from the station's neighbouring readings
    in time, so that no reading drops out of its signal."""
    filled = fill_by_time(_readings(spark, base), POLLUTANTS, "station_code", "measured_at")
    return filled.select("reading_id", "station_code", "measured_at", *POLLUTANTS)


def _filled_sql(p: str) -> str:
    return f"""coalesce(
      CASE WHEN NOT isnan(r.{p}) THEN r.{p} END, m.{p},
      m.{p}_before.v + (m.{p}_after.v - m.{p}_before.v)
        * (epoch_us(r.measured_at) - m.{p}_before.t) / (m.{p}_after.t - m.{p}_before.t),
      m.{p}_before.v, m.{p}_after.v) AS {p}"""


FILLED_READINGS_SQL = (
    "WITH k AS (SELECT station_code, measured_at, "
    + ", ".join(f"avg({p}) FILTER (WHERE NOT isnan({p})) AS {p}" for p in POLLUTANTS)
    + " FROM air_readings GROUP BY ALL), s AS (SELECT *, "
    + ", ".join(
        f"CASE WHEN {p} IS NOT NULL THEN {{'t': epoch_us(measured_at), 'v': {p}}} END AS {p}_known"
        for p in POLLUTANTS
    )
    + " FROM k), m AS (SELECT station_code, measured_at, "
    + ", ".join(
        f"{p}, last_value({p}_known IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY measured_at "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {p}_before, "
        f"first_value({p}_known IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY measured_at "
        f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS {p}_after"
        for p in POLLUTANTS
    )
    + " FROM s) SELECT r.reading_id, r.station_code, r.measured_at, "
    + ", ".join(_filled_sql(p) for p in POLLUTANTS)
    + " FROM air_readings r JOIN m ON r.station_code = m.station_code AND r.measured_at = m.measured_at"
)
