"""Streaming aggregates with a restartable, exactly-once sink.

Late rows are accepted however late, so aggregates carry no watermark: the
state store keeps every group (and, for re-delivered records, every seen
record id) in RocksDB, on disk rather than in memory, and saves it in the
checkpoint. Each micro-batch emits its
updated groups in ``update`` mode; the sink writes them to a folder named
after the batch id, overwriting it. A batch replayed after a failure
rewrites the same folder, so restarts neither lose nor double count rows.
The current result is, per group, the row of the latest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prepkit.functions.columns import nan_to_null, utc_date, utc_hour_start
from prepkit.sources.catalog import scratch_dir
from prepkit.sources.tables import FOOT_COUNTS, schema_of

BATCH = "batch_id"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder (output and checkpoint) for one streaming run."""
    return f"{scratch_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream, with the table's declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def write_updates(agg: DataFrame, run_dir: str) -> StreamingQuery:
    """Start writing updated groups of ``agg`` into ``run_dir``; runs until the
    input available now is consumed."""
    out = f"{run_dir}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out}/{BATCH}={batch_id}"
        )

    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .trigger(availableNow=True)
    )
    # A query keeps the settings it starts with, so the session's own come back right after.
    conf = agg.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(_STATE_STORE, before)


def current_result(spark: SparkSession, run_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Per group, the values emitted by the latest batch."""
    updates = spark.read.parquet(f"{run_dir}/updates")
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def cell_day_totals(records: DataFrame) -> DataFrame:
    """Visitors and distinct records per cell and UTC day; a record id
    delivered again is counted once."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in FOOT_COUNTS[1:]),
                F.coalesce(F.col(FOOT_COUNTS[0]), F.lit(0)))
    return (
        records.dropDuplicates(["record_id"])
        .groupBy("cell_id", utc_date("observed_at").alias("day"))
        .agg(F.sum(total).cast("long").alias("visitors"), F.count(F.lit(1)).cast("long").alias("records"))
    )


def station_hourly_means(readings: DataFrame) -> DataFrame:
    """Mean present PM10 and reading count per station and hour."""
    return readings.groupBy("station_code", utc_hour_start("measured_at").alias("hour")).agg(
        F.avg(nan_to_null("pm10")).alias("pm10_mean"), F.count(F.lit(1)).cast("long").alias("readings")
    )


def run_cell_totals(spark: SparkSession, source: str, run_dir: str,
                    max_files: int | None = None) -> DataFrame:
    """Run (or resume) the cell totals stream over ``source`` and return the result."""
    q = write_updates(cell_day_totals(read_stream(spark, source, "foot_traffic", max_files)), run_dir)
    q.awaitTermination()
    return current_result(spark, run_dir, ["cell_id", "day"], ["visitors", "records"])


def run_station_hourly(spark: SparkSession, source: str, run_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Run (or resume) the station hourly means stream over ``source``."""
    q = write_updates(station_hourly_means(read_stream(spark, source, "air_readings", max_files)), run_dir)
    q.awaitTermination()
    return current_result(spark, run_dir, ["station_code", "hour"], ["pm10_mean", "readings"])
