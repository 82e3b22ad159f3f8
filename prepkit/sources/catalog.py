"""Named tables, views and the shared scratch folder.

Tables are Parquet tables in the catalog, stored in the warehouse
(``spark.sql.warehouse.dir``); each has a folder of its own, so a table that an
earlier session left there is never in the way. Loads are idempotent:
an existing table is emptied and refilled by one ``INSERT OVERWRITE``. A run
stopped part way may leave it empty; a rerun leaves exactly one copy of the rows.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and other intermediate data.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). A local session without one gets a private
    temporary folder; on a cluster that folder would differ on every machine,
    so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="prepkit-"))
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` read back from Parquet files in the shared scratch folder."""
    path = f"{scratch_dir(df.sparkSession).rstrip('/')}/rows/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table's files inside the warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex}"


def load_table(df: DataFrame, name: str) -> DataFrame:
    """Load ``df`` into table ``name``: create it if absent, else empty and refill.

    Returns the table as a DataFrame.
    """
    spark = df.sparkSession
    _check_name(name)
    if spark.catalog.tableExists(name):
        df.write.insertInto(name, overwrite=True)
    else:
        (df.write.format("parquet")
         .option("path", new_location(spark, name))
         .saveAsTable(name))
    return spark.table(name)


def create_empty_table(spark: SparkSession, name: str, ddl: str) -> DataFrame:
    """Create table ``name`` with the given column DDL if it does not exist."""
    _check_name(name)
    if not spark.catalog.tableExists(name):
        location = new_location(spark, name)
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def insert_select(df: DataFrame, name: str, overwrite: bool = False) -> DataFrame:
    """Store a query result in an existing table (append unless ``overwrite``).

    Columns are matched by position, like ``INSERT INTO t SELECT ...``.
    """
    spark = df.sparkSession
    _check_name(name)
    if not spark.catalog.tableExists(name):
        raise ValueError(f"table {name} does not exist")
    df.write.insertInto(name, overwrite=overwrite)
    return spark.table(name)


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write a result as table ``name`` (created or emptied first)."""
    return load_table(df, name)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` and return it."""
    _check_name(name)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
