"""Rows with a lasting number, so that decisions can be made on narrow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.sources.catalog import stored

ROW = "_row"


def numbered_rows(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared scratch folder, each row with a unique ``_row``.

    The number's upper bits tell the partition that wrote the row. As the rows
    are stored with it, rows that are equal otherwise stay apart, and a lost
    executor cannot change a number that was already used.
    """
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()))
