"""Header CSV exports in a declared schema, including Korean MS949 (CP949) text.

The JVM's ``CP949`` charset decodes some extended Hangul syllables wrongly,
while ``MS949`` (Microsoft's code page 949) decodes all of them, so MS949 is
the default. Spark 4 only accepts such legacy charsets once
``spark.sql.legacy.javaCharsets`` is on; the reader turns it on for the
session when a non-standard encoding is requested.

What ``write_csv`` writes, ``read_csv`` returns unchanged: an empty field is
NULL and a quoted empty one an empty text, blanks at the ends of a text stay,
and quoted texts may hold quotes, separators and line breaks. Records may thus
span lines, so a file is read by one task; files are kept small instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from prepkit.sources.catalog import scratch_dir

CORRUPT = "_corrupt_record"
# Stands for an empty field while a file is read; texts can't hold this control character.
_ABSENT = "\x01"
_STANDARD = {"utf-8", "utf8", "us-ascii", "iso-8859-1", "utf-16", "utf-16le", "utf-16be"}


def _enable_charset(spark: SparkSession, encoding: str) -> None:
    if encoding.lower() not in _STANDARD:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def _format(encoding: str, sep: str) -> dict[str, str | bool]:
    return {
        "header": True, "encoding": encoding, "sep": sep, "lineSep": "\n", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    }


@dataclass
class CsvRead:
    """Rows that match the schema, and the raw text of records that do not."""

    rows: DataFrame
    quarantine: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    encoding: str = "MS949",
    sep: str = ",",
) -> CsvRead:
    """Read header CSV files with a declared schema (no type inference).

    Empty fields read as NULL, quoted empty ones as empty text. A record whose
    fields do not fit the schema is not dropped silently: it goes to
    ``quarantine`` with its raw text.
    """
    _enable_charset(spark, encoding)
    scratch_dir(spark)
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with_corrupt = StructType(list(declared.fields) + [StructField(CORRUPT, StringType())])
    raw = (
        spark.read.options(**_format(encoding, sep))
        .option("multiLine", True)
        .option("nullValue", _ABSENT)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("enforceSchema", False)
        .schema(with_corrupt)
        .csv(path)
        # Parse once: both outputs come from the same stored read, and Spark
        # refuses raw scans that need only the corrupt-record column.
        .checkpoint()
    )
    rows = raw.filter(F.col(CORRUPT).isNull()).select(*declared.fieldNames())
    quarantine = raw.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"))
    return CsvRead(rows=rows, quarantine=quarantine)


def write_csv(
    df: DataFrame, path: str, encoding: str = "MS949", sep: str = ",", rows_per_file: int = 500_000
) -> None:
    """Write a header CSV file set; NULL is an empty field, an empty text a quoted one.

    A table of one column can't keep its NULLs, as readers skip empty lines.
    Characters that the encoding lacks are written as its replacement character.
    """
    _enable_charset(df.sparkSession, encoding)
    (df.write.mode("overwrite")
     .options(**_format(encoding, sep))
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("maxRecordsPerFile", rows_per_file)
     .csv(path))
