"""Sources and sinks: Parquet tables, CSV exports, catalog tables and views."""

from prepkit.sources.catalog import (
    create_empty_table,
    create_view,
    insert_select,
    load_table,
    scratch_dir,
    write_table,
)
from prepkit.sources.csv import CsvRead, read_csv, write_csv
from prepkit.sources.tables import read_declared, read_table, schema_of

__all__ = [
    "CsvRead",
    "create_empty_table",
    "create_view",
    "insert_select",
    "load_table",
    "read_csv",
    "read_declared",
    "read_table",
    "schema_of",
    "scratch_dir",
    "write_csv",
    "write_table",
]
