"""Scalar column expressions shared by the operators.

Everything here builds a JVM-side ``Column`` so it stays inside whole-stage
code generation; nothing evaluates row by row in Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; every other value (NULL included) is unchanged.

    Missing values arrive as NaN from some exports and as NULL from others;
    the operators treat both as missing, so they are folded into NULL.
    """
    c = _col(c)
    return F.when(~F.isnan(c), c)


def present(c: ColumnOrName) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def row_total(cols: list[str]) -> Column:
    """Sum across columns; NULL as soon as any term is NULL."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])


def bin_index(c: ColumnOrName, width: int) -> Column:
    """floor(c / width) as a long; NULL stays NULL."""
    return F.floor(_col(c) / F.lit(width)).cast("long")


def round_half_away(c: ColumnOrName) -> Column:
    """Round to an integer with halves away from zero, as a long.

    Spark's ``round`` rounds half up on the decimal value, which for ties
    means away from zero; ``bround`` would round halves to even.
    """
    return F.round(_col(c), 0).cast("long")


def digit_count(c: ColumnOrName) -> Column:
    """Number of decimal digits of the integer part of |c| (0 has one digit)."""
    return F.length(F.abs(_col(c)).cast("long").cast("string"))


_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))


def utc_year(ts: ColumnOrName) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))


def utc_hour(ts: ColumnOrName) -> Column:
    """UTC hour of day (0..23) of a timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(secs, F.lit(_SECONDS_PER_DAY)) / _SECONDS_PER_HOUR).cast("int")


def utc_hour_start(ts: ColumnOrName) -> Column:
    """The timestamp truncated to the start of its hour (time-zone free)."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR)
