"""Date and date key helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# Dimension validity bounds: the unknown member's start date and the end date of open versions.
MIN_DATE = date(1900, 1, 1)
MAX_DATE = date(9999, 12, 31)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> datetime:
    """Return the start of `day` as a UTC datetime."""
    return datetime.combine(day, time.min, UTC)


def date_literal(day: date) -> Column:
    """Build a date literal from SQL text, so calendar and time zone conversions cannot shift it."""
    return F.expr(f"DATE'{day.isoformat()}'")


def column_as_date(rows: DataFrame, column: str) -> Column:
    """Convert a date, timestamp or string column to a date. Invalid strings become null."""
    if isinstance(rows.schema[column].dataType, TimestampType):
        return utc_date(column)
    return F.col(column).try_cast("date")


def date_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def month_key(day_key: Column) -> Column:
    """Convert a `date_key` to a yyyyMM integer key."""
    return (day_key / 100).cast("int")


def date_from_key(column: str) -> Column:
    """Convert the yyyyMMdd integer key in `column` to a date."""
    return F.expr(
        f"make_date({column} div 10000, {column} div 100 % 100, {column} % 100)"
    )
