"""Type conversions that return null for invalid values instead of failing the job.

Spark's casts are too lenient for raw input: they accept padding, and parse ``2026-1`` or
``2026-01-05 junk`` as a date. These functions validate the format before casting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starloom.functions.dates import utc_date

_ISO_DATE_FORMAT = "yyyy-MM-dd"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?\z"


def parse_text(
    text: Column, target_type: DataType, formats: Mapping | None = None
) -> Column:
    """Parse `text` as `target_type`, returning null for invalid values.

    Commas in a decimal are ignored and halves are rounded away from zero. `formats` may specify
    a ``dateFormat`` and a ``timestampFormat``; the default is ISO 8601.
    """
    formats = formats or {}
    if isinstance(target_type, DateType):
        date_format = formats.get("dateFormat", _ISO_DATE_FORMAT)
        if date_format != _ISO_DATE_FORMAT:
            return F.try_to_timestamp(text, F.lit(date_format)).cast("date")
        return _cast_if_matches(text, _ISO_DATE, target_type)
    if (
        isinstance(target_type, TimestampType | TimestampNTZType)
        and "timestampFormat" in formats
    ):
        return F.try_to_timestamp(text, F.lit(formats["timestampFormat"])).cast(
            target_type
        )
    if isinstance(target_type, IntegralType):
        return _cast_if_matches(text, _INTEGER, target_type)
    if isinstance(target_type, DecimalType):
        return _cast_if_matches(F.replace(text, F.lit(",")), _DECIMAL, target_type)
    return text.try_cast(target_type.simpleString())


def convert(
    value: Column,
    source_type: DataType,
    target_type: DataType,
    formats: Mapping | None = None,
) -> Column:
    """Convert `value` from `source_type` to `target_type`, returning null on failure."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        return parse_text(value, target_type, formats)
    if isinstance(source_type, TimestampType) and isinstance(target_type, DateType):
        return utc_date(value)
    return value.try_cast(target_type.simpleString())


def _cast_if_matches(text: Column, pattern: str, target_type: DataType) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(target_type.simpleString()))
