"""The date dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, date_literal
from starloom.specs import Calendar


def date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build one row per calendar day. Weeks are ISO weeks, and `day_of_week` is 1 for Sunday."""
    n_days = (calendar.end - calendar.start).days + 1
    return (
        spark.range(n_days, numPartitions=1)
        .select(
            F.date_add(date_literal(calendar.start), F.col("id").cast("int")).alias(
                "day"
            )
        )
        .withColumn("date_key", date_key("day"))
        .selectExpr(
            "date_key",
            "day AS calendar_date",
            "year(day) AS year",
            "quarter(day) AS quarter",
            "month(day) AS month",
            "date_format(day, 'MMMM') AS month_name",
            "weekofyear(day) AS week_of_year",
            "dayofweek(day) AS day_of_week",
            "date_format(day, 'EEEE') AS day_name",
            "weekday(day) >= 5 AS is_weekend",
        )
    )


def in_calendar(date_col: Column, calendar: Calendar) -> Column:
    """Check whether `date_col` is within the calendar's date range, inclusive."""
    return date_col.between(date_literal(calendar.start), date_literal(calendar.end))
