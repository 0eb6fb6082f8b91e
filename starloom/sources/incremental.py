"""Incremental extraction by high watermark: read only rows changed since the last extract.

The source can be any DataFrame. The bounds are literals, so the predicates are pushed down to a
Parquet scan or, through JDBC, to the source database's WHERE clause.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.skew import join_summary
from starloom.session import union_all

# Watermark for a source that has never been extracted.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def get_last_watermarks(
    watermark_log: DataFrame, source_tables: Iterable[str]
) -> dict[str, datetime]:
    """Return the highest logged watermark per source table, defaulting to `INITIAL_WATERMARK`."""
    defaults = dict.fromkeys(source_tables, INITIAL_WATERMARK)
    logged_watermarks = (
        watermark_log.filter(
            F.col("source_table").isin(list(defaults))
            & F.col("watermark_value").isNotNull()
        )
        .groupBy("source_table")
        .agg(F.max(F.unix_micros("watermark_value")))
    )
    return defaults | {
        name: _micros_to_datetime(micros)
        for name, micros in logged_watermarks.collect()
    }


def compute_next_watermark(
    source: DataFrame, column: str, last_watermark: datetime
) -> datetime:
    """Return the maximum timestamp in `column`, or `last_watermark` if no row is newer."""
    changed_rows = filter_changed_rows(source, column, last_watermark)
    micros = changed_rows.agg(F.unix_micros(F.max(column).cast("timestamp"))).first()[0]
    return last_watermark if micros is None else _micros_to_datetime(micros)


def filter_changed_rows(
    source: DataFrame,
    column: str,
    lower_bound: datetime,
    upper_bound: datetime | None = None,
) -> DataFrame:
    """Return rows with `column` in (`lower_bound`, `upper_bound`], excluding null timestamps."""
    changed_rows = source.filter(F.col(column) > lower_bound)
    return (
        changed_rows
        if upper_bound is None
        else changed_rows.filter(F.col(column) <= upper_bound)
    )


def compute_watermark_updates(
    watermark_log: DataFrame, sources: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Return each source's `previous_mark`, `new_mark` and the `rows_extracted` between them.

    `sources` maps a table name to its DataFrame and timestamp column. Sources that appear only
    in the log keep their watermark.
    """
    watermarks = get_last_watermarks(watermark_log, sources)
    extract_stats = [
        filter_changed_rows(rows, column, watermarks[name])
        .agg(F.max(column).alias("newest"), F.count("*").alias("extracted"))
        .withColumn("source_table", F.lit(name))
        for name, (rows, column) in sources.items()
    ]
    return (
        union_all(
            [watermark_log.select("source_table", "watermark_value"), *extract_stats]
        )
        .groupBy("source_table")
        .agg(
            F.expr("max(watermark_value) AS previous_mark"),
            F.expr("coalesce(max(newest), max(watermark_value)) AS new_mark"),
            F.expr("coalesce(sum(extracted), 0) AS rows_extracted"),
        )
    )


def find_late_rows(rows: DataFrame, column: str, lookback: timedelta) -> DataFrame:
    """Return rows a strict extract misses because their timestamp is null or not after `mark`.

    A batch's watermark (`mark`) is the maximum timestamp of all earlier batches.
    `caught_by_lookback` is true if extending the extract by `lookback` would include the row.
    """
    # This unpartitioned window holds only one row per batch.
    prior_batches_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        rows.groupBy("batch_id")
        .agg(F.max(column).alias("newest"))
        .select("batch_id", F.max("newest").over(prior_batches_window).alias("mark"))
    )
    timestamp = F.col(column)
    lag_micros = F.unix_micros("mark") - F.unix_micros(timestamp)
    is_within_lookback = lag_micros < lookback // timedelta(microseconds=1)
    return (
        join_summary(rows, watermarks, ["batch_id"])
        .filter(timestamp.isNull() | (timestamp <= F.col("mark")))
        .withColumn("caught_by_lookback", is_within_lookback.eqNullSafe(True))
    )


def _micros_to_datetime(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)
