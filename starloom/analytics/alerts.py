"""Alert detection on the run and data quality logs.

Every function returns one row per alert, with its `alert_type`, `severity` and `message`.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.dates import SECONDS_PER_DAY, date_literal, utc_date
from starloom.operators.skew import with_lookback_window
from starloom.specs import Deadline


def run_failures(runs: DataFrame) -> DataFrame:
    """Return an alert for each FAILED run, even if a retry later succeeded."""
    message = F.format_string("Run %s of %s failed", "run_id", "pipeline_name")
    return _as_alerts(
        runs.filter("status = 'FAILED'"), "PIPELINE_FAILURE", "CRITICAL", message
    )


def quality_failures(checks: DataFrame, runs: DataFrame) -> DataFrame:
    """Return an alert per run that failed an error-severity check, even if absent from `runs`."""
    failures = (
        checks.filter("check_status = 'FAILED' AND severity = 'error'")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("failed_checks"),
            F.min("checked_at").alias("first_failed_at"),
        )
        .join(
            runs.select("run_id", "pipeline_name", "batch_id", "environment"),
            "run_id",
            "left",
        )
    )
    message = F.format_string(
        "%d error checks failed in run %s", "failed_checks", "run_id"
    )
    return _as_alerts(failures, "DQ_FAILURE", "HIGH", message)


def sla_breaches(runs: DataFrame, deadline: Deadline) -> DataFrame:
    """Return an alert for each catalog and `local_day` whose last run ended after the deadline.

    Runs are grouped by their local start date.
    """
    local_time = deadline.local_time
    local_deadline_seconds = F.unix_date("local_day").cast("long") * SECONDS_PER_DAY + (
        local_time.hour * 3600 + local_time.minute * 60
    )
    deadline_utc = F.to_utc_timestamp(
        F.timestamp_seconds(local_deadline_seconds), deadline.zone
    )
    sla_target = F.expr(f"""
        format_string('{local_time:%H:%M}%s%02d:%02d', IF(zone_offset < 0, '-', '+'),
                      abs(zone_offset) div 3600, abs(zone_offset) div 60 % 60)""")
    breaches = (
        _group_by_refresh_day(runs, deadline)
        .agg(F.max("completed_at").alias("finished_at"))
        .filter(F.col("finished_at") > deadline_utc)
        .withColumn(
            "seconds_late", F.unix_seconds("finished_at") - F.unix_seconds(deadline_utc)
        )
        .withColumn(
            "zone_offset", local_deadline_seconds - F.unix_seconds(deadline_utc)
        )
        .withColumn("sla_target", sla_target)
        .drop("zone_offset")
    )
    message = F.format_string(
        "The refresh of %s on %s ended %d seconds after %s",
        "catalog_name",
        F.col("local_day").cast("string"),
        "seconds_late",
        "sla_target",
    )
    return _as_alerts(breaches, "SLA_BREACH", "HIGH", message)


def missing_refreshes(runs: DataFrame, deadline: Deadline, end_date: date) -> DataFrame:
    """Return an alert per catalog and `local_day` up to `end_date` with no completed refresh.

    `sla_breaches` misses these days because they have no late run. A catalog is expected to
    refresh daily after its first refresh; `last_refresh_day` is the last day on which it did.
    """
    completed_runs = runs.filter("status NOT IN ('FAILED', 'STARTED')")
    # Window partitions stay small: one row per day.
    next_refresh_day = F.lead("day").over(
        Window.partitionBy("catalog_name").orderBy("day")
    )
    gap_end = F.least(next_refresh_day, date_literal(end_date + timedelta(days=1)))
    gaps = (
        _group_by_refresh_day(completed_runs, deadline)
        .count()
        .withColumnRenamed("local_day", "day")
        .withColumn("resumed", gap_end)
        .filter("resumed > day + 1")
        .selectExpr(
            "catalog_name",
            "explode(sequence(1, datediff(resumed, day) - 1)) AS days_behind",
            "day AS last_refresh_day",
        )
        .withColumn("local_day", F.date_add("last_refresh_day", "days_behind"))
    )
    message = F.format_string(
        "No refresh of %s finished on %s",
        "catalog_name",
        F.col("local_day").cast("string"),
    )
    return _as_alerts(gaps, "MISSING_REFRESH", "CRITICAL", message)


def _group_by_refresh_day(runs: DataFrame, deadline: Deadline) -> GroupedData:
    local_day = utc_date(F.from_utc_timestamp("started_at", deadline.zone)).alias(
        "local_day"
    )
    return runs.filter(F.col("layer").isin(*deadline.layers)).groupBy(
        "catalog_name", local_day
    )


def row_count_anomalies(
    runs: DataFrame, lookback: int = 7, tolerance: float = 0.5
) -> DataFrame:
    """Return an alert for each run whose `rows_written` deviates from its `rolling_average`.

    The average covers up to `lookback` previous runs of the same job and target. A run is
    anomalous if it deviates by more than `tolerance` times the average. The comparison is exact.
    """
    rows_written = F.col("rows_written").cast("decimal(19,0)")

    def aggregate_previous_runs(window: WindowSpec) -> Column:
        preceding = window.rowsBetween(-lookback, -1)
        total = F.sum(rows_written).over(preceding)
        count = F.count("*").over(preceding)
        return F.struct(total.alias("total"), count.cast("int").alias("runs"))

    runs_with_history = with_lookback_window(
        runs.filter("rows_written IS NOT NULL"),
        "earlier",
        aggregate_previous_runs,
        group=["pipeline_name", "target_object"],
        order=["started_at", "run_id"],
        stretch=F.floor(F.unix_seconds("started_at") / 3600),
        reach=lookback,
    )
    total = F.col("earlier.total")
    count = F.col("earlier.runs")
    anomalies = (
        runs_with_history.filter(
            F.abs(rows_written * count - total) > F.abs(total) * Decimal(str(tolerance))
        )
        .withColumn("rolling_average", total.cast("double") / count)
        .drop("earlier")
    )
    message = F.format_string(
        "Run %s wrote an unusual number of rows: %d", "run_id", "rows_written"
    )
    return _as_alerts(anomalies, "ROW_COUNT_ANOMALY", "MEDIUM", message)


def _as_alerts(
    rows: DataFrame, alert_type: str, severity: str, message: Column
) -> DataFrame:
    return rows.withColumns(
        {
            "alert_type": F.lit(alert_type),
            "severity": F.lit(severity),
            "message": message,
        }
    )
