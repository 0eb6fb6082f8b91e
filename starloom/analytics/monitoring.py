"""Operational monitoring queries on the run and data quality logs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import utc_date, utc_midnight


def runs_started_on(runs: DataFrame, day: date) -> DataFrame:
    """Return the runs that started on the given UTC date, ordered by start time."""
    start = F.col("started_at")
    on_day = (start >= utc_midnight(day)) & (
        start < utc_midnight(day + timedelta(days=1))
    )
    return _prune_log_partitions(runs, day).filter(on_day).orderBy(start)


def failed_checks(checks: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return the checks that FAILED since UTC midnight `days` before `as_of`, newest first."""
    cutoff = utc_midnight(as_of - timedelta(days=days))
    is_recent_failure = (F.col("check_status") == "FAILED") & (
        F.col("checked_at") >= cutoff
    )
    return checks.filter(is_recent_failure).orderBy(F.desc("checked_at"))


def _prune_log_partitions(log: DataFrame, day: date) -> DataFrame:
    """Prune any `log_date` partitions before `day`, with a one-day margin for time zones."""
    is_partitioned = "log_date" in log.columns
    return (
        log.filter(F.col("log_date") >= day - timedelta(days=1))
        if is_partitioned
        else log
    )


def weekly_scorecard(checks: DataFrame) -> DataFrame:
    """Summarize check results by table, rule and week. Weeks start on Monday, in UTC."""
    week_start = F.trunc(utc_date("checked_at"), "week").alias("week_start")
    return (
        checks.groupBy("target_table", "check_name", week_start)
        .agg(
            F.expr("count(*) AS checks"),
            F.expr("count_if(check_status = 'PASSED') AS passed"),
            F.expr("count_if(check_status IN ('FAILED', 'WARNING')) AS violated"),
            F.expr(
                "count_if(check_status NOT IN ('PASSED', 'FAILED', 'WARNING')) AS not_run"
            ),
            F.expr("coalesce(sum(row_count), 0) AS rows_failed"),
        )
        .withColumn("pass_rate", F.expr("try_divide(passed, passed + violated)"))
    )


def retried_loads(runs: DataFrame) -> DataFrame:
    """Return the loads with a failed or incomplete attempt, and whether they need a restart.

    A load is keyed by job, target and batch. It needs a restart if its last attempt did not finish.
    """
    is_unfinished = F.col("status").isin("FAILED", "STARTED")
    last_run = F.max(
        F.struct("started_at", "run_id", "status", is_unfinished.alias("unfinished"))
    )
    return (
        runs.filter("target_object IS NOT NULL AND batch_id IS NOT NULL")
        .groupBy("pipeline_name", "target_object", "batch_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_unfinished).alias("unfinished_attempts"),
            last_run.run_id.alias("last_run_id"),
            last_run.status.alias("last_status"),
            last_run.unfinished.alias("needs_restart"),
        )
        .filter("unfinished_attempts > 0")
    )
