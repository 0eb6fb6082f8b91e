"""Monitoring reports and alerts built on the run and data quality logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import alerts, monitoring
from starloom.models import SALES_MODEL
from starloom.plans.alerts import SLA_IDENTITY, raise_alerts
from starloom.queries.inputs import new_warehouse, read_table

RUN_REPORT_DAY = date(2026, 1, 30)
QUALITY_REPORT_DAY = date(2026, 2, 1)
LAST_DUE_DAY = date(2026, 2, 1)
GOLD_DEADLINE = SALES_MODEL.monitoring.deadline


def runs_on_day(
    spark: SparkSession, data_dir: str, day: date = RUN_REPORT_DAY
) -> DataFrame:
    """Return the status, row counts and duration of runs started on `day`, by start time."""
    return monitoring.runs_started_on(
        read_table(spark, data_dir, "run_log"), day
    ).selectExpr(
        "run_id",
        "pipeline_name",
        "batch_id",
        "status",
        "rows_read",
        "rows_written",
        "rows_rejected",
        "duration_seconds",
        "started_at",
    )


RUNS_ON_DAY_SQL = f"""
SELECT run_id, pipeline_name, batch_id, status, rows_read, rows_written, rows_rejected,
    duration_seconds, started_at
FROM run_log WHERE make_timestamp(epoch_us(started_at))::DATE = DATE '{RUN_REPORT_DAY}'
"""


def recent_dq_failures(
    spark: SparkSession, data_dir: str, day: date = QUALITY_REPORT_DAY
) -> DataFrame:
    """Return the data quality checks that failed since seven days before `day`, newest first."""
    return monitoring.failed_checks(
        read_table(spark, data_dir, "dq_check_log"), day
    ).selectExpr(
        "check_id",
        "check_name",
        "target_table",
        "column_name",
        "severity",
        "expected_value",
        "actual_value",
        "row_count",
        "checked_at",
    )


RECENT_DQ_FAILURES_SQL = f"""
SELECT check_id, check_name, target_table, column_name, severity, expected_value, actual_value,
    row_count, checked_at
FROM dq_check_log
WHERE check_status = 'FAILED'
    AND make_timestamp(epoch_us(checked_at)) >= DATE '{QUALITY_REPORT_DAY}' - 7
"""


def dq_weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate data quality check results by table, rule and week."""
    return monitoring.weekly_scorecard(read_table(spark, data_dir, "dq_check_log"))


DQ_WEEKLY_SCORECARD_SQL = """
SELECT target_table, check_name,
    date_trunc('week', make_timestamp(epoch_us(checked_at)))::DATE AS week_start,
    count(*) AS checks, count(*) FILTER (check_status = 'PASSED') AS passed,
    count(*) FILTER (check_status IN ('FAILED', 'WARNING')) AS violated,
    checks - passed - violated AS not_run, sum(coalesce(row_count, 0))::BIGINT AS rows_failed,
    passed / nullif(passed + violated, 0) AS pass_rate
FROM dq_check_log GROUP BY 1, 2, 3
"""


def run_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads with failed or unfinished attempts, flagging those that still need a restart."""
    return monitoring.retried_loads(read_table(spark, data_dir, "run_log"))


RUN_RETRY_OUTCOMES_SQL = """
SELECT pipeline_name, target_object, batch_id, count(*) AS attempts,
    count(*) FILTER (status IN ('FAILED', 'STARTED')) AS unfinished_attempts,
    last(run_id ORDER BY started_at, run_id) AS last_run_id,
    last(status ORDER BY started_at, run_id) AS last_status,
    last_status IN ('FAILED', 'STARTED') AS needs_restart
FROM run_log WHERE target_object IS NOT NULL AND batch_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING unfinished_attempts > 0
"""


def alert_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log an alert for every failed run, and return the alerts."""
    alerts_df = alerts.run_failures(read_table(spark, data_dir, "run_log"))
    return _raise_run_alerts(alerts_df, "batch_id", "environment", "error_message")


ALERT_RUN_FAILURES_SQL = """
SELECT run_id, 'PIPELINE_FAILURE' AS alert_type, pipeline_name, batch_id, environment,
    error_message, 'CRITICAL' AS severity,
    printf('Run %s of %s failed', run_id, pipeline_name) AS message
FROM run_log WHERE status = 'FAILED'
"""


def alert_dq_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log an alert for every run with a failed error-severity check, and return the alerts."""
    checks, runs = (
        read_table(spark, data_dir, log) for log in ("dq_check_log", "run_log")
    )
    alerts_df = alerts.quality_failures(checks, runs)
    return _raise_run_alerts(alerts_df, "batch_id", "failed_checks", "first_failed_at")


ALERT_DQ_FAILURES_SQL = """
SELECT run_id, 'DQ_FAILURE' AS alert_type, pipeline_name, r.batch_id, count(*) AS failed_checks,
    min(checked_at) AS first_failed_at, 'HIGH' AS severity,
    printf('%d error checks failed in run %s', count(*), run_id) AS message
FROM dq_check_log c LEFT JOIN run_log r USING (run_id)
WHERE check_status = 'FAILED' AND c.severity = 'error' GROUP BY run_id, pipeline_name, r.batch_id
"""


def alert_row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log an alert for every run whose output row count is over 50% off the prior 7-run average."""
    alerts_df = alerts.row_count_anomalies(read_table(spark, data_dir, "run_log"))
    return _raise_run_alerts(
        alerts_df, "target_object", "rows_written", "rolling_average"
    )


ALERT_ROW_COUNT_ANOMALIES_SQL = """
SELECT run_id, 'ROW_COUNT_ANOMALY' AS alert_type, pipeline_name, target_object, rows_written,
    avg(rows_written) OVER earlier AS rolling_average, 'MEDIUM' AS severity,
    printf('Run %s wrote an unusual number of rows: %d', run_id, rows_written) AS message
FROM run_log WHERE rows_written IS NOT NULL
WINDOW earlier AS (PARTITION BY pipeline_name, target_object ORDER BY started_at, run_id
    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY 2 * abs(rows_written::HUGEINT * count(*) OVER earlier - sum(rows_written) OVER earlier)
    > abs(sum(rows_written) OVER earlier)
"""


def alert_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log an alert for each catalog and day whose Gold refresh ended after 06:00 Tokyo time."""
    alerts_df = alerts.sla_breaches(
        read_table(spark, data_dir, "run_log"), GOLD_DEADLINE
    ).select(
        *SLA_IDENTITY,
        "alert_type",
        "sla_target",
        "finished_at",
        "seconds_late",
        "severity",
        "message",
    )
    return raise_alerts(new_warehouse(spark), alerts_df, SLA_IDENTITY)


ALERT_SLA_BREACHES_SQL = """
WITH days AS (
    SELECT catalog_name, (make_timestamp(epoch_us(started_at)) + INTERVAL 9 HOURS)::DATE
            AS local_day,
        max(completed_at) AS finished_at
    FROM run_log WHERE layer IN ('gold', 'resolution') GROUP BY ALL),
delays AS (
    SELECT *, epoch_us(finished_at) - epoch_us(local_day - INTERVAL 3 HOURS) AS micros_late
    FROM days)
SELECT catalog_name, local_day, 'SLA_BREACH' AS alert_type, '06:00+09:00' AS sla_target,
    finished_at, micros_late // 1000000 AS seconds_late, 'HIGH' AS severity,
    printf('The refresh of %s on %s ended %d seconds after %s', coalesce(catalog_name, 'null'),
        local_day::VARCHAR, seconds_late, sla_target) AS message
FROM delays WHERE micros_late > 0
"""


def alert_missing_refreshes(
    spark: SparkSession, data_dir: str, end_date: date = LAST_DUE_DAY
) -> DataFrame:
    """Log an alert for each catalog and day with no completed Gold run, through `end_date`."""
    runs = read_table(spark, data_dir, "run_log")
    alerts_df = alerts.missing_refreshes(runs, GOLD_DEADLINE, end_date).select(
        *SLA_IDENTITY,
        "alert_type",
        "last_refresh_day",
        "days_behind",
        "severity",
        "message",
    )
    return raise_alerts(new_warehouse(spark), alerts_df, SLA_IDENTITY)


ALERT_MISSING_REFRESHES_SQL = f"""
WITH refreshes AS (
    SELECT DISTINCT catalog_name,
        (make_timestamp(epoch_us(started_at)) + INTERVAL 9 HOURS)::DATE AS day
    FROM run_log WHERE layer IN ('gold', 'resolution') AND status NOT IN ('FAILED', 'STARTED')),
due AS (
    SELECT catalog_name,
        unnest(generate_series(min(day), DATE '{LAST_DUE_DAY}', INTERVAL 1 DAY))::DATE AS local_day
    FROM refreshes GROUP BY catalog_name)
SELECT d.catalog_name, local_day, 'MISSING_REFRESH' AS alert_type, max(day) AS last_refresh_day,
    (local_day - max(day))::INTEGER AS days_behind, 'CRITICAL' AS severity,
    printf('No refresh of %s finished on %s', coalesce(d.catalog_name, 'null'), local_day::VARCHAR)
        AS message
FROM due d JOIN refreshes r
    ON r.catalog_name IS NOT DISTINCT FROM d.catalog_name AND day <= local_day
GROUP BY d.catalog_name, local_day HAVING max(day) < local_day
"""


def _raise_run_alerts(alerts_df: DataFrame, *detail_columns: str) -> DataFrame:
    """Log run-level alerts, and return the standard alert columns plus `detail_columns`."""
    columns = (
        "run_id",
        "alert_type",
        "pipeline_name",
        *detail_columns,
        "severity",
        "message",
    )
    log_df = alerts_df.selectExpr(*dict.fromkeys([*columns, "batch_id", "environment"]))
    return raise_alerts(new_warehouse(alerts_df.sparkSession), log_df).selectExpr(
        *columns
    )
