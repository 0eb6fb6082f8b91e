"""Audit logs for runs, data quality checks, alerts and watermarks."""

from __future__ import annotations

import json
import logging
import traceback
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.quality import CHECK_RESULTS_TYPE, unevaluated_result
from starloom.session import checkpointed, run_concurrently
from starloom.specs import Rule
from starloom.storage.logs import LogTable

RUN_LOG_SCHEMA = (
    "run_id string, pipeline_name string, batch_id string, layer string, source_object string, "
    "target_object string, status string, rows_read bigint, rows_written bigint, "
    "rows_rejected bigint, started_at timestamp, completed_at timestamp, "
    "duration_seconds double, error_message string, error_stacktrace string, "
    "catalog_name string, environment string, run_metadata string"
)
QUALITY_LOG_SCHEMA = (
    "check_id string, run_id string, batch_id string, check_name string, target_table string, "
    "column_name string, check_status string, expected_value string, actual_value string, "
    "row_count bigint, checked_at timestamp, severity string, rows_checked bigint, "
    "pipeline_name string, message string"
)
ALERT_LOG_SCHEMA = (
    "alert_id string, run_id string, alert_type string, severity string, pipeline_name string, "
    "batch_id string, message string, notify_email string, notification_status string, "
    "sla_target string, actual_time string, created_at timestamp, environment string"
)
WATERMARK_LOG_SCHEMA = "source_table string, watermark_value timestamp"
LOGS = {
    "run_log": RUN_LOG_SCHEMA,
    "dq_check_log": QUALITY_LOG_SCHEMA,
    "alert_log": ALERT_LOG_SCHEMA,
    "watermark_log": WATERMARK_LOG_SCHEMA,
}

_ROW_COUNTS = ("rows_read", "rows_written", "rows_rejected")

_logger = logging.getLogger(__name__)


def _new_id() -> str:
    return str(uuid.uuid4())


@dataclass
class Run:
    """The result of one job on one table, returned by the job and written to the run log.

    `details` holds additional job metrics and `checks` holds the data quality results.

    A job that processes multiple batches is logged as one run per row of `batches`, whose
    columns override the fields of the same name. The fields then hold the totals.
    """

    pipeline_name: str
    layer: str
    source_object: str | None
    target_object: str
    batch_id: str | None
    started_at: datetime
    run_id: str = field(default_factory=_new_id)
    status: str = "OK"
    rows_read: int | None = None
    rows_written: int | None = None
    rows_rejected: int | None = None
    completed_at: datetime | None = None
    error_message: str | None = None
    error_stacktrace: str | None = None
    details: dict[str, object] = field(default_factory=dict)
    checks: list[Row] = field(default_factory=list)
    batches: DataFrame | None = None

    def split(self, batches: DataFrame) -> None:
        """Set each batch's status from its check results and aggregate the run totals.

        `batches` has ``batch_id`` and ``checks`` columns, plus optional row counts and an
        optional ``details`` struct. If it is empty, the run is marked SKIPPED.
        """
        status = F.when(
            F.array_contains("checks.fails_run", True), "DQ_FAILED"
        ).otherwise("OK")
        self.batches = checkpointed(batches.withColumn("status", status))
        count_cols = [name for name in _ROW_COUNTS if name in batches.columns]
        batch_count, failed_count, max_batch_id, *totals = self.batches.agg(
            F.count("*"),
            F.count_if(F.col("status") == "DQ_FAILED"),
            F.max("batch_id"),
            *map(F.sum, count_cols),
        ).first()
        if not batch_count:
            self.status, self.batches = "SKIPPED", None
            return
        self.status = "DQ_FAILED" if failed_count else "OK"
        self.batch_id = max_batch_id if batch_count == 1 else None
        self.details |= {"batches": batch_count, "failed_batches": failed_count}
        for name, total in zip(count_cols, totals, strict=True):
            setattr(self, name, total)


class Audit:
    """The audit log tables of a warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        schema_name: str,
        path: str,
        clock: Callable[[], datetime],
        catalog: str | None = None,
        environment: str | None = None,
    ):
        self._spark = spark
        self._clock = clock
        self._origin = {"catalog_name": catalog, "environment": environment}
        self.logs = {
            name: LogTable(spark, f"{schema_name}.{name}", f"{path}/{name}", schema_ddl)
            for name, schema_ddl in LOGS.items()
        }
        self.runs = self.logs["run_log"]
        self.checks = self.logs["dq_check_log"]
        self.alerts = self.logs["alert_log"]
        self.watermarks = self.logs["watermark_log"]

    def create(self) -> None:
        """Create any log tables that do not exist yet."""
        for log in self.logs.values():
            log.create()

    @contextmanager
    def track(
        self,
        pipeline_name: str,
        layer: str,
        source: str | None,
        target: str,
        batch_id: str | None = None,
        rules: Sequence[Rule] = (),
    ) -> Iterator[Run]:
        """Yield a `Run` for the job to populate, and log it whether the job succeeds or fails.

        A failed error-severity rule sets the status to DQ_FAILED. An exception sets it to FAILED,
        logs the unevaluated `rules` as SKIPPED, and is re-raised.
        """
        run = Run(pipeline_name, layer, source, target, batch_id, self._clock())
        try:
            yield run
        except BaseException as error:
            _mark_failed(run, error, rules)
            raise
        else:
            if any(check.fails_run for check in run.checks):
                run.details["load_status"] = run.status
                run.status = "DQ_FAILED"
        finally:
            self._record(run)

    def _record(self, run: Run) -> None:
        """Write the run and quality logs. Errors are only logged, as the data is already loaded."""
        run.completed_at, run_date = self._clock(), run.started_at.date()
        try:
            rows = self._run_rows(run)
            writes = [partial(self.runs.append, rows, run_date)]
            if run.checks or run.batches is not None:
                writes.append(
                    partial(self.checks.append, _build_check_log_rows(rows), run_date)
                )
            run_concurrently(self._spark, writes)
        except Exception:
            _logger.exception("could not log the run on %s", run.target_object)

    def _run_rows(self, run: Run) -> DataFrame:
        """Build a run log row, including ``checks``, for the run or for each of its batches."""
        values = {
            **vars(run),
            **self._origin,
            "duration_seconds": (run.completed_at - run.started_at).total_seconds(),
            "run_metadata": (
                json.dumps(run.details, default=str) if run.details else None
            ),
        }
        columns = {
            name: F.lit(values[name])
            for name in StructType.fromDDL(RUN_LOG_SCHEMA).names
        }
        checks_json = json.dumps([check.asDict() for check in run.checks])
        columns["checks"] = F.from_json(F.lit(checks_json), CHECK_RESULTS_TYPE)
        if run.batches is None or (run.status == "FAILED" and run.batches.isEmpty()):
            return self._spark.sql("VALUES 1").withColumns(columns)
        batch_cols = run.batches.columns
        columns["run_id"] = _batch_run_id(run)
        columns["run_metadata"] = (
            F.to_json("details") if "details" in batch_cols else F.lit(None)
        )
        return run.batches.withColumns(
            {name: columns[name] for name in columns if name not in batch_cols}
        )


def _mark_failed(run: Run, error: BaseException, rules: Sequence[Rule]) -> None:
    run.status = "FAILED"
    run.error_message = f"{type(error).__name__}: {error}"
    run.error_stacktrace = "".join(traceback.format_exception(error))
    reason = "the run failed before this check"
    run.checks = run.checks or [unevaluated_result(rule, reason) for rule in rules]


def _batch_run_id(run: Run) -> Column:
    """Derive a deterministic UUID per batch, consistent across both logs and task retries."""
    hex_digest = F.md5(F.concat(F.lit(run.run_id), "batch_id"))
    return F.regexp_replace(hex_digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def _build_check_log_rows(runs: DataFrame) -> DataFrame:
    return runs.withColumn("verdict", F.explode("checks")).selectExpr(
        "uuid() AS check_id",
        "run_id",
        "batch_id",
        "verdict.name AS check_name",
        "target_object AS target_table",
        "verdict.columns AS column_name",
        "verdict.status AS check_status",
        "verdict.expected AS expected_value",
        "verdict.actual AS actual_value",
        "verdict.rows_failed AS row_count",
        "completed_at AS checked_at",
        "verdict.severity",
        "verdict.rows_checked",
        "pipeline_name",
        "verdict.message",
    )
