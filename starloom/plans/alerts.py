"""Alert logging. Sending notifications is left to consumers of the alert log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.analytics import alerts as detect
from starloom.functions.hashing import business_key, digest
from starloom.operators.merge import anti_join
from starloom.plans.warehouse import Warehouse
from starloom.session import checkpointed
from starloom.specs import Deadline

# Late or missing refresh alerts are keyed by catalog and day; all others are keyed by run.
RUN_IDENTITY = ("run_id",)
SLA_IDENTITY = ("catalog_name", "local_day")


def raise_alerts(
    warehouse: Warehouse, alerts: DataFrame, key_cols: Sequence[str] = RUN_IDENTITY
) -> DataFrame:
    """Append any new `alerts` to the alert log and return all of the input alerts.

    The alert id is derived from the alert type and `key_cols`, so repeat detections are skipped.
    """
    log = warehouse.audit.alerts
    now = warehouse.clock()
    alerts = checkpointed(alerts)
    metadata_cols = {
        "alert_id": digest(business_key(["alert_type", *key_cols], strict=True)),
        "created_at": F.lit(now),
        "notify_email": F.lit(warehouse.model.monitoring.notify_email).cast("string"),
        "notification_status": F.lit("PENDING"),
    }
    if "finished_at" in alerts.columns:
        metadata_cols["actual_time"] = F.date_format(
            "finished_at", "yyyy-MM-dd'T'HH:mm:ssXXX"
        )
    entries = alerts.withColumns(metadata_cols).to(StructType.fromDDL(log.schema))
    log.append(anti_join(entries, log.read(), "alert_id"), now.date())
    return alerts


def monitor(warehouse: Warehouse) -> None:
    """Run all alert checks against the warehouse's audit logs and record the resulting alerts."""
    runs = warehouse.audit.runs.read()
    checks = warehouse.audit.checks.read()
    settings = warehouse.model.monitoring
    raise_alerts(warehouse, detect.run_failures(runs))
    raise_alerts(warehouse, detect.quality_failures(checks, runs))
    raise_alerts(
        warehouse,
        detect.row_count_anomalies(runs, settings.history, settings.tolerance),
    )
    if deadline := settings.deadline:
        end_date = last_due_day(deadline, warehouse.clock())
        raise_alerts(warehouse, detect.sla_breaches(runs, deadline), SLA_IDENTITY)
        raise_alerts(
            warehouse, detect.missing_refreshes(runs, deadline, end_date), SLA_IDENTITY
        )


def last_due_day(deadline: Deadline, now: datetime) -> date:
    """Return the latest local date whose deadline has passed."""
    local_now = now.astimezone(ZoneInfo(deadline.zone))
    return local_now.date() - timedelta(
        days=0 if local_now.time() > deadline.local_time else 1
    )
