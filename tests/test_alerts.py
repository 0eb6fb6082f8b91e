from datetime import UTC, date, datetime, time, timedelta

from starloom import Warehouse
from starloom.analytics.alerts import (
    missing_refreshes,
    row_count_anomalies,
    sla_breaches,
)
from starloom.plans.alerts import last_due_day, monitor
from starloom.plans.audit import RUN_LOG_SCHEMA
from starloom.queries.inputs import read_table
from starloom.session import records_frame
from starloom.specs import Deadline, Model, Monitoring
from tests.support import NOW, collect_multiset, day, make_timestamp, listed


def make_runs_df(spark, *records):
    records_with_ids = [
        {"run_id": f"r{i}", **record} for i, record in enumerate(records)
    ]
    return records_frame(spark, records_with_ids, RUN_LOG_SCHEMA)


def test_monitor_rerun_does_not_duplicate_alerts(spark, warehouse, odd_dir):
    for name in ("run_log", "dq_check_log"):
        warehouse.audit.logs[name].append(read_table(spark, odd_dir, name), NOW.date())
    monitor(warehouse)
    alerts_df = warehouse.audit.alerts.read()
    initial_counts = collect_multiset(alerts_df, "alert_id")
    assert set(initial_counts.values()) == {1}
    assert len(collect_multiset(alerts_df, "alert_type")) == 5
    assert alerts_df.filter("message IS NULL OR created_at IS NULL").count() == 0
    monitor(warehouse)
    assert collect_multiset(warehouse.audit.alerts.read(), "alert_id") == initial_counts


def test_monitor_uses_tolerance_and_recipient_from_model(spark, tmp_path):
    # The email address is fictitious.
    model = Model(
        monitoring=Monitoring(history=1, tolerance=0.1, notify_email="ops@example.com")
    )
    warehouse = Warehouse(spark, str(tmp_path), model)
    records = [
        {"started_at": make_timestamp(i), "rows_written": count}
        for i, count in enumerate([10, 12, 13])
    ]
    warehouse.audit.runs.append(make_runs_df(spark, *records), NOW.date())
    monitor(warehouse)
    alerts_df = warehouse.audit.alerts.read()
    assert listed(alerts_df, "run_id", "notify_email") == [("r1", "ops@example.com")]


def test_refresh_is_missing_when_deadline_passes_without_completed_run(spark):
    deadline = Deadline(time(6), "UTC")
    statuses = {1: "OK", 2: "FAILED", 4: "DQ_FAILED", 9: "OK"}
    records = [
        {"layer": "gold", "started_at": make_timestamp(day_number), "status": status}
        for day_number, status in statuses.items()
    ]
    assert [last_due_day(deadline, make_timestamp(6, hour)) for hour in (6, 7)] == [
        day(5),
        day(6),
    ]
    missing_df = missing_refreshes(make_runs_df(spark, *records), deadline, day(5))
    days_behind = dict(listed(missing_df, "local_day", "days_behind"))
    assert days_behind == {day(2): 1, day(3): 2, day(5): 1}


def test_sla_deadline_respects_daylight_saving_time(spark):
    def make_completed_run(*datetime_parts):
        end = datetime(*datetime_parts, tzinfo=UTC)
        return {
            "layer": "gold",
            "started_at": end - timedelta(hours=1),
            "completed_at": end,
        }

    runs_df = make_runs_df(
        spark,
        make_completed_run(2026, 1, 5, 11),
        make_completed_run(2026, 1, 6, 11, 0, 1),
        make_completed_run(2026, 7, 6, 11),
    )
    breaches_df = sla_breaches(runs_df, Deadline(time(6), "America/New_York"))
    assert sorted(listed(breaches_df, "local_day", "sla_target", "seconds_late")) == [
        (date(2026, 1, 6), "06:00-05:00", 1),
        (date(2026, 7, 6), "06:00-04:00", 3600),
    ]


def test_deviation_equal_to_tolerance_is_not_an_anomaly(spark):
    series = {
        "edge": [100, 150],
        "over": [100, 151],
        "idle": [0, 0, 1],
        "huge": [2**62] * 9,
    }
    records = [
        {
            "target_object": name,
            "started_at": NOW + timedelta(days=i),
            "rows_written": row_count,
        }
        for name, row_counts in series.items()
        for i, row_count in enumerate(row_counts)
    ]
    anomalies_df = row_count_anomalies(make_runs_df(spark, *records))
    assert sorted(listed(anomalies_df, "target_object", "rolling_average")) == [
        ("idle", 0.0),
        ("over", 100.0),
    ]
