"""Streaming monitors for data feeds and audit logs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.skew import join_summary
from starloom.plans.warehouse import Warehouse
from starloom.session import checkpointed
from starloom.storage.ledger import Ledger
from starloom.storage.tables import Table, make_partition_filter
from starloom.streaming.runner import for_each_multi_stream_batch, start

_CHECK_COLUMNS = ("check_id", "run_id", "check_name", "row_count", "checked_at")
_RUN_COLUMNS = ("pipeline_name", "target_object", "run_status")


def get_hourly_counts_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table maintained by `stream_hourly_counts` for the feed `name`."""
    return warehouse.live_table(f"{name}_by_hour")


def stream_hourly_counts(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    conditions: Mapping[str, Column],
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `rows_landed` and a count per condition for each UTC `hour_start` of `landed_at`.

    The state is only one row per hour, so it is never evicted and late rows are never dropped.
    """
    count_exprs = [
        F.count_if(condition).alias(label) for label, condition in conditions.items()
    ]
    hourly_df = (
        rows.groupBy(F.window("landed_at", "1 hour"))
        .agg(F.count("*").alias("rows_landed"), *count_exprs)
        .select(F.col("window.start").alias("hour_start"), "rows_landed", *conditions)
    )
    table = get_hourly_counts_table(warehouse, name)
    writer = hourly_df.writeStream.outputMode("complete").foreachBatch(
        lambda counts_df, _epoch_id: table.overwrite(counts_df)
    )
    return start(warehouse, f"hourly_{name}", writer, interval)


def stream_failed_checks(
    warehouse: Warehouse,
    checks_df: DataFrame,
    runs_df: DataFrame,
    *,
    within: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamingQuery:
    """Join each failed error-severity check to its run, regardless of which is logged first.

    A check matches if it ran no more than `within` after the run started. Unmatched checks stay
    in `waiting_checks` indefinitely and are removed as soon as their run arrives. Each run is
    stored once in a table; the streaming query itself is stateless.
    """
    failures_df = checks_df.filter("check_status = 'FAILED' AND severity = 'error'")
    streams = {
        "failures": failures_df.select(*_CHECK_COLUMNS),
        "runs": runs_df.withColumnRenamed("status", "run_status").select(
            "run_id", F.struct("started_at", *_RUN_COLUMNS).alias("run")
        ),
    }
    runs_table = warehouse.live_table("seen_runs", ["load_id"])
    pending_ledger = waiting_checks(warehouse)
    output_table = _get_failed_checks_table(warehouse)
    pending_ledger.create(streams["failures"].schema)
    deadline = F.col("run.started_at") + F.expr(
        f"INTERVAL {within.total_seconds()} SECONDS"
    )

    def process_batch(batch_dfs: Mapping[str, DataFrame], load_id: str) -> None:
        load_filter = make_partition_filter(load_id={load_id})
        load_id_col = F.lit(load_id).alias("load_id")
        runs_table.overwrite(
            batch_dfs["runs"].select("*", load_id_col), load_filter, rebalance=False
        )
        pending_df = checkpointed(
            pending_ledger.read().unionByName(batch_dfs["failures"]).distinct()
        )
        pending_run_ids_df = pending_df.select("run_id").distinct()
        all_runs_df = runs_table.read().drop("load_id")
        matching_runs_df = join_summary(
            all_runs_df, pending_run_ids_df, ["run_id"], "left_semi"
        )
        joined_df = checkpointed(
            join_summary(pending_df, matching_runs_df, ["run_id"], "left")
        )

        matched_df = joined_df.filter(
            F.col("checked_at").between(F.col("run.started_at"), deadline)
        )
        matched_df = matched_df.select(
            *_CHECK_COLUMNS, *[f"run.{name}" for name in _RUN_COLUMNS], load_id_col
        )
        if any(map(load_filter, output_table.partitions())):
            # On a retry, previously matched checks are no longer pending, so keep the earlier output.
            matched_df = matched_df.unionByName(
                output_table.read().filter(F.col("load_id") == load_id)
            ).distinct()
        output_table.overwrite(matched_df, load_filter, rebalance=False)

        resolved_ids_df = joined_df.filter("run IS NOT NULL").select("check_id")
        unresolved_df = batch_dfs["failures"].join(
            resolved_ids_df, "check_id", "left_anti"
        )
        reversal_keys_df = resolved_ids_df.union(
            batch_dfs["failures"].select("check_id")
        )
        pending_ledger.post(
            pending_ledger.stage(unresolved_df),
            pending_ledger.stage_reversal(keys=reversal_keys_df),
        )

    return for_each_multi_stream_batch(
        warehouse, "failed_checks", streams, process_batch, interval
    )


def waiting_checks(warehouse: Warehouse) -> Ledger:
    """Return the ledger of failed checks whose run `stream_failed_checks` has not seen yet."""
    return warehouse.live_ledger("waiting_checks", "check_id")


def read_failed_checks(warehouse: Warehouse) -> DataFrame:
    """Read the failed checks that `stream_failed_checks` has matched so far."""
    return _get_failed_checks_table(warehouse).read().drop("load_id")


def _get_failed_checks_table(warehouse: Warehouse) -> Table:
    return warehouse.live_table("failed_checks", ["load_id"])
