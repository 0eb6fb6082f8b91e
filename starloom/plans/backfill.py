"""Backfill missed batches, with the same result as running one refresh per batch.

Batches are applied in chunks, one chunk per step. Each table records its last batch after
writing its rows, so an interrupted backfill resumes after the last completed step.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.batches import Batches, batch_sizes
from starloom.functions.dates import column_as_date
from starloom.operators.bridge import IS_RESOLVED
from starloom.operators.facts import with_transaction_hash
from starloom.operators.replay import (
    replay_bridge,
    replay_changes,
    replay_deliveries,
    get_final_facts,
)
from starloom.operators.star import Sources
from starloom.plans import dimensions, facts
from starloom.plans.audit import Run
from starloom.plans.bridge import Bridge, month_filter
from starloom.plans.gold import track_gold_run, load_calendar
from starloom.plans.repair import patch_facts
from starloom.plans.warehouse import Warehouse
from starloom.session import checkpointed, run_concurrently, union_all
from starloom.specs import Dimension, Fact, require
from starloom.storage.layout import rebalance_for_write

# About two months of daily batches. This bounds the rows per dimension member or transaction
# in a step, and the work lost to an interruption.
BATCHES_PER_STEP = 64


def backfill_gold(
    warehouse: Warehouse,
    through: str | None = None,
    sources: Sources | None = None,
    batches_per_step: int = BATCHES_PER_STEP,
) -> list[Run]:
    """Apply unprocessed Silver batches, up to `through`, to all Gold tables."""
    model = warehouse.model
    args = (through, sources, batches_per_step)
    tasks = [
        lambda: [load_calendar(warehouse, spec) for spec in model.calendars.values()]
    ]
    tasks += [
        partial(backfill_dimension, warehouse, spec, *args)
        for spec in model.dimensions.values()
    ]
    runs = [
        run
        for task_runs in run_concurrently(warehouse.spark, tasks)
        for run in task_runs
    ]
    for spec in model.facts.values():
        runs += backfill_fact(warehouse, spec, *args)
    return runs


def backfill_dimension(
    warehouse: Warehouse,
    spec: Dimension,
    through: str | None = None,
    sources: Sources | None = None,
    batches_per_step: int = BATCHES_PER_STEP,
) -> list[Run]:
    """Replay each batch after the dimension's last applied batch as a separate load."""
    unprocessed = Batches(
        after=dimensions.last_batch_applied(warehouse, spec), through=through
    )
    backlog = warehouse.silver_rows(spec.source, unprocessed, sources)
    runs = []
    for chunk in _chunk_backlog([backlog], batches_per_step):
        with track_gold_run(warehouse, spec, max(chunk.ids, default=None)) as run:
            rows = chunk.select(backlog)
            get_changes = partial(
                replay_changes, rows=rows, spec=spec, as_of=run.started_at.date()
            )
            dimensions.store_changes(
                warehouse, spec, run, rows, get_changes, first_by=["batch_id"]
            )
        runs.append(run)
    return runs


def backfill_fact(
    warehouse: Warehouse,
    spec: Fact,
    through: str | None = None,
    sources: Sources | None = None,
    batches_per_step: int = BATCHES_PER_STEP,
) -> list[Run]:
    """Replay each batch after the fact table's last applied batch as a load followed by a repair.

    Its dimensions must be backfilled at least as far. Dimension-only batches are included, as
    they may repair facts. Each fact's source batch id becomes its `fact_batch_id`.
    """
    require(
        spec.own_links == spec.links,
        f"{spec.name}: outside dimensions cannot be replayed",
    )
    unprocessed = Batches(after=Bridge(warehouse, spec).last_batch, through=through)
    source_names = {spec.source, *(link.dimension.source for link in spec.links)}
    backlog = {
        name: warehouse.silver_rows(name, unprocessed, sources) for name in source_names
    }
    runs = []
    for chunk in _chunk_backlog(backlog.values(), batches_per_step):
        with track_gold_run(warehouse, spec, max(chunk.ids, default=None)) as run:
            if chunk.ids:
                _replay_step(
                    warehouse, spec, run, chunk.select(backlog[spec.source]), chunk.ids
                )
            else:
                facts.create_fact(warehouse, spec, backlog[spec.source])
                run.status = "SKIPPED"
        runs.append(run)
    return runs


def _replay_step(
    warehouse: Warehouse,
    spec: Fact,
    run: Run,
    rows: DataFrame,
    batch_ids: Sequence[str],
) -> None:
    first_batch = batch_ids[0]
    last_batch = batch_ids[-1]
    now = run.started_at
    table = warehouse.gold(spec.name)
    bridge = Bridge(warehouse, spec)
    dims = {
        name: Batches(through=last_batch).select(dimension)
        for name, dimension in warehouse.dimensions_of(spec).items()
    }
    fact_versions = _checkpoint_deliveries(replay_deliveries(rows, dims, spec), spec)
    replayed = replay_bridge(
        bridge.pending(), fact_versions, dims, spec, first_batch, now
    )
    staged_entries = bridge.stage(replayed, facts.needs_rebalance(rows, spec))
    if table.exists():
        resolved = staged_entries.read().filter(IS_RESOLVED)
        patch_facts(table, spec, resolved, month_filter(resolved))
    final_facts = get_final_facts(fact_versions, spec)
    upserted = facts.store_facts(
        table, spec, final_facts, F.col("batch_id"), now, rebalance=False
    )
    # These entries have not been checked against dimension versions from later batches, so
    # reset the key watermarks to make the next repair try all versions.
    bridge.mark(checked_keys={})
    bridge.post(staged_entries, bridge.stage_withdrawal(F.lit(True)), reopening=True)
    bridge.mark(checked_keys={}, last_batch=last_batch)
    run_checks = partial(facts.check_fact, warehouse, spec, upserted, run)
    run.rows_read, _ = run_concurrently(warehouse.spark, [rows.count, run_checks])


def _checkpoint_deliveries(fact_versions: DataFrame, spec: Fact) -> DataFrame:
    """Checkpoint `fact_versions`, clustered by batch and month like the fact table.

    The transaction hash is recomputed afterwards instead of being stored.
    """
    month = F.trunc(column_as_date(fact_versions, spec.date_column), "month")
    without_hash = fact_versions.drop("transaction_hash").withColumn("_month", month)
    clustered = rebalance_for_write(without_hash, ["batch_id", "_month"]).drop("_month")
    return with_transaction_hash(checkpointed(clustered), spec)


def _chunk_backlog(backlog: Iterable[DataFrame], chunk_size: int) -> list[Batches]:
    """Split the backlog's sorted batch ids into chunks. An empty backlog gives one empty chunk."""
    batch_ids = sorted(
        batch_sizes(union_all(rows.select("batch_id") for rows in backlog))
    )
    starts = range(0, max(len(batch_ids), 1), chunk_size)
    return [Batches.named(*batch_ids[start : start + chunk_size]) for start in starts]
