"""Load fact tables.

The fact table is committed before the bridge. If a load stops between the two, the bridge is
left unchanged, and rerunning the load brings it up to date.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.batches import ALL_BATCHES, Batches
from starloom.functions.dates import date_key, column_as_date, month_key
from starloom.operators.entries import SIGN
from starloom.operators.facts import build_facts, project_fact
from starloom.operators.quality import TABLE_WIDE_CHECKS, RuleEvaluator
from starloom.operators.skew import fits_broadcast
from starloom.operators.star import Sources
from starloom.plans.audit import Run
from starloom.plans.bridge import Bridge, create_bridge
from starloom.plans.dimensions import get_max_surrogate_keys
from starloom.plans.gold import check_rows, track_gold_run, source_extent
from starloom.plans.warehouse import Warehouse
from starloom.session import run_concurrently
from starloom.specs import Fact
from starloom.storage.ledger import POSTING, Ledger, UpsertResult, partition_isin

# Without a rebalance, a load spanning more months than this writes many small files per task.
_REBALANCE_MONTH_THRESHOLD = 24


def load_fact(
    warehouse: Warehouse,
    spec: Fact,
    load_id: str,
    batches: Batches = ALL_BATCHES,
    sources: Sources | None = None,
    keep_newer: bool = False,
) -> Run:
    """Upsert `batches` of the fact's Silver source and record unresolved keys in the bridge.

    An incoming transaction replaces its entire stored row. Use `keep_newer` for out-of-order
    input: a row is then replaced only if the incoming one is not older by the fact's arrival
    order. The status is OK, or SKIPPED if there are no rows. The run details include
    ``rows_total`` and ``rows_unresolved``.
    """
    spark = warehouse.spark
    table = warehouse.gold(spec.name)
    with track_gold_run(warehouse, spec, load_id) as run:
        rows = warehouse.silver_rows(spec.source, batches, sources)
        now = run.started_at
        # Capture these before reading the dimensions so the lookups see at least these versions.
        max_keys = get_max_surrogate_keys(warehouse, spec)
        facts = build_facts(rows, warehouse.dimensions_of(spec), spec)
        rebalance = needs_rebalance(rows, spec)
        write_facts = partial(
            store_facts, table, spec, facts, load_id, now, keep_newer, rebalance
        )
        upserted, (run.rows_read, last_batch) = run_concurrently(
            spark, [write_facts, partial(source_extent, rows)]
        )
        post_load_tasks = [
            partial(
                Bridge(warehouse, spec).record_misses,
                upserted,
                now,
                max_keys,
                last_batch,
            ),
            partial(check_fact, warehouse, spec, upserted, run),
        ]
        run_concurrently(spark, post_load_tasks)
        run.status = "OK" if run.rows_read else "SKIPPED"
    return run


def check_fact(
    warehouse: Warehouse, spec: Fact, upserted: UpsertResult, run: Run
) -> None:
    """Record row counts and data quality results on a run that modified the fact table.

    Both come from a single scan of the ledger entries, in which reversals count negatively. If
    `rule_scope` is the load, that scan evaluates only the table-wide rules, and the remaining
    rules are evaluated on the written rows.
    """
    entries = warehouse.gold(spec.name).entries.read()
    is_written = partition_isin(POSTING, upserted.written.values(POSTING)) & (
        F.col(SIGN) > 0
    )
    table_rules = [
        r
        for r in spec.rules
        if spec.rule_scope == "table" or r.check in TABLE_WIDE_CHECKS
    ]
    evaluator = RuleEvaluator(
        entries, table_rules, warehouse.parents_of(table_rules), SIGN
    )
    counts_df = evaluator.counts(written=is_written, flagged=F.col("needs_resolution"))
    counts = counts_df.select("*", evaluator.verdicts(broken_warning="FAILED")).first()
    run.rows_written = counts.written or 0
    run.details |= {
        "rows_total": counts.rows_checked or 0,
        "rows_unresolved": counts.flagged or 0,
    }
    run.checks = counts.checks
    if load_rules := [rule for rule in spec.rules if rule not in table_rules]:
        run.checks += check_rows(warehouse, upserted.written.read(), load_rules)


def create_fact(warehouse: Warehouse, spec: Fact, source_df: DataFrame) -> None:
    """Create the fact and bridge tables if missing, based on the Silver schema of `source_df`."""
    facts = build_facts(source_df, warehouse.dimensions_of(spec), spec)
    template_df = add_load_metadata(facts, spec, "", warehouse.clock()).drop("missed")
    warehouse.gold(spec.name).create(template_df.schema)
    create_bridge(warehouse, spec)


def add_load_metadata(
    facts: DataFrame, spec: Fact, load_id: str | Column, loaded_at: datetime
) -> DataFrame:
    """Project `facts` to the output columns, adding load metadata and the month partition."""
    metadata = {
        "fact_loaded_at": F.lit(loaded_at),
        "date_month": month_key(F.col("date_key")),
    }
    return project_fact(facts, spec, load_id).withColumns(metadata)


def needs_rebalance(rows: DataFrame, spec: Fact) -> bool:
    """Return whether facts built from Silver `rows` need an extra shuffle to avoid small files.

    Without it, each task writes one file per month and flag, which works well for a large load
    spanning few months.
    """
    if fits_broadcast(rows):
        return True
    months = rows.select(month_key(date_key(column_as_date(rows, spec.date_column))))
    return months.distinct().count() > _REBALANCE_MONTH_THRESHOLD


def store_facts(
    table: Ledger,
    spec: Fact,
    facts: DataFrame,
    load_id: str | Column,
    loaded_at: datetime,
    keep_newer: bool = False,
    rebalance: bool = True,
) -> UpsertResult:
    """Upsert `facts`. The written rows also include their unresolved keys in `missed`."""
    return table.upsert(
        add_load_metadata(facts, spec, load_id, loaded_at),
        within="date_month" if spec.date_is_fixed else None,
        newer_by=spec.arrival_order if keep_newer else (),
        private=["missed"],
        rebalance=rebalance,
    )
