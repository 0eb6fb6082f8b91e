"""Shared helpers for Gold loads, and the date dimension load."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Row

from starloom.batches import batch_sizes
from starloom.operators.calendar import date_dimension
from starloom.operators.quality import RuleEvaluator
from starloom.plans.audit import Run
from starloom.plans.warehouse import Warehouse
from starloom.specs import Calendar, Dimension, Fact, Rule


def track_gold_run(
    warehouse: Warehouse, spec: Calendar | Dimension | Fact, load_id: str | None
) -> AbstractContextManager[Run]:
    """Track a Gold table load in the audit log."""
    source = None if isinstance(spec, Calendar) else f"silver.{spec.source}"
    target = f"gold.{spec.name}"
    return warehouse.audit.track(
        "gold_load", "gold", source, target, load_id, spec.rules
    )


def check_rows(
    warehouse: Warehouse, rows: DataFrame, rules: Sequence[Rule]
) -> list[Row]:
    """Validate stored Gold `rows` without removing any. Every violated rule is reported FAILED."""
    if not rules:
        return []
    return RuleEvaluator(rows, rules, warehouse.parents_of(rules)).judge(
        broken_warning="FAILED"
    )


def source_extent(rows: DataFrame) -> tuple[int, str | None]:
    """Return the row count and highest batch ID of a load's Silver input."""
    row_counts = batch_sizes(rows)
    return sum(row_counts.values()), max(row_counts, default=None)


def max_batch_id(*batch_ids: str | None) -> str | None:
    """Return the highest non-null batch ID, or None if there is none."""
    return max(
        (batch_id for batch_id in batch_ids if batch_id is not None), default=None
    )


def load_calendar(
    warehouse: Warehouse, spec: Calendar, load_id: str | None = None
) -> Run:
    """Rebuild the date dimension and run its data quality checks."""
    table = warehouse.gold(spec.name)
    with track_gold_run(warehouse, spec, load_id) as run:
        written = table.overwrite(date_dimension(warehouse.spark, spec))
        run.rows_read = run.rows_written = (spec.end - spec.start).days + 1
        run.checks = check_rows(warehouse, written.read(), spec.rules)
    return run
