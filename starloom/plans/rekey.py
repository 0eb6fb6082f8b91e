"""Correct surrogate keys in stored facts after backdated dimension changes."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.rekey import apply_new_keys, earliest_cut, find_outdated_keys
from starloom.plans.audit import Run
from starloom.plans.bridge import month_filter
from starloom.plans.dimensions import get_max_surrogate_keys
from starloom.plans.warehouse import Warehouse
from starloom.session import checkpointed, run_concurrently
from starloom.specs import Fact, require


def rekey_fact(warehouse: Warehouse, spec: Fact) -> tuple[Run, DataFrame]:
    """Rekey facts whose dimension version no longer covers them after a backdated change.

    The fact table's metadata stores the highest key already checked for each dimension. Only
    months from the earliest one affected by newer versions are scanned, and only outdated facts
    are rewritten. Keys of external dimensions are unchanged. Returns the run and the changes
    reported by `find_outdated_keys`.
    """
    require(spec.own_links, f"{spec.name} links only to outside dimensions")
    table, spec = warehouse.gold(spec.name), replace(spec, links=spec.own_links)
    with warehouse.audit.track("rekey", "resolution", None, f"gold.{spec.name}") as run:
        max_keys = get_max_surrogate_keys(warehouse, spec)
        dimensions = warehouse.dimensions_of(spec)
        checked_keys = table.entries.note("checked_keys", {})
        dimension_specs = {link.dimension.name: link.dimension for link in spec.links}
        cutoff_tasks = [
            partial(
                earliest_cut, dimensions[name], dimension, checked_keys.get(name, 0)
            )
            for name, dimension in dimension_specs.items()
        ]
        cutoff = min(
            filter(None, run_concurrently(warehouse.spark, cutoff_tasks)), default=None
        )
        candidates_df = table.read(
            F.col("date_month") >= cutoff.year * 100 + cutoff.month
            if cutoff
            else "false"
        )
        outdated_df = checkpointed(find_outdated_keys(candidates_df, dimensions, spec))
        run.rows_written = outdated_df.count()
        if run.rows_written:
            reversal = table.stage_reversal(
                month_filter(outdated_df), outdated_df.select("transaction_hash")
            )
            table.post(
                table.stage(apply_new_keys(reversal.read(), outdated_df, spec)),
                reversal,
            )
        else:
            run.status = "NO_CHANGES"
        table.entries.annotate({"checked_keys": max_keys})
    return run, outdated_df
