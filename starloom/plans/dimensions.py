"""Load SCD Type 2 dimension tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.batches import ALL_BATCHES, Batches
from starloom.operators.dimensions import (
    append_versions,
    current_versions,
    detect_changes,
    dimension_schema,
    ensure_unknown_member,
    expire_versions,
    last_key,
    number_changes,
    real_versions,
    stage_versions,
)
from starloom.operators.star import Sources
from starloom.plans.audit import Run
from starloom.plans.gold import check_rows, track_gold_run, max_batch_id, source_extent
from starloom.plans.warehouse import Warehouse
from starloom.session import run_concurrently
from starloom.specs import Dimension, Fact
from starloom.storage.tables import make_partition_filter


def load_dimension(
    warehouse: Warehouse,
    spec: Dimension,
    load_id: str,
    batches: Batches = ALL_BATCHES,
    sources: Sources | None = None,
) -> Run:
    """Merge `batches` of the Silver source into the dimension in a single load.

    The status is INITIAL_LOAD, OK, NO_CHANGES, or SKIPPED if there are no rows. Backdated
    rows that conflict with the existing history are not applied. They are counted as rejected
    and written to the audit table ``<dimension>_stale``.
    """
    with track_gold_run(warehouse, spec, load_id) as run:
        rows = warehouse.silver_rows(spec.source, batches, sources)
        staged = stage_versions(rows, spec, as_of=run.started_at.date())
        store_changes(
            warehouse,
            spec,
            run,
            rows,
            partial(detect_changes, staged=staged, spec=spec),
        )
    return run


def last_batch_applied(warehouse: Warehouse, spec: Dimension) -> str | None:
    """Return the highest batch ID loaded into the dimension.

    Also checks the stored versions, in case a load stopped after writing them but before
    updating the table metadata.
    """
    table = warehouse.gold(spec.name)
    if not table.exists():
        return None
    last_version_batch = (
        real_versions(table.read(), spec).agg(F.max("batch_id")).first()[0]
    )
    return max_batch_id(table.note("last_batch"), last_version_batch)


def get_max_surrogate_keys(warehouse: Warehouse, fact: Fact) -> dict[str, int]:
    """Return the highest surrogate key of each non-external dimension that `fact` links to.

    Reads only table metadata.
    """
    dimension_names = {link.dimension.name for link in fact.own_links}
    return {name: warehouse.gold(name).note("last_key", 0) for name in dimension_names}


def store_changes(
    warehouse: Warehouse,
    spec: Dimension,
    run: Run,
    rows: DataFrame,
    get_changes: Callable[[DataFrame], DataFrame],
    first_by: Sequence[str] = (),
) -> None:
    """Apply the changes in `rows` to the dimension and record the results on `run`.

    `get_changes` takes the stored dimension and returns the changes to apply. New surrogate
    keys are assigned in order of the `first_by` columns, then natural key and effective date.
    """
    table = warehouse.gold(spec.name)
    table.create(dimension_schema(rows.schema, spec))
    dimension = table.read()
    has_rows = bool(dimension.inputFiles())
    max_key = last_key(dimension, spec) if has_rows else 0
    # On the initial load, limit(0) lets the optimizer eliminate joins with the stored versions.
    dimension = dimension if has_rows else dimension.limit(0)
    find_changes = partial(
        number_changes, get_changes(dimension), spec, max_key, first_by
    )
    changes, (run.rows_read, last_batch) = run_concurrently(
        warehouse.spark, [find_changes, partial(source_extent, rows)]
    )
    action_counts = dict(changes.groupBy("action").count().collect())
    run.rows_rejected = action_counts.pop("STALE", 0)
    run.rows_written = sum(action_counts.values())
    run.details["actions"] = action_counts
    run.status = _get_load_status(run, is_first=max_key == 0)

    def write_versions() -> None:
        if run.rows_written or not has_rows:
            updated_versions = expire_versions(
                current_versions(dimension), changes, spec
            )
            versions = append_versions(updated_versions, changes)
            if not max_key:
                versions = ensure_unknown_member(versions, spec)
            table.overwrite(versions.unionByName(dimension.filter("NOT is_current")))
        table.annotate(
            {
                "last_batch": max_batch_id(table.note("last_batch"), last_batch),
                "last_key": max_key
                + action_counts.get("NEW", 0)
                + action_counts.get("CHANGED", 0),
            }
        )
        run.checks = check_rows(warehouse, table.read(), spec.rules)

    def write_stale() -> None:
        if run.rows_rejected:
            _store_stale(warehouse, spec, changes, run.batch_id)

    run_concurrently(warehouse.spark, [write_versions, write_stale])


def _get_load_status(run: Run, is_first: bool) -> str:
    if not run.rows_read:
        return "SKIPPED"
    if not run.rows_written:
        return "NO_CHANGES"
    return "INITIAL_LOAD" if is_first else "OK"


def _store_stale(
    warehouse: Warehouse, spec: Dimension, changes: DataFrame, load_id: str
) -> None:
    stale_df = changes.filter("action = 'STALE'").select(
        spec.natural_key, *spec.attributes, "effective_from", "batch_id"
    )
    warehouse.table("audit", f"{spec.name}_stale").overwrite(
        stale_df.withColumn("load_id", F.lit(load_id)),
        make_partition_filter(load_id={load_id}),
    )
