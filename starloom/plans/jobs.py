"""Run a model's jobs by name, so adding a table requires only configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.batches import ALL_BATCHES, Batches
from starloom.plans.audit import Run
from starloom.plans.dimensions import load_dimension
from starloom.plans.facts import load_fact
from starloom.plans.gold import load_calendar
from starloom.plans.rekey import rekey_fact
from starloom.plans.repair import repair_fact
from starloom.plans.silver import standardize_batches
from starloom.plans.sourcing import ingest_dataset
from starloom.plans.warehouse import Warehouse
from starloom.specs import require

# Maps each job kind to the model section that declares its tables.
JOB_SECTIONS = {
    "ingest": "datasets",
    "standardize": "datasets",
    "calendar": "calendars",
    "dimension": "dimensions",
    "fact": "facts",
    "repair": "facts",
    "rekey": "facts",
}


def default_load_id(warehouse: Warehouse) -> str:
    """Return a load or batch ID that sorts chronologically, such as ``BATCH_20260316093000``."""
    return f"BATCH_{warehouse.clock():%Y%m%d%H%M%S}"


def run_job(
    warehouse: Warehouse,
    kind: str,
    table: str,
    batches: Batches = ALL_BATCHES,
    load_id: str | None = None,
    landed: Mapping[str, DataFrame] | None = None,
) -> list[Run]:
    """Run a job on one table of the warehouse's model and return the logged runs.

    Gold jobs read the stored Silver tables. A standardize job reads its DataFrame from `landed`,
    falling back to the dataset's landing table. An ingest job uses `load_id` as its batch ID.
    """
    require(
        kind in JOB_SECTIONS,
        f"unknown job '{kind}'; choose from {', '.join(JOB_SECTIONS)}",
    )
    specs = getattr(warehouse.model, JOB_SECTIONS[kind])
    require(table in specs, f"'{table}' is not among the model's {JOB_SECTIONS[kind]}")
    spec = specs[table]
    load_id = load_id or default_load_id(warehouse)
    match kind:
        case "ingest":
            return [ingest_dataset(warehouse, spec, load_id)]
        case "standardize":
            return [
                standardize_batches(warehouse, spec, batches, (landed or {}).get(table))
            ]
        case "calendar":
            return [load_calendar(warehouse, spec, load_id)]
        case "dimension":
            return [load_dimension(warehouse, spec, load_id, batches)]
        case "fact":
            return [load_fact(warehouse, spec, load_id, batches)]
        case "repair":
            return [repair_fact(warehouse, spec, load_id)]
        case _:
            run, _changes = rekey_fact(warehouse, spec)
            return [run]
