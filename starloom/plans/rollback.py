"""Roll back a bad batch that has already been loaded into fact tables.

Dimensions are not rolled back, because facts may reference the versions the batch created. Load
the correct values in a new batch instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.batches import Batches
from starloom.operators.facts import (
    build_facts,
    deduplicate_transactions,
    with_business_key,
)
from starloom.operators.merge import anti_join
from starloom.operators.sieve import filter_possible_matches
from starloom.operators.skew import join_summary
from starloom.operators.star import Sources
from starloom.plans.audit import Run
from starloom.plans.bridge import Bridge
from starloom.plans.dimensions import get_max_surrogate_keys
from starloom.plans.facts import check_fact, add_load_metadata
from starloom.plans.silver import roll_back_batch
from starloom.plans.warehouse import Warehouse
from starloom.session import checkpointed
from starloom.specs import Dataset, Fact, require
from starloom.storage.ledger import UpsertResult


def roll_back_facts_and_silver(
    warehouse: Warehouse, dataset: Dataset, batch_id: str
) -> list[Run]:
    """Roll back a batch from the dataset's downstream fact tables, then from Silver.

    Silver goes last, because a retry needs its rows to identify the affected transactions.
    """
    downstream_facts = [
        spec for spec in warehouse.model.facts.values() if spec.source == dataset.name
    ]
    runs = [roll_back_facts(warehouse, spec, batch_id) for spec in downstream_facts]
    return [*runs, roll_back_batch(warehouse, dataset, batch_id)]


def roll_back_facts(
    warehouse: Warehouse, spec: Fact, batch_id: str, sources: Sources | None = None
) -> Run:
    """Revert a Silver batch's changes to the fact table and its pending bridge entries.

    Transactions the batch updated are restored to their previous version, those it inserted are
    removed, and those superseded by a later batch are unchanged. The run counts restored rows as
    written and reports ``rows_removed`` in its details.
    """
    require(
        spec.arrival_order[0] == "batch_id",
        f"{spec.name} does not order its rows by batch",
    )
    table_names = (f"silver.{spec.source}", f"gold.{spec.name}")
    load_id = f"ROLLBACK_{batch_id}"
    with warehouse.audit.track(
        "rollback", "gold", *table_names, batch_id, spec.rules
    ) as run:
        table = warehouse.gold(spec.name)
        bridge = Bridge(warehouse, spec)
        if bridge.last_batch is None or batch_id > bridge.last_batch:
            run.status = "SKIPPED"
            return run
        history_df = warehouse.silver_rows(
            spec.source, Batches(through=batch_id), sources
        )
        rollback_keys = _last_delivered_in(batch_id, history_df, table.read(), spec)
        previous_df = with_business_key(
            history_df.filter(F.col("batch_id") < batch_id), spec
        )
        previous_df = join_summary(
            previous_df, rollback_keys.select("business_key"), ["business_key"]
        )
        max_keys = get_max_surrogate_keys(warehouse, spec)
        restored_df = build_facts(
            checkpointed(previous_df), warehouse.dimensions_of(spec), spec
        )
        written = table.stage(
            add_load_metadata(restored_df, spec, load_id, run.started_at)
        )
        upserted = UpsertResult(
            written, rollback_keys.select("transaction_hash"), searched=F.lit(True)
        )
        table.post(
            written.without(["missed"]), table.stage_reversal(keys=upserted.restated)
        )
        bridge.record_misses(upserted, run.started_at, max_keys)
        check_fact(warehouse, spec, upserted, run)
        run.rows_read = rollback_keys.count()
        run.details["rows_removed"] = run.rows_read - run.rows_written
        run.status = "OK" if run.rows_read else "SKIPPED"
    return run


def _last_delivered_in(
    batch_id: str, rows: DataFrame, fact_df: DataFrame, spec: Fact
) -> DataFrame:
    """Return the keys of the batch's transactions not superseded by a later batch in `fact_df`."""
    batch_df = deduplicate_transactions(Batches.named(batch_id).select(rows), spec)
    batch_keys = checkpointed(batch_df.select("transaction_hash", "business_key"))
    later_facts = Batches(after=batch_id).select(fact_df)
    candidates_df = filter_possible_matches(
        later_facts, batch_keys, ["transaction_hash"]
    )
    return checkpointed(anti_join(batch_keys, candidates_df, "transaction_hash"))
