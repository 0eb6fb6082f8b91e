"""Incrementally update Gold tables from streams of Silver rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.batches import Batches
from starloom.operators.dimensions import (
    chain_versions,
    latest_per_day,
    with_effective_from,
)
from starloom.operators.skew import join_summary
from starloom.plans.facts import load_fact
from starloom.plans.refresh import load_dimensions
from starloom.plans.rekey import rekey_fact
from starloom.plans.repair import repair_fact
from starloom.plans.warehouse import Warehouse
from starloom.specs import Dimension, Fact, require
from starloom.storage.ledger import Ledger
from starloom.storage.tables import make_partition_filter
from starloom.streaming.runner import (
    for_each_micro_batch,
    for_each_multi_stream_batch,
    stream_log,
)


def stream_fact(
    warehouse: Warehouse, spec: Fact, rows: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of Silver `rows` into the fact table and repair it after each micro-batch.

    Dimensions are reread for every micro-batch. An older record never overwrites a newer one.
    """
    process_batch = partial(_load_increment, warehouse, spec)
    return for_each_micro_batch(
        warehouse, f"gold_{spec.name}", rows, process_batch, interval
    )


def stream_fact_from_silver(
    warehouse: Warehouse, spec: Fact, interval: str | None = None
) -> StreamingQuery:
    """Like `stream_fact`, but tail the run log for batches loaded into the fact's Silver source.

    Rows are read from Silver at processing time, so rolled-back batches are skipped.
    """
    is_source = F.col("target_object") == f"silver.{spec.source}"
    runs_df = stream_log(warehouse.audit.runs).filter(is_source)
    loaded_df = runs_df.filter(
        "pipeline_name = 'standardize' AND status <> 'FAILED'"
    ).select("batch_id")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        if batch_ids := [
            batch_id for (batch_id,) in batch_df.dropna().distinct().collect()
        ]:
            silver_df = warehouse.silver_rows(spec.source, Batches.named(*batch_ids))
            _load_increment(warehouse, spec, silver_df, load_id)

    return for_each_micro_batch(
        warehouse, f"follow_{spec.name}", loaded_df, process_batch, interval
    )


def _load_increment(
    warehouse: Warehouse, spec: Fact, rows: DataFrame, load_id: str
) -> None:
    load_fact(warehouse, spec, load_id, sources={spec.source: rows}, keep_newer=True)
    repair_fact(warehouse, spec, load_id)


def stream_star_schema(
    warehouse: Warehouse, streams: Mapping[str, DataFrame], interval: str | None = None
) -> StreamingQuery:
    """Update all Gold tables from one stream of Silver rows per dataset.

    The streams advance independently but feed one query, so every table has a single
    writer. Each micro-batch runs a refresh, and facts affected by a backdated change are
    rekeyed to the correct dimension version.
    """
    model = warehouse.model
    required = {
        table.source for table in (*model.dimensions.values(), *model.facts.values())
    }
    require(
        required <= set(streams),
        f"the star needs streams for {', '.join(sorted(required))}",
    )

    def process_batch(sources: Mapping[str, DataFrame], load_id: str) -> None:
        runs = load_dimensions(warehouse, load_id, sources=sources)
        has_dimension_updates = any(run.source_object and run.rows_read for run in runs)
        for spec in model.facts.values():
            if (
                has_dimension_updates
                and spec.own_links
                and warehouse.gold(spec.name).exists()
            ):
                rekey_fact(warehouse, spec)
            _load_increment(warehouse, spec, sources[spec.source], load_id)

    return for_each_multi_stream_batch(
        warehouse, "gold_star", streams, process_batch, interval
    )


def get_history_table(warehouse: Warehouse, spec: Dimension) -> Ledger:
    """Return the table maintained by `stream_dimension_history`."""
    return warehouse.live_ledger(f"{spec.name}_history", spec.natural_key)


def stream_dimension_history(
    warehouse: Warehouse, spec: Dimension, rows: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a dimension's SCD Type 2 history from changes that may arrive out of order.

    Unlike the dimension table, this history lets a backdated row split, replace or remove
    versions, so it has no surrogate keys. Each micro-batch adds its latest row per natural key and
    day to a separate state table. Versions are then recomputed from that table and written only
    for the keys in the micro-batch.
    """
    natural_key = spec.natural_key
    history_table = get_history_table(warehouse, spec)
    state_table = warehouse.live_table(f"{spec.name}_states", ["load_id"])

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        updates_df = latest_per_day(with_effective_from(batch_df, spec), spec).drop(
            "attribute_hash"
        )
        load_filter = make_partition_filter(load_id={load_id})
        staged = state_table.overwrite(
            updates_df.withColumn("load_id", F.lit(load_id)),
            load_filter,
            rebalance=False,
        )
        states_df = state_table.read().drop("load_id")
        if not all(map(load_filter, state_table.partitions())):
            states_df = join_summary(
                states_df,
                staged.read().select(natural_key).distinct(),
                [natural_key],
                "left_semi",
            )
        history_table.upsert(
            chain_versions(latest_per_day(states_df, spec).drop("source_time"), spec)
        )

    return for_each_micro_batch(
        warehouse, f"history_{spec.name}", rows, process_batch, interval
    )
