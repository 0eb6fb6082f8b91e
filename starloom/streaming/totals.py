"""Running totals in which a restated transaction replaces its earlier values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.analytics.reports import Measures
from starloom.functions.dates import column_as_date
from starloom.operators.entries import finalize_totals, signed_totals
from starloom.operators.facts import deduplicate_transactions
from starloom.plans.warehouse import Warehouse
from starloom.specs import Fact, require
from starloom.storage.ledger import POSTING, Ledger
from starloom.streaming.runner import for_each_micro_batch


def read_current_totals(
    warehouse: Warehouse, spec: Fact, measures: Measures
) -> DataFrame:
    """Read the current totals maintained by `stream_daily_totals`."""
    return finalize_totals(
        warehouse.live_table(f"{spec.name}_totals").read().drop(POSTING), measures
    )


def get_transactions_ledger(warehouse: Warehouse, spec: Fact) -> Ledger:
    """Return the ledger backing the totals, which holds the latest row per transaction."""
    return warehouse.live_ledger(f"{spec.name}_counted", "business_key", ["month"])


def stream_daily_totals(
    warehouse: Warehouse,
    spec: Fact,
    rows: DataFrame,
    group_by: Sequence[str],
    measures: Measures,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `transactions` and `measures` by date and `group_by` from each transaction's latest row.

    Each micro-batch posts its rows plus reversals of the rows they replace, and only this delta is
    added to the totals. The totals store their last posting as a high-water mark, so replays are idempotent.
    """
    require(
        spec.date_is_fixed,
        f"{spec.name}: daily totals need the date among the hash columns",
    )
    totals_table = warehouse.live_table(f"{spec.name}_totals")
    ledger = get_transactions_ledger(warehouse, spec)
    group_cols = [spec.date_column, *group_by]
    required_cols = dict.fromkeys(
        [*group_cols, *measures.values(), *spec.arrival_order]
    )

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        month = F.trunc(column_as_date(batch_df, spec.date_column), "month").alias(
            "month"
        )
        updates_df = deduplicate_transactions(batch_df, spec, keep=list(required_cols))
        updates_df = updates_df.select("business_key", *required_cols, month)
        ledger.upsert(updates_df, within="month", newer_by=spec.arrival_order)

        high_water_mark = (
            totals_table.read().agg(F.max(POSTING)).first()[0]
            if totals_table.exists()
            else None
        )
        new_entries_df = ledger.entries.read().filter(
            F.col(POSTING) > (high_water_mark or 0)
        )
        totals_df = signed_totals(new_entries_df, group_cols, measures)
        if high_water_mark:
            agg_fields = [
                field for field in totals_df.schema if field.name not in group_cols
            ]
            sum_exprs = [
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in agg_fields
            ]
            totals_df = (
                totals_df.unionByName(totals_table.read().drop(POSTING))
                .groupBy(*group_cols)
                .agg(*sum_exprs)
            )
        totals_table.overwrite(
            totals_df.withColumn(POSTING, F.lit(ledger.last_posting()))
        )

    return for_each_micro_batch(
        warehouse, f"totals_{spec.name}", rows, process_batch, interval
    )
