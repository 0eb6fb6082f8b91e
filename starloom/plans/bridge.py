"""Storage for one fact table's entries in the late-arrival bridge.

Entries never expire, and a placeholder id can leave a large share of facts permanently
unresolved. Entries are therefore partitioned by transaction month, like the facts. A load or
repair scans only the affected months and writes only the entries that change.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.dates import date_key, month_key
from starloom.operators.bridge import BRIDGE_COLUMNS, BRIDGE_SCHEMA, update_pending
from starloom.operators.entries import ENTERED_BY
from starloom.plans.gold import max_batch_id
from starloom.plans.warehouse import Warehouse
from starloom.specs import Fact
from starloom.storage.ledger import Ledger, UpsertResult, partition_isin_df
from starloom.storage.tables import StagedWrite

# Minimum average entries per month at which one file per task and month is not too small.
_ENTRIES_PER_MONTH = 20_000


def create_bridge(warehouse: Warehouse, spec: Fact) -> Ledger:
    """Return the fact's bridge table, creating an empty one if it does not exist."""
    table = warehouse.gold(spec.bridge)
    table.create(StructType.fromDDL(f"{BRIDGE_SCHEMA}, date_month int"))
    return table


def month_filter(entries: DataFrame) -> Column:
    """Build a fact or bridge partition filter for the months that may contain `entries`."""
    return partition_isin_df(_with_month(entries), "date_month")


def needs_clustering(entries: DataFrame, entry_count: int) -> bool:
    """Return whether writing `entries` or their facts unclustered would produce small files."""
    if entry_count < _ENTRIES_PER_MONTH:
        return True
    return (
        entry_count
        < _ENTRIES_PER_MONTH
        * _with_month(entries).select("date_month").distinct().count()
    )


def _with_month(entries: DataFrame) -> DataFrame:
    return entries.withColumn("date_month", month_key(date_key("transaction_date")))


class Bridge:
    """A fact table's bridge entries, plus two watermarks read when this object is created.

    `last_batch` is the highest batch id applied to both the fact table and the bridge.
    `checked_keys` maps each dimension to the surrogate key up to which no version matches any
    pending entry. Watermarks advance only after the entries are committed, so after an
    interruption they can lag the data but never lead it.
    """

    def __init__(self, warehouse: Warehouse, spec: Fact):
        self._spec = spec
        self._ledger = create_bridge(warehouse, spec)
        watermarks = self._ledger.entries.note(f"marks.{spec.name}", {})
        self.last_batch: str | None = watermarks.get("last_batch")
        self.checked_keys: Mapping[str, int] = watermarks.get("checked_keys", {})

    def pending(self) -> DataFrame:
        """Return the entries that are still unresolved."""
        return self._ledger.read(self._own("PENDING")).selectExpr(*BRIDGE_COLUMNS)

    def open_entries(self) -> DataFrame:
        """Return the `pending` entries with the commit that added each, as `reverse` requires."""
        return self._ledger.standing(self._own("PENDING")).selectExpr(
            *BRIDGE_COLUMNS, ENTERED_BY
        )

    def record_misses(
        self,
        upserted: UpsertResult,
        now: datetime,
        max_keys: Mapping[str, int],
        last_batch: str | None = None,
    ) -> None:
        """Record the failed lookups of the `upserted` facts, replacing entries of restated facts.

        `max_keys` holds the highest surrogate key of each dimension used for the lookups.
        """
        fact_names = {
            part["fact_table_name"] for part in self._ledger.entries.partitions()
        }
        reversals = self.stage_withdrawal(upserted.searched, upserted.restated)
        previous = reversals.read().selectExpr(*BRIDGE_COLUMNS)
        written = upserted.written.read()
        updated = update_pending(previous, written, self._spec, now, upserted.restated)
        # The written facts are already clustered by month.
        entries = self.stage(updated, rebalance=False)
        # If a transaction's date changes, a previously resolved lookup can fail again.
        self.post(entries, reversals, reopening=not self._spec.date_is_fixed)
        self.mark(
            self.checked_keys if self._spec.name in fact_names else max_keys, last_batch
        )

    def stage(self, entries: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Stage `entries` without making them visible to readers."""
        return self._ledger.stage(_with_month(entries), rebalance)

    def stage_withdrawal(
        self, partition_filter: Column, keys: DataFrame | None = None
    ) -> StagedWrite:
        """Stage reversals for pending entries matching `partition_filter` and, if given, `keys`."""
        return self._ledger.stage_reversal(
            self._own("PENDING") & partition_filter, keys
        )

    def reverse(self, entries: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Stage reversals for a subset of `open_entries` without looking them up again."""
        return self._ledger.reverse(_with_month(entries), rebalance)

    def post(
        self, entries: StagedWrite, reversals: StagedWrite, reopening: bool = False
    ) -> None:
        """Commit `entries` and `reversals`; `reopening` also reverses matching resolved entries."""
        staged = [entries, reversals]
        if reopening:
            hashes = entries.read().select("resolution_hash")
            staged.append(self._ledger.stage_reversal(self._own("RESOLVED"), hashes))
        self._ledger.post(*staged)

    def mark(
        self, checked_keys: Mapping[str, int], last_batch: str | None = None
    ) -> None:
        """Update the stored watermarks."""
        last_batch = max_batch_id(self.last_batch, last_batch)
        watermarks = {"last_batch": last_batch, "checked_keys": checked_keys}
        self._ledger.entries.annotate({f"marks.{self._spec.name}": watermarks})

    def _own(self, status: str) -> Column:
        matches_fact_table = F.col("fact_table_name") == self._spec.name
        return matches_fact_table & (F.col("resolution_status") == status)
