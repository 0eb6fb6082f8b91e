"""Merge-on-read tables stored as append-only entries and reversals (see `operators.entries`).

Late-arriving and updated rows span weeks of history in every load, so overwriting partitions
would rewrite that history daily. Instead, each commit (a posting) writes only its new rows and
reversals for the rows they replace, and adds both to the table ``<name>_entries`` in one
statement. The view ``<name>`` exposes the active rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.text import quoted
from starloom.operators.entries import ENTERED_BY, SIGN, active_entries
from starloom.operators.merge import drop_superseded
from starloom.operators.sieve import (
    hash_keys,
    filter_possible_matches,
    split_by_key_hashes,
    split_by_key_hashes_sql,
)
from starloom.operators.skew import join_summary
from starloom.session import checkpointed
from starloom.storage.tables import StagedWrite, Table, quote_table_name

POSTING = "posting"
_METADATA_COLUMNS = (ENTERED_BY, SIGN, POSTING)


def partition_isin(column: str, values: Collection[str]) -> Column:
    """Build a partition filter for string `values`, where an empty string matches null."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).isin(sorted(values))


def partition_isin_df(rows: DataFrame, column: str) -> Column:
    """Build a partition filter from the distinct values of `column` in `rows`."""
    distinct_values = rows.select(F.col(column).cast("string")).distinct().collect()
    return partition_isin(column, [value or "" for (value,) in distinct_values])


@dataclass(frozen=True)
class UpsertResult:
    """An upsert's write (`written`), updated keys (`restated`) and partition filter (`searched`)."""

    written: StagedWrite
    restated: DataFrame
    searched: Column


class Ledger:
    """A merge-on-read table keyed by `key`, stored at `path` and exposed as the view `name`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        key: str,
        partition_by: Sequence[str] = (),
    ):
        self.name = name
        self.key = key
        self.entries = Table(
            spark, f"{name}_entries", path, (*partition_by, SIGN, POSTING)
        )

    def exists(self) -> bool:
        """Return whether both the entries table and its view exist."""
        return self.entries.exists() and self.entries.spark.catalog.tableExists(
            quote_table_name(self.name)
        )

    def create(self, schema: StructType) -> None:
        """Create the empty entries table and its view if they do not exist."""
        if not self.exists():
            metadata_schema = StructType.fromDDL(
                ", ".join(f"{name} int" for name in _METADATA_COLUMNS)
            )
            self.entries.create(StructType([*schema, *metadata_schema]))
            self._define_view()

    def read(
        self, condition: Column | str = "true", keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the active rows matching `condition` and, if given, `keys`.

        Small key sets are broadcast, so the entries are scanned without a shuffle.
        """
        return self._standing(condition, keys).drop(*_METADATA_COLUMNS)

    def standing(
        self, condition: Column | str = "true", prefilter_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the active entries matching `condition`, with the metadata `reverse` needs.

        `prefilter_keys` filters by key without a shuffle, but may let false positives through.
        """
        return self._standing(condition, None, prefilter_keys)

    def count(self, condition: Column | str = "true") -> int:
        """Count active rows matching `condition` without a join; 0 if the table does not exist."""
        if not self.entries.exists():
            return 0
        return self.entries.read().filter(condition).agg(F.sum(SIGN)).first()[0] or 0

    def last_posting(self) -> int:
        """Return the latest posting ID, or 0 if there are no postings."""
        return max(
            (int(partition[POSTING]) for partition in self.entries.partitions()),
            default=0,
        )

    def stage(self, rows: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Stage `rows` as entries for the next posting."""
        posting_id = F.lit(self.last_posting() + 1)
        metadata = {ENTERED_BY: posting_id, SIGN: F.lit(1), POSTING: posting_id}
        return self.entries.stage(rows.withColumns(metadata), rebalance)

    def stage_reversal(
        self, condition: Column | str = "true", keys: DataFrame | None = None
    ) -> StagedWrite:
        """Stage reversals of active rows matching `condition` and `keys` for the next posting."""
        active_df = self._standing(condition, keys)
        if not self.last_posting():
            return StagedWrite(
                self.entries, self.entries.path, active_df.schema, leaves=()
            )
        return self.reverse(active_df)

    def reverse(self, active_df: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Stage reversals of the entries in `active_df` for the next posting."""
        metadata = {SIGN: F.lit(-1), POSTING: F.lit(self.last_posting() + 1)}
        return self.entries.stage(active_df.withColumns(metadata), rebalance)

    def post(self, *staged: StagedWrite) -> None:
        """Commit staged entries and reversals together."""
        data_schema = staged[0].without(_METADATA_COLUMNS).schema
        self.create(data_schema)
        self.entries.publish(*staged)
        if not set(data_schema.names) <= set(
            self.entries.spark.table(quote_table_name(self.name)).columns
        ):
            self._define_view()

    def upsert(
        self,
        rows: DataFrame,
        *,
        within: str | None = None,
        newer_by: Sequence[str] = (),
        private: Sequence[str] = (),
        rebalance: bool = True,
    ) -> UpsertResult:
        """Upsert `rows`, replacing all active rows with matching keys and inserting the rest.

        `within` names a partition column that is immutable for each key; the lookup is pruned to
        the partitions present in `rows`. With `newer_by`, an incoming row is dropped if the
        existing row is newer by those columns. `private` columns are readable from the returned
        write but excluded from the table schema. `rebalance` is passed to `Table.stage`.
        """
        has_rows = self.last_posting() > 0
        if newer_by and has_rows:
            rows = checkpointed(rows)
            lookup_filter = partition_isin_df(rows, within) if within else F.lit(True)
            existing_df = self.read(
                lookup_filter,
                self._probably_entered(rows.select(self.key), lookup_filter),
            )
            existing_df = checkpointed(existing_df.select(self.key, *newer_by))
            candidates_df, inserts_df = split_by_key_hashes(
                rows, [self.key], hash_keys(existing_df, [self.key])
            )
            rows = inserts_df.unionByName(
                drop_superseded(candidates_df, existing_df, self.key, newer_by)
            )
        staged_entries = self.stage(rows, rebalance)
        partition_filter = (
            partition_isin(within, staged_entries.values(within))
            if within
            else F.lit(True)
        )
        keys = staged_entries.read().select(self.key)
        if not has_rows:
            self.post(staged_entries.without(private))
            return UpsertResult(staged_entries, keys.limit(0), partition_filter)
        staged_reversals = self.stage_reversal(
            partition_filter, self._probably_entered(keys, partition_filter)
        )
        self.post(staged_entries.without(private), staged_reversals)
        return UpsertResult(
            staged_entries, staged_reversals.read().select(self.key), partition_filter
        )

    def retired_folders(self) -> list[str]:
        """Return the folders that were staged but never committed."""
        return self.entries.retired_folders()

    def _standing(
        self,
        condition: Column | str,
        keys: DataFrame | None,
        prefilter_keys: DataFrame | None = None,
    ) -> DataFrame:
        partitions = self.entries.partitions()
        last_posting_id = max(
            (int(partition[POSTING]) for partition in partitions), default=0
        )
        entries_df = (
            self.entries.read()
            .filter(F.col(POSTING) <= last_posting_id)
            .filter(condition)
        )
        if not partitions:
            return entries_df.limit(0)
        if prefilter_keys is not None:
            entries_df = filter_possible_matches(entries_df, prefilter_keys, [self.key])
        if keys is not None:
            entries_df = join_summary(entries_df, keys, keys.columns, "left_semi")
        if all(int(partition[SIGN]) > 0 for partition in partitions):
            return entries_df
        return active_entries(
            entries_df if keys is None else checkpointed(entries_df), self.key
        )

    def _probably_entered(self, keys: DataFrame, condition: Column) -> DataFrame:
        """Return the `keys` likely to have an entry, usually few enough to broadcast.

        Entries far outnumber the input keys, and keys are long, so the join uses only key
        hashes. A hash collision just adds a harmless false positive.
        """
        join_keys = [self.key]
        entry_hashes = hash_keys(self.entries.read().filter(condition), join_keys)
        matched_hashes = entry_hashes.join(
            hash_keys(keys, join_keys), entry_hashes.columns, "left_semi"
        )
        return split_by_key_hashes(keys, join_keys, matched_hashes)[0]

    def _define_view(self) -> None:
        entries_table = quote_table_name(self.entries.name)
        key = quoted(self.key)
        view_columns = [
            quoted(name)
            for name in self.entries.read().columns
            if name not in _METADATA_COLUMNS
        ]
        reversals_sql = (
            f"SELECT {key}, {ENTERED_BY} FROM {entries_table} WHERE {SIGN} < 0"
        )
        inserts_sql = f"SELECT * FROM {entries_table} WHERE {SIGN} > 0"
        candidates_sql, unmatched_sql = split_by_key_hashes_sql(
            inserts_sql, [self.key, ENTERED_BY], reversals_sql
        )
        self.entries.spark.sql(f"""
            CREATE OR REPLACE VIEW {quote_table_name(self.name)} AS
            SELECT {", ".join(view_columns)} FROM ({unmatched_sql})
            UNION ALL SELECT {", ".join(view_columns)} FROM ({candidates_sql})
            LEFT ANTI JOIN ({reversals_sql}) USING ({key}, {ENTERED_BY})""")
