"""Warehouse access: a model, its tables in the Spark catalog, and their storage location."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.batches import Batches
from starloom.operators.dimensions import outside_versions
from starloom.operators.facts import Dimensions
from starloom.operators.entries import SIGN
from starloom.operators.security import apply_masks
from starloom.operators.star import Sources
from starloom.plans.audit import Audit
from starloom.session import empty_frame, union_all
from starloom.specs import (
    Dataset,
    Dimension,
    Fact,
    Mask,
    Model,
    OutsideDimension,
    Rule,
    require,
)
from starloom.storage.filesystem import Folder
from starloom.storage.landing import LandingZone
from starloom.storage.ledger import Ledger
from starloom.storage.tables import Table

LAYERS = ("landing", "archive", "bronze", "silver", "gold", "live", "audit")

_BATCH_PARTITION_COLUMNS = ("batch_id",)

# Partition pruning limits upserts to the incoming months and repairs to the flagged facts.
_FACT_PARTITION_COLUMNS = ("fact_batch_id", "date_month", "needs_resolution")

# Loads and repairs scan only their own fact's pending entries in the affected months.
_BRIDGE_PARTITION_COLUMNS = ("fact_table_name", "resolution_status", "date_month")


def utc_now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class _TableSpec:
    layer: str
    name: str
    partition_by: tuple[str, ...] = ()
    masks: tuple[Mask, ...] = ()
    ledger_key: str | None = None


class Warehouse:
    """The tables of `model`, named ``<prefix><layer>.<table>`` and stored under `root`.

    The default `prefix` is derived from `root` to avoid name collisions between warehouses.
    `schemas` overrides schema names per layer. Tables persist as long as the session's catalog.
    `catalog` and `environment` label the logged runs. `clock` supplies all timestamps.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: Model,
        *,
        prefix: str | None = None,
        schemas: Mapping[str, str] | None = None,
        catalog: str | None = None,
        environment: str | None = None,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.model = model
        self.clock = clock
        if prefix is None:
            prefix = (
                f"w{sha256(Folder(spark, root).qualified().encode()).hexdigest()[:10]}_"
            )
        self.schemas = {layer: prefix + layer for layer in LAYERS} | dict(schemas or {})
        audit_location = (self.schemas["audit"], f"{self.root}/audit")
        self.audit = Audit(spark, *audit_location, clock, catalog, environment)
        self._declared = {
            (spec.layer, spec.name): spec for spec in _iter_table_specs(model)
        }

    def name_of(self, layer: str, name: str) -> str:
        """Return a table's schema-qualified name in the catalog."""
        return f"{self.schemas[layer]}.{name}"

    def place_of(self, layer: str, name: str) -> tuple[SparkSession, str, str]:
        """Return a table's Spark session, qualified name and storage path."""
        return self.spark, self.name_of(layer, name), f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str) -> Table | Ledger:
        """Return a declared table, unmasked, for use by jobs. Facts and bridges are ledgers."""
        require(
            (layer, name) in self._declared, f"the model has no table {layer}.{name}"
        )
        spec = self._declared[layer, name]
        location = self.place_of(layer, name)
        if spec.ledger_key:
            return Ledger(*location, spec.ledger_key, spec.partition_by)
        return Table(*location, spec.partition_by)

    def gold(self, name: str) -> Table | Ledger:
        """Return a Gold calendar, dimension, fact or bridge table."""
        return self.table("gold", name)

    def live_table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a table maintained by a streaming query."""
        return Table(*self.place_of("live", name), partition_by)

    def live_ledger(
        self, name: str, key: str, partition_by: Sequence[str] = ()
    ) -> Ledger:
        """Return a ledger maintained by a streaming query."""
        return Ledger(*self.place_of("live", name), key, partition_by)

    def is_complete(self) -> bool:
        """Return whether all of the model's Bronze, Silver and Gold tables exist."""
        return all(self.table(*key).exists() for key in self._layer_tables())

    def landing(self, name: str) -> LandingZone:
        """Return the landing zone for a dataset's extracts."""
        return LandingZone(*self.place_of("landing", name))

    def landed_rows(self, dataset: Dataset, batches: Batches) -> DataFrame:
        """Read `batches` from the landing zone. The result is empty if nothing has landed yet.

        Columns added to the schema since the last landing are filled with nulls.
        """
        landing = self.landing(dataset.name)
        empty_df = empty_frame(self.spark, f"{dataset.schema}, batch_id string")
        if not landing.exists():
            return empty_df
        landed_df = landing.read(batches)
        return union_all([landed_df, empty_df.drop(*landed_df.columns)])

    def silver_rows(
        self, name: str, batches: Batches, sources: Sources | None = None
    ) -> DataFrame:
        """Read `batches` from a Silver table, or from its override in `sources` if present."""
        if sources and name in sources:
            return batches.select(sources[name])
        return self.table("silver", name).read(batches)

    def versions_of(self, dimension: Dimension | OutsideDimension) -> DataFrame:
        """Read a dimension's versions. External dimensions are read by name and never written."""
        if isinstance(dimension, Dimension):
            return self.gold(dimension.name).read()
        self.spark.catalog.refreshTable(dimension.table)
        return outside_versions(self.spark.table(dimension.table), dimension)

    def dimensions_of(self, fact: Fact) -> Dimensions:
        """Read the stored dimensions that `fact` references."""
        return {
            link.dimension.name: self.versions_of(link.dimension) for link in fact.links
        }

    def parents_of(self, rules: Sequence[Rule]) -> dict[str, DataFrame]:
        """Read the existing tables that `rules` reference. Gold takes precedence over Silver."""
        ref_table_names = {rule.ref_table for rule in rules}
        tables = {
            name: self.table(layer, name)
            for layer in ("silver", "gold")
            for name in ref_table_names
            if (layer, name) in self._declared
        }
        return {name: table.read() for name, table in tables.items() if table.exists()}

    def existing_tables(self) -> list[tuple[str, str]]:
        """Return the layer and name of every declared table that exists."""
        return [key for key in self._declared if self.table(*key).exists()]

    def masks(self, layer: str, name: str) -> tuple[Mask, ...]:
        """Return the column masks of a declared table."""
        return self._declared[layer, name].masks

    def serve(self, layer: str, name: str, roles: Collection[str] = ()) -> DataFrame:
        """Read a table with column masks applied for `roles`."""
        return apply_masks(
            self.table(layer, name).read(), self.masks(layer, name), roles
        )

    def register_views(self, roles: Collection[str] = ()) -> None:
        """Register tables and logs as temp views named ``<layer>_<table>``, masked for `roles`."""
        for layer, name in self.existing_tables():
            self.serve(layer, name, roles).createOrReplaceTempView(f"{layer}_{name}")
        for name, log in self.audit.logs.items():
            log.read().createOrReplaceTempView(f"audit_{name}")

    def row_counts(self) -> DataFrame:
        """Return the `row_count` of each Bronze, Silver and Gold table (0 if not yet created)."""

        def count_rows(table: Table | Ledger) -> DataFrame:
            if not table.exists():
                return self.spark.range(0).agg(F.count("*"))
            if isinstance(table, Ledger):
                return table.entries.read().agg(F.coalesce(F.sum(SIGN), F.lit(0)))
            return table.read().agg(F.count("*"))

        return union_all(
            count_rows(self.table(layer, name))
            .toDF("row_count")
            .select(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                "row_count",
            )
            for layer, name in self._layer_tables()
        )

    def retired_folders(self) -> list[str]:
        """List the directories that no table references, for cleanup by a retention policy.

        These include uncommitted writes from running jobs, so expire only old directories.
        """
        tables = [self.table(*key) for key in self._declared]
        landing_zones = [self.landing(name) for name in self.model.datasets]
        return [
            path
            for table in (*landing_zones, *tables)
            for path in table.retired_folders()
        ]

    def _layer_tables(self) -> list[tuple[str, str]]:
        return [(layer, name) for layer, name in self._declared if layer != "audit"]


def _iter_table_specs(model: Model) -> Iterator[_TableSpec]:
    for dataset in model.datasets.values():
        bronze_partition_by = (
            _BATCH_PARTITION_COLUMNS if dataset.bronze_mode == "append" else ()
        )
        yield _TableSpec(
            "bronze", dataset.name, bronze_partition_by, dataset.bronze_masks
        )
        yield _TableSpec(
            "silver", dataset.name, _BATCH_PARTITION_COLUMNS, dataset.masks
        )
        yield _TableSpec(
            "silver", dataset.error_table_name, _BATCH_PARTITION_COLUMNS, dataset.masks
        )
        yield _TableSpec("audit", f"{dataset.name}_files", _BATCH_PARTITION_COLUMNS)
    for calendar in model.calendars.values():
        yield _TableSpec("gold", calendar.name)
    for dimension in model.dimensions.values():
        yield _TableSpec("gold", dimension.name, masks=dimension.masks)
        yield _TableSpec(
            "audit", f"{dimension.name}_stale", ("load_id",), dimension.masks
        )
    for fact in model.facts.values():
        yield _TableSpec(
            "gold", fact.name, _FACT_PARTITION_COLUMNS, fact.masks, "transaction_hash"
        )
        yield _TableSpec(
            "gold", fact.bridge, _BRIDGE_PARTITION_COLUMNS, ledger_key="resolution_hash"
        )
