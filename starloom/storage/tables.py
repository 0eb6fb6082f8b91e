"""External tables in the Spark catalog, managed with Spark SQL DDL.

Spark cannot overwrite files that it is reading, and an interrupted overwrite loses data. Rows are
therefore staged in a new directory first, then published with ``ALTER TABLE ... ADD PARTITION``,
``DROP PARTITION`` or ``SET LOCATION``. The change is immediately visible to all catalog readers.
Files are never deleted; `Table.retired_folders` lists the unreferenced directories for a
retention policy to clean up. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.batches import ALL_BATCHES, Batches
from starloom.functions.text import quoted, sql_string_literal
from starloom.session import empty_frame
from starloom.specs import require
from starloom.storage.filesystem import Folder, escape_glob
from starloom.storage.layout import rebalance_for_write

# Maps each partition column to its string value; null is represented by the empty string.
Partition = Mapping[str, str]
PartitionFilter = Callable[[Partition], bool]

# Directory name that Spark uses for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker written on table creation, used to detect a catalog that is missing the table.
_CATALOG_MARKER = "_IN_CATALOG"
_PROPERTY_PREFIX = "starloom."

# Spark adds partitions in batches of this size, so exceeding it can expose a partial update.
_PARTITION_BATCH_SIZE_CONF = "spark.sql.addPartitionInBatch.size"

# With one open writer per partition, a task avoids sorting (and spilling) before the write.
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 32

# Zstandard halves the size of hex hashes, which Snappy does not compress, and v2 pages
# delta-encode ids. Each open file buffers one row group in memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 * 1024 * 1024),
}


def make_partition_filter(**allowed: Container[str]) -> PartitionFilter:
    """Return a predicate matching partitions where every given column has an allowed value."""
    return lambda partition: all(
        partition[name] in values for name, values in allowed.items()
    )


ALL_PARTITIONS = make_partition_filter()


def quote_table_name(name: str) -> str:
    """Quote a ``schema.table`` name for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def create_schema(spark: SparkSession, name: str, path: str) -> None:
    """Create a schema located at `path` if it does not exist."""
    location = sql_string_literal(Folder(spark, path).qualified())
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION {location}")


@dataclass(frozen=True)
class StagedWrite:
    """An unpublished write in the staging directory `folder`, with partition paths `leaves`."""

    table: Table
    folder: str
    schema: StructType
    leaves: tuple[str, ...]

    def values(self, column: str) -> set[str]:
        """Return the distinct values written for a partition column."""
        return {_parse_partition_path(leaf)[column] for leaf in self.leaves}

    def without(self, columns: Sequence[str]) -> StagedWrite:
        """Return a copy whose schema excludes `columns`, so they are not added to the table."""
        return replace(
            self, schema=StructType([c for c in self.schema if c.name not in columns])
        )

    def read(self) -> DataFrame:
        """Read the staged rows."""
        table = self.table
        if table.partition_by and not self.leaves:
            return empty_frame(table.spark, self.schema)
        reader = table.spark.read.schema(self.schema).options(**table.options)
        df = reader.load(escape_glob(self.folder), table.format)
        return _fill_null_batch_id(df, table).selectExpr(
            *map(quoted, self.schema.names)
        )


class Table:
    """An external table registered as `name` (``schema.table``) and stored under `path`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        self.format = file_format
        self.options = dict(options or {})
        self._sql_name = quote_table_name(name)
        self._root = Folder(spark, self.path)
        state = spark._jsparkSession.sessionState()
        self._catalog = state.catalog()
        self._identifier = state.sqlParser().parseTableIdentifier(self._sql_name)

    def exists(self) -> bool:
        """Return whether the table exists. Raise if the catalog and storage are inconsistent."""
        was_created = self._root.exists(_CATALOG_MARKER)
        if not self._catalog.tableExists(self._identifier):
            require(
                not was_created,
                f"{self.path} holds a table, but this catalog has no {self.name}; "
                "use the metastore and the schema names that it was created with",
            )
            return False
        require(
            self.note("folder") == self._root.qualified(),
            f"{self.name} exists, but is not the table at {self.path}",
        )
        return True

    def read(self, batches: Batches = ALL_BATCHES) -> DataFrame:
        """Read the given batches. Columns added by schema evolution are null in older rows."""
        if not self.exists():
            raise FileNotFoundError(f"no table {self.name}")
        self.spark.catalog.refreshTable(self._sql_name)
        return batches.select(
            _fill_null_batch_id(self.spark.table(self._sql_name), self)
        )

    def partitions(self) -> list[Partition]:
        """List the table's current partitions."""
        if not self.partition_by or not self.exists():
            return []
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self._sql_name}").collect()
        return [_parse_partition_path(leaf) for (leaf,) in partition_rows]

    def note(self, name: str, default: object = None) -> object:
        """Return a table property set by `annotate`, or `default` if it is missing."""
        if not self._catalog.tableExists(self._identifier):
            return default
        # SHOW TBLPROPERTIES would redact any value containing a word such as "url" or "token".
        value = (
            self._catalog.getTableMetadata(self._identifier)
            .properties()
            .get(_PROPERTY_PREFIX + name)
        )
        return json.loads(value.get()) if value.isDefined() else default

    def annotate(self, properties: Mapping[str, object]) -> None:
        """Store JSON-serializable progress metadata as table properties."""
        if properties:
            self._alter(f"SET TBLPROPERTIES {_format_table_properties(properties)}")

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            create_schema(
                self.spark, self.name.split(".")[0], f"{self.path}/../_schema"
            )
            self._define(schema)
            self._root.create(_CATALOG_MARKER)

    def stage(self, rows: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Write `rows` to a new staging directory that is invisible to readers until published.

        Rebalancing can be skipped if the rows are already clustered by the partition columns.
        """
        staging_dir = Folder(self.spark, f"{self.path}/write_id={uuid.uuid4().hex}")
        if rebalance and self.partition_by:
            rows = rebalance_for_write(rows, self.partition_by)
        if rows.sparkSession.conf.get(_MAX_FILE_WRITERS_CONF, None) is None:
            rows.sparkSession.conf.set(_MAX_FILE_WRITERS_CONF, _MAX_FILE_WRITERS)
        options = (_PARQUET_OPTIONS if self.format == "parquet" else {}) | self.options
        writer = rows.write.options(**options).partitionBy(*self.partition_by)
        writer.save(staging_dir.path, self.format)
        partition_glob = "/".join(f"{column}=*" for column in self.partition_by)
        partition_paths = (
            tuple(staging_dir.glob(partition_glob)) if partition_glob else ()
        )
        return StagedWrite(
            self, staging_dir.qualified(), rows.schema.toNullable(), partition_paths
        )

    def publish(
        self, *staged: StagedWrite, replacing: PartitionFilter | None = None
    ) -> None:
        """Drop partitions matching `replacing`, then add all `staged` partitions in one statement.

        A failure between the two steps leaves those partitions missing until the job is rerun. New
        columns in the staged writes are added to the table. An unpartitioned table is fully replaced.
        """
        self.create(staged[0].schema)
        existing = self.partitions() if replacing else []
        to_drop = [partition for partition in existing if replacing(partition)]
        is_full_overwrite = not self.partition_by or replacing is ALL_PARTITIONS
        if is_full_overwrite and _get_column_types(self._schema()) != _get_column_types(
            staged[0].schema
        ):
            self.spark.sql(f"DROP TABLE {self._sql_name}")
            self._define(staged[0].schema)
        else:
            self._widen([field for write in staged for field in write.schema])
            self._drop(to_drop)
        add_clauses = [
            f"{_format_partition_spec(_parse_partition_path(leaf))} LOCATION {sql_string_literal(f'{write.folder}/{leaf}')}"
            for write in staged
            for leaf in write.leaves
        ]
        if not self.partition_by:
            self._alter(f"SET LOCATION {sql_string_literal(staged[0].folder)}")
        elif add_clauses:
            self.spark.conf.set(_PARTITION_BATCH_SIZE_CONF, 1_000_000)
            self._alter(f"ADD {' '.join(add_clauses)}")

    def overwrite(
        self,
        rows: DataFrame,
        replacing: PartitionFilter = ALL_PARTITIONS,
        rebalance: bool = True,
    ) -> StagedWrite:
        """Overwrite the whole table, or only the partitions matching `replacing`, with `rows`."""
        staged = self.stage(rows, rebalance)
        self.publish(staged, replacing=replacing)
        return staged

    def write_batches(
        self, rows: DataFrame, batch_ids: Iterable[str] = (), rebalance: bool = True
    ) -> StagedWrite:
        """Write `rows` to a batch-partitioned table, replacing any previous load of each batch.

        `batch_ids` lists additional batches to replace; those absent from `rows` are left empty.
        """
        staged = self.stage(rows, rebalance)
        replaced_ids = {*staged.values("batch_id"), *batch_ids}
        self.publish(staged, replacing=make_partition_filter(batch_id=replaced_ids))
        return staged

    def drop_partitions(self, predicate: PartitionFilter) -> bool:
        """Drop matching partitions without deleting their files. Return whether any matched."""
        to_drop = [partition for partition in self.partitions() if predicate(partition)]
        self._drop(to_drop)
        return bool(to_drop)

    def retired_folders(self) -> list[str]:
        """Folders that the table does not read: replaced, rolled back or never published."""
        levels, files = ["write_id"], []
        if self.exists():
            columns = self.spark.catalog.listColumns(self._sql_name)
            levels += [column.name for column in columns if column.isPartition]
            files = self.read().inputFiles()
        active_dirs = {
            "/".join(map(unquote, file.split("/")[-len(levels) - 1 : -1]))
            for file in files
        }
        all_dirs = self._root.glob("/".join(f"{level}=*" for level in levels))
        return [
            f"{self.path}/{folder}" for folder in all_dirs if folder not in active_dirs
        ]

    def _define(self, schema: StructType) -> None:
        location = Folder(
            self.spark, self.path if self.partition_by else f"{self.path}/empty"
        )
        location.create()
        clauses = [f"({schema.toNullable().toDDL()}) USING {self.format}"]
        if self.options:
            clauses.append(f"OPTIONS {_format_sql_pairs(self.options)}")
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        clauses.append(f"LOCATION {sql_string_literal(location.qualified())}")
        clauses.append(
            f"TBLPROPERTIES {_format_table_properties({'folder': self._root.qualified()})}"
        )
        try:
            self.spark.sql(f"CREATE TABLE {self._sql_name} {' '.join(clauses)}")
        except AnalysisException as error:
            # Concurrent jobs can race to create the log tables.
            if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise

    def _widen(self, fields: Sequence) -> None:
        """Add missing columns to the table schema. Raise `TypeError` if a column's type differs."""
        column_types = _get_column_types(self._schema())
        for field in fields:
            if field.name not in column_types:
                self._alter(f"ADD COLUMNS ({StructType([field]).toDDL()})")
            if (
                stored_type := column_types.setdefault(field.name, field.dataType)
            ) != field.dataType:
                raise TypeError(
                    f"column {field.name} is stored as {stored_type.simpleString()} "
                    f"and cannot take {field.dataType.simpleString()}"
                )

    def _schema(self) -> StructType:
        return self.spark.table(self._sql_name).schema

    def _drop(self, partitions: Sequence[Partition]) -> None:
        if partitions:
            self._alter(f"DROP {', '.join(map(_format_partition_spec, partitions))}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._sql_name} {clause}")


def _fill_null_batch_id(rows: DataFrame, table: Table) -> DataFrame:
    """Restore empty batch ids, which Spark stores as null partitions. A batch id is never null."""
    return rows.fillna({"batch_id": ""}) if "batch_id" in table.partition_by else rows


def _get_column_types(schema: StructType) -> dict:
    return {field.name: field.dataType for field in schema.toNullable()}


def _parse_partition_path(path: str) -> Partition:
    pairs = (segment.split("=", 1) for segment in path.split("/"))
    return {
        name: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, value in pairs
    }


def _format_partition_spec(partition: Partition) -> str:
    literals = {
        name: sql_string_literal(value) if value else "NULL"
        for name, value in partition.items()
    }
    return f"PARTITION ({', '.join(f'{quoted(name)} = {literals[name]}' for name in literals)})"


def _format_sql_pairs(pairs: Mapping[str, str]) -> str:
    return f"({', '.join(f'{sql_string_literal(key)} = {sql_string_literal(value)}' for key, value in pairs.items())})"


def _format_table_properties(properties: Mapping[str, object]) -> str:
    return _format_sql_pairs(
        {
            _PROPERTY_PREFIX + name: json.dumps(value)
            for name, value in properties.items()
        }
    )
