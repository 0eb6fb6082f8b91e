"""Landing tables, stored as fully quoted CSV with a header for lossless round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starloom.batches import ALL_BATCHES, Batches
from starloom.functions.text import quoted
from starloom.storage.tables import PartitionFilter, Table

# Quoted CSV cannot distinguish null from an empty string, so null is written as \N. Strings
# that look like this marker are escaped with an extra backslash.
_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    # Multi-line CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": "500000",
    "lineSep": "\n",
    "nullValue": r"\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class LandingZone:
    """Landing storage for one dataset, partitioned by batch."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self._spark = spark
        self.name = name
        self.path = path

    def write(
        self,
        rows: DataFrame,
        replacing: PartitionFilter,
        subfolders: Sequence[str] = (),
        empty_is_null: bool = False,
    ) -> None:
        """Overwrite the `replacing` partitions with `rows`, partitioned by batch and `subfolders`.

        The write does not shuffle. Set `empty_is_null` for CSV sources, where an empty field
        means null, to write nulls back as empty fields. CSV columns are resolved by position,
        so existing columns keep their order and new columns are appended.
        """
        table = self._table(subfolders, {"nullValue": ""} if empty_is_null else {})
        if table.exists():
            fields = {
                column.name: column for column in (*table.read().schema, *rows.schema)
            }
            rows = rows.to(StructType(list(fields.values())).toNullable())
        table.overwrite(
            _replace_in_string_columns(rows, r"\A(\\+N)\z", r"\\$1"),
            replacing,
            rebalance=False,
        )

    def exists(self) -> bool:
        """Return whether the landing table exists."""
        return self._table().exists()

    def read(self, batches: Batches = ALL_BATCHES) -> DataFrame:
        """Read `batches`, restoring the values originally passed to `write`."""
        return _replace_in_string_columns(
            self._table().read(batches), r"\A\\(\\+N)\z", "$1"
        )

    def retired_folders(self) -> list[str]:
        """Return the landing folders superseded by a rerun."""
        return self._table().retired_folders()

    def _table(
        self, subfolders: Sequence[str] = (), options: dict | None = None
    ) -> Table:
        partition_by = ("batch_id", *subfolders)
        options = _CSV_OPTIONS | (options or {})
        return Table(self._spark, self.name, self.path, partition_by, "csv", options)


def _replace_in_string_columns(
    rows: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [
        c.name
        for c in rows.schema
        if c.dataType == StringType() and c.name != "batch_id"
    ]
    pattern, replacement = F.lit(pattern), F.lit(replacement)
    return rows.withColumns(
        {
            name: F.regexp_replace(quoted(name), pattern, replacement)
            for name in string_columns
        }
    )
