"""Detect schema drift by comparing CSV headers with the declared columns.

Fields are mapped by position, so a source that reorders or drops a column silently loads
incorrect values. The change can only be detected from the header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.files import FileSource
from starloom.specs import FileLayout

# Characters trimmed from column names: spaces, quotes and the byte-order mark.
_HEADER_TRIM_CHARS = ' "\ufeff'


def read_folder_lines(
    spark: SparkSession, folder: str, layout: FileLayout
) -> DataFrame:
    """Read matching files as `file_name`, `line_no` and `line_text` for `detect_header_drift`."""
    lines = FileSource(spark, folder, layout).lines
    return lines.selectExpr("source_file AS file_name", "line_no", "value AS line_text")


def detect_header_drift(
    lines: DataFrame, declared_names: Sequence[str], separator: str = ","
) -> DataFrame:
    """Return the files whose header differs from `declared_names`, ignoring case.

    Each row has comma-separated `missing_columns`, `extra_columns` and `moved_columns`.
    `is_loadable` is true if every declared column is still in its expected position.
    """
    fields = F.split(F.min_by("line_text", "line_no"), rf"\Q{separator}\E")
    header_names = F.transform(
        fields, lambda field: F.lower(F.btrim(field, F.lit(_HEADER_TRIM_CHARS)))
    )
    actual = F.col("names")
    expected = F.lit([name.lower() for name in declared_names])

    def has_moved(name: Column, index: Column) -> Column:
        return ~F.array_position(actual, name).isin(F.lit(0), index + 1)

    differences = {
        "missing_columns": F.array_except(expected, actual),
        "extra_columns": F.filter(
            actual, lambda name: ~F.array_contains(expected, name)
        ),
        "moved_columns": F.filter(expected, has_moved),
    }
    return (
        lines.groupBy("file_name")
        .agg(header_names.alias("names"))
        .filter(actual != expected)
        .select(
            "file_name",
            *[
                F.array_join(columns, ",").alias(name)
                for name, columns in differences.items()
            ],
            (F.slice(actual, 1, len(declared_names)) == expected).alias("is_loadable"),
        )
    )
