"""Parse CSV files delivered as text rows with `folder`, `file_name`, `line_no` and `line_text`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import quoted
from starloom.operators.skew import join_summary

_FILE_KEY_COLUMNS = ("folder", "file_name")


def filter_matching_lines(
    lines: DataFrame, folder: str, suffix: str = ".csv"
) -> DataFrame:
    """Return all lines of the files in `folder` whose names end in `suffix`."""
    return lines.filter(
        (F.col("folder") == folder) & F.col("file_name").endswith(suffix)
    )


def extract_data_lines(
    lines: DataFrame, folder: str, suffix: str = ".csv", header: Sequence[str] = ()
) -> DataFrame:
    """Return the lines of the matching files, excluding each file's first line and blank lines.

    If `header` lists field names, add a `header` struct column containing the file's first
    line, parsed into those fields by position.
    """
    matching_lines = filter_matching_lines(lines, folder, suffix)
    first_line_aggs = [F.min("line_no").alias("_first_line")]
    if header:
        first_line_aggs.append(
            _fields(F.min_by("line_text", "line_no"), header).alias("header")
        )
    first_lines = matching_lines.groupBy(*_FILE_KEY_COLUMNS).agg(*first_line_aggs)
    return (
        join_summary(matching_lines, first_lines, _FILE_KEY_COLUMNS)
        .filter("line_no > _first_line AND trim(line_text) <> ''")
        .drop("_first_line")
    )


def _fields(line: Column | str, field_names: Sequence[str]) -> Column:
    """Parse the leading CSV fields of `line` into a struct; empty or missing fields are null."""
    schema = ", ".join(f"{quoted(name)} string" for name in field_names)
    return F.from_csv(line, schema, {"escape": '"'})


def split_text_columns(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Split `extract_data_lines` output into string columns, using the file name as `batch_id`."""
    return lines.withColumn("_fields", _fields("line_text", field_names)).selectExpr(
        "_fields.*", "file_name AS batch_id", "file_name AS source_file", "line_no"
    )
