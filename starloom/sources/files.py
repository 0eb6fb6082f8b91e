"""Read a folder of CSV, JSON, Parquet or ORC files with a declared schema.

The schema is never inferred. CSV fields are mapped by position: missing fields are null and extra
fields are ignored. Every file matching the pattern is either read or fails the job. Subfolders
are not scanned unless the layout declares batch folders.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from starloom.operators.skew import join_summary
from starloom.operators.standardize import apply_schema
from starloom.session import checkpointed, new_folder
from starloom.specs import Dataset, FileLayout
from starloom.storage.filesystem import Folder, escape_glob

_DEFAULT_OPTIONS = {
    "csv": {"header": "true", "escape": '"'},
    "json": {"multiLine": "true"},
}

# With any of these options, a CSV file cannot be treated as UTF-8 text with one row per line.
_LINE_SCAN_UNSUPPORTED_OPTIONS = {
    "multiline",
    "encoding",
    "charset",
    "linesep",
    "comment",
}

# Spark skips names that start with an underscore or a dot, and cannot open those with a colon or
# a wildcard. Such files are read from a copy named "~" followed by the encoded original path.
UNSAFE_NAME_PATTERN = r"^[_.~]|[:\\*?\[\]{}]"
_CHARS_TO_ENCODE = re.compile(r"[%/:\\*?\[\]{}]")

# Spark reports file paths percent-encoded, but does not encode plus signs.
_URL_DECODE_TEMPLATE = "url_decode(replace({}, '+', '%2B'))"
STORED_NAME = _URL_DECODE_TEMPLATE.format("_metadata.file_name")
_ORIGINAL_PATH = _URL_DECODE_TEMPLATE.format(
    f"IF(startswith({STORED_NAME}, '~'), substr({STORED_NAME}, 2), _metadata.file_path)"
)
_LINEAGE = {
    "source_file": f"substring_index({_ORIGINAL_PATH}, '/', -1)",
    "line_no": "_metadata.file_block_start",
    "landed_at": "_metadata.file_modification_time",
}
_FOLDER_BATCH = _URL_DECODE_TEMPLATE.format(
    f"regexp_extract({_ORIGINAL_PATH}, 'batch_id=([^/]*)/[^/]*$')"
)
_ROW_IN_TASK = (
    "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
)


def scan_files(
    spark: SparkSession, folder: str, dataset: Dataset, pattern: str | None = None
) -> DataFrame:
    """Read typed rows from files matching `pattern`, which defaults to the dataset's pattern."""
    return FileSource(spark, folder, dataset.files, pattern).typed_rows(dataset)


class FileSource:
    """Reader for a single file or the matching files in `folder`, listed at construction time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: FileLayout,
        pattern: str | None = None,
    ):
        self._spark = spark
        self._layout = layout
        source, pattern = Folder(spark, folder), pattern or layout.pattern
        if layout.batch_folders:
            matched_paths = [
                f"{batch_folder}/{name}"
                for batch_folder in source.glob("batch_id=*")
                for name in list_matching_files(
                    Folder(spark, f"{folder}/{batch_folder}"), pattern
                )
            ]
        else:
            matched_paths = list_matching_files(source, pattern)
        if source.is_file():
            source = Folder(spark, source.qualified().rsplit("/", 1)[0])
        self.names = [path.rsplit("/", 1)[-1] for path in matched_paths]
        self._paths = [
            f"{source.path}/{path}" for path in matched_paths if not is_awkward(path)
        ]
        if unsafe_paths := [path for path in matched_paths if is_awkward(path)]:
            staging_folder = Folder(spark, new_folder(spark, "renamed"))
            self._paths += copy_unreadable_files(source, unsafe_paths, staging_folder)

    def typed_rows(self, dataset: Dataset) -> DataFrame:
        """Return rows cast to the dataset's schema, with `source_file`, `line_no` and `landed_at`.

        A value that cannot be cast becomes null; the rest of the row is preserved.
        """
        return apply_schema(self.rows(StructType.fromDDL(dataset.schema)), dataset)

    def rows(self, schema: StructType) -> DataFrame:
        """Read rows like `typed_rows`, but leave the fields of text formats as strings."""
        schema = get_read_schema(schema, self._layout)
        if is_line_based(self._layout):
            return parse_lines(self.lines, schema, self._layout)
        return self._scan(self._layout.format, schema, get_reader_options(self._layout))

    @cached_property
    def lines(self) -> DataFrame:
        """All lines of the files in a `value` column, checkpointed to keep `line_no` stable."""
        return checkpointed(
            self._scan("text", StructType().add("value", StringType()), {})
        )

    def field_names(self, declared_names: Sequence[str]) -> list[str]:
        """Return `declared_names` plus a name for each extra field found in any CSV line.

        An extra field uses its lowercased header name if the headers agree, else ``field_<n>``.
        """
        separator = rf"\Q{get_reader_options(self._layout).get('sep', ',')}\E"
        unquoted = F.regexp_replace("value", rf'(?<=^|{separator})("[^"]*")++', "")
        file_headers = self.lines.groupBy("source_file").agg(
            F.max(F.regexp_count(unquoted, F.lit(separator)) + 1).alias("width"),
            F.split(F.lower(F.min_by("value", "line_no")), separator).alias("header"),
        )
        positions = file_headers.selectExpr(
            "header", "explode(sequence(1, width)) AS place"
        )
        header_names = positions.selectExpr(
            "place", "btrim(try_element_at(header, place), ' \"') AS title"
        )
        common_name = F.when(F.min("title") == F.max("title"), F.min("title"))
        extra_fields = (
            header_names.filter(F.col("place") > len(declared_names))
            .groupBy("place")
            .agg(common_name)
        )
        names = list(declared_names)
        for position, header_name in sorted(extra_fields.collect()):
            used_names = {name.lower() for name in (*names, *_LINEAGE, "batch_id")}
            is_valid_name = has_header(self._layout) and re.fullmatch(
                r"(?!field_)[a-z]\w*", header_name or ""
            )
            names.append(
                header_name
                if is_valid_name and header_name not in used_names
                else f"field_{position}"
            )
        return names

    def _scan(self, file_format: str, schema: StructType, options: dict) -> DataFrame:
        reader = self._spark.read.schema(schema).options(**options)
        df = reader.load([escape_glob(path) for path in self._paths], file_format)
        scanned_names = {unquote(path.rsplit("/", 1)[-1]) for path in df.inputFiles()}
        if skipped := [
            path for path in self._paths if path.rsplit("/", 1)[-1] not in scanned_names
        ]:
            raise OSError(f"Spark does not read {', '.join(skipped)}")
        if self._layout.batch_folders:
            df = df.withColumn("batch_id", F.expr(_FOLDER_BATCH))
        return (
            add_lineage_columns(df)
            if "line_no" in schema.names
            else assign_line_numbers(add_lineage_columns(df))
        )


def list_matching_files(folder: Folder, pattern: str | None) -> list[str]:
    """List file names matching `pattern`; by default, skip dotfiles and markers like ``_SUCCESS``."""
    return folder.files(pattern or "[!_.]*")


def is_awkward(path: str) -> bool:
    """Return whether the file must be copied to a safe name before Spark reads it."""
    return bool(re.search(UNSAFE_NAME_PATTERN, path.rsplit("/", 1)[-1]))


def copy_unreadable_files(
    source: Folder, paths: Sequence[str], staging_folder: Folder
) -> list[str]:
    """Copy files to names Spark can read, reusing existing copies, and return the staged paths."""
    names = [
        "~" + _CHARS_TO_ENCODE.sub(lambda match: quote(match[0], safe=""), path)
        for path in paths
    ]
    staging_folder.create()
    for path, name in zip(paths, names, strict=True):
        if not staging_folder.exists(name):
            source.copy_file(path, staging_folder, name)
    return [f"{staging_folder.path}/{name}" for name in names]


def is_line_based(layout: FileLayout) -> bool:
    """Return whether the files are parsed by `parse_lines` instead of Spark's native reader."""
    return layout.format == "csv" and not _LINE_SCAN_UNSUPPORTED_OPTIONS & {
        name.lower() for name in layout.options
    }


def has_header(layout: FileLayout) -> bool:
    """Return whether each file starts with a CSV header."""
    return (
        layout.format == "csv"
        and str(get_reader_options(layout)["header"]).lower() == "true"
    )


def parse_lines(lines: DataFrame, schema: StructType, layout: FileLayout) -> DataFrame:
    """Parse the `value` of numbered lines as CSV, skipping headers and empty or space-only lines.

    Spark's CSV reader would also skip tab-only lines, and would treat a data row as the header
    when the first line is blank.
    """
    data_lines = (drop_header_lines(lines) if has_header(layout) else lines).filter(
        "trim(value) <> ''"
    )
    options = {name: str(value) for name, value in get_reader_options(layout).items()}
    fields = F.from_csv("value", schema.toDDL(), options | {"header": "false"})
    lineage_columns = [
        name for name in lines.columns if name not in ("value", *schema.names)
    ]
    return data_lines.select(fields.alias("_fields"), *lineage_columns).select(
        "_fields.*", *lineage_columns
    )


def drop_header_lines(rows: DataFrame) -> DataFrame:
    """Drop the row with the lowest `line_no` from each file."""
    file_keys = [name for name in ("batch_id", "source_file") if name in rows.columns]
    first_lines = rows.groupBy(*file_keys).agg(F.min("line_no").alias("line_no"))
    return join_summary(rows, first_lines, [*file_keys, "line_no"], "left_anti")


def get_read_schema(declared_schema: StructType, layout: FileLayout) -> StructType:
    """Return the read schema. Text formats read atomic fields as strings for strict casting later."""
    if layout.format not in _DEFAULT_OPTIONS:
        return declared_schema
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if isinstance(field.dataType, AtomicType)
                else field
            )
            for field in declared_schema
        ]
    )


def get_reader_options(layout: FileLayout) -> dict[str, object]:
    """Return the options for Spark's batch or streaming reader."""
    return {**_DEFAULT_OPTIONS.get(layout.format, {}), **layout.options}


def add_lineage_columns(df: DataFrame) -> DataFrame:
    """Add missing lineage columns to a file scan. `assign_line_numbers` finalizes `line_no`."""
    missing_columns = {
        name: F.expr(expr) for name, expr in _LINEAGE.items() if name not in df.columns
    }
    return df.withColumns(missing_columns)


def assign_line_numbers(df: DataFrame) -> DataFrame:
    """Assign a monotonically increasing `line_no` within each file, without a shuffle.

    The value is the byte offset of the row's split plus the row's index in its task, which is
    less than the split's length. The numbers preserve row order but are not consecutive.
    """
    return df.withColumn("line_no", F.expr(f"line_no + {_ROW_IN_TASK}"))
