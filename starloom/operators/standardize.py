"""Bronze and Silver transforms for landed rows: casts, metadata, renames and text cleanup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from starloom.functions.parsing import convert, parse_text
from starloom.functions.text import quoted, transform_text
from starloom.operators.quality import filter_valid_rows
from starloom.specs import ColumnSpec, Dataset, Rule, require, require_distinct

# Metadata columns added at landing. Only file-based feeds have all of them.
LANDING_SCHEMA = (
    "batch_id string, source_file string, line_no bigint, landed_at timestamp"
)


def apply_schema(landed: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the declared columns, cast to their declared types, then the landing metadata.

    Values that cannot be converted become null. Undeclared columns are dropped.
    """
    schema = StructType.fromDDL(dataset.schema)
    missing = [name for name in schema.names if name not in landed.columns]
    require(not missing, f"{dataset.name}: landed rows lack {', '.join(missing)}")
    conversions = {
        field.name: convert(
            F.col(quoted(field.name)),
            source_type,
            field.dataType,
            dataset.files.options,
        )
        for field in schema
        if (source_type := landed.schema[field.name].dataType) != field.dataType
    }
    lineage = [
        name
        for name in StructType.fromDDL(LANDING_SCHEMA).names
        if name in landed.columns
    ]
    output_names = dict.fromkeys([*schema.names, *lineage])
    return landed.withColumns(conversions).selectExpr(*map(quoted, output_names))


def add_batch_metadata(rows: DataFrame, processed_at: datetime) -> DataFrame:
    """Add Bronze metadata to typed rows: `processed_date` and nulls for missing landing columns."""
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in StructType.fromDDL(LANDING_SCHEMA)
        if field.name not in rows.columns
    }
    return rows.withColumns({**missing_cols, "processed_date": F.lit(processed_at)})


def standardize(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply the dataset's transforms, casts and renames, then add its derived columns.

    Unlisted columns pass through. All renames are applied at once, so two columns can
    swap names.
    """
    specs = {spec.name: spec for spec in dataset.columns}
    missing = [name for name in specs if name not in rows.columns]
    require(not missing, f"{dataset.name}: no source column {', '.join(missing)}")
    output_names = [
        specs[name].output_name if name in specs else name for name in rows.columns
    ]
    require_distinct([*output_names, *dataset.added], "output names")
    transformed_cols = {
        name: _standardize_column(rows.schema[name], spec)
        for name, spec in specs.items()
        if spec.transforms or spec.cast
    }
    derived_cols = {
        name: F.expr(expression) for name, expression in dataset.added.items()
    }
    return (
        rows.withColumns(transformed_cols).toDF(*output_names).withColumns(derived_cols)
    )


def _standardize_column(source: StructField, spec: ColumnSpec) -> Column:
    value = transform_text(F.col(quoted(source.name)), spec.transforms)
    return (
        convert(value, source.dataType, DataType.fromDDL(spec.cast))
        if spec.cast
        else value
    )


def silver_rules(dataset: Dataset) -> tuple[Rule, ...]:
    """Return the dataset's rules, defaulting to a row count check and a non-null first column."""
    if dataset.rules:
        return dataset.rules
    if dataset.columns:
        first_col = dataset.columns[0].output_name
    else:
        first_col = StructType.fromDDL(dataset.schema).names[0]
    return Rule("row_count", severity="error"), Rule("not_null", first_col, "error")


def silver_rows(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Standardize typed `rows` for Silver and drop rejected rows unless `keep_rejected` is set."""
    standardized = standardize(rows, dataset)
    if dataset.keep_rejected:
        return standardized
    return filter_valid_rows(standardized, silver_rules(dataset))


def find_conversion_failures(
    raw_rows: DataFrame, target_types: Mapping[str, DataType], keep: Sequence[str]
) -> DataFrame:
    """Return one row per string value that fails type conversion and would become null.

    The output has the `keep` columns, `column_name`, `target_type` and `raw_value`.
    """
    candidates = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(target_type.simpleString()).alias("target_type"),
            F.when(parse_text(F.col(name), target_type).isNull(), F.col(name)).alias(
                "raw_value"
            ),
        )
        for name, target_type in target_types.items()
    ]
    return raw_rows.select(*keep, F.inline(F.array(*candidates))).filter(
        "raw_value IS NOT NULL"
    )
