"""Slowly changing dimensions (SCD Type 2).

A member has at most one version per day, valid from `effective_from` to `effective_to`
inclusive. Source rows are first deduplicated to one per member and day, so window partitions
are bounded by the number of days, no matter how often a member appears in the source.

Facts reference surrogate keys, so a merge never reassigns a key or deletes a version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starloom.functions.dates import MIN_DATE, MAX_DATE, date_literal, column_as_date
from starloom.functions.hashing import (
    attribute_hash,
    digest_bytes,
    digest_text,
    concat_columns,
)
from starloom.functions.text import concat_matching_names, quoted
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.merge import insert_if_absent, latest_by_key
from starloom.session import records_frame
from starloom.specs import Dimension, OutsideDimension

# Placeholders for the unknown member's string columns and batch id.
UNKNOWN_TEXT = "UNKNOWN"
SYSTEM_BATCH = "SYSTEM"

_VERSION_SCHEMA = (
    "attribute_hash string, effective_from date, effective_to date, is_current boolean, "
    "batch_id string"
)
_OPENS_VERSION = "action IN ('NEW', 'CHANGED')"


def dimension_schema(source_schema: StructType, spec: Dimension) -> StructType:
    """Derive the dimension's schema from `source_schema`."""
    source_fields = [
        source_schema[name] for name in (spec.natural_key, *spec.attributes)
    ]
    key_field = StructField(spec.surrogate_key, LongType())
    return StructType(
        [key_field, *source_fields, *StructType.fromDDL(_VERSION_SCHEMA)]
    ).toNullable()


def unknown_member(
    spark: SparkSession, schema: StructType, spec: Dimension
) -> DataFrame:
    """Build the placeholder row that facts reference while their dimension member is missing."""
    placeholder_cols = (spec.natural_key, *spec.tracked, "attribute_hash")
    record = {
        name: UNKNOWN_TEXT
        for name in placeholder_cols
        if schema[name].dataType == StringType()
    }
    record |= {
        spec.surrogate_key: spec.unknown_key,
        "effective_from": MIN_DATE,
        "effective_to": MAX_DATE,
        "is_current": True,
        "batch_id": SYSTEM_BATCH,
    }
    return records_frame(spark, [record], schema)


def ensure_unknown_member(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Add the unknown member to `dimension` if it is not already present."""
    member = unknown_member(dimension.sparkSession, dimension.schema.toNullable(), spec)
    return insert_if_absent(dimension, member, spec.surrogate_key)


def outside_versions(rows: DataFrame, spec: OutsideDimension) -> DataFrame:
    """Select an external dimension's keys, with its validity range under the standard names."""
    return rows.select(
        quoted(spec.surrogate_key),
        quoted(spec.natural_key),
        column_as_date(rows, spec.valid_from).alias("effective_from"),
        F.coalesce(column_as_date(rows, spec.valid_to), date_literal(MAX_DATE)).alias(
            "effective_to"
        ),
    ).dropna()


def real_versions(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Filter out the unknown member, which must never match a natural key."""
    return dimension.filter(F.col(spec.surrogate_key) != spec.unknown_key)


def current_versions(dimension: DataFrame) -> DataFrame:
    """Return the current version of every member, including the unknown member."""
    return dimension.filter("is_current")


def versions_after(dimension: DataFrame, spec: Dimension, key: int) -> DataFrame:
    """Return the versions inserted after the one with surrogate key `key`."""
    return dimension.filter(F.col(spec.surrogate_key) > key)


def last_key(dimension: DataFrame, spec: Dimension) -> int:
    """Return the highest surrogate key assigned so far, or 0 if there is none."""
    return max(dimension.agg(F.max(spec.surrogate_key)).first()[0] or 0, 0)


def start_date(rows: DataFrame, spec: Dimension, as_of: date | None = None) -> Column:
    """Return a source row's effective date, with `as_of` as the final fallback."""
    date_cols = [name for name in (spec.effective_column, spec.fallback_column) if name]
    defaults = [date_literal(as_of)] if as_of else []
    return F.coalesce(*[column_as_date(rows, name) for name in date_cols], *defaults)


def with_effective_from(
    rows: DataFrame, spec: Dimension, as_of: date | None = None
) -> DataFrame:
    """Return source rows with `effective_from`, and the raw effective column as `source_time`.

    Rows with no natural key or no date cannot form a version and are dropped.
    """
    return rows.select(
        spec.natural_key,
        *spec.attributes,
        start_date(rows, spec, as_of).alias("effective_from"),
        F.col(spec.effective_column).alias("source_time"),
        "batch_id",
    ).filter(f"{quoted(spec.natural_key)} IS NOT NULL AND effective_from IS NOT NULL")


def latest_per_day(
    dated_rows: DataFrame, spec: Dimension, per: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest `with_effective_from` row per member and day, and add `attribute_hash`."""
    order_by = ("source_time", "batch_id", *spec.attributes)
    latest_rows = latest_by_key(
        dated_rows, (spec.natural_key, "effective_from", *per), order_by
    )
    return latest_rows.withColumn(
        "attribute_hash", attribute_hash(spec.tracked, spec.strict_hash)
    )


def stage_versions(
    rows: DataFrame, spec: Dimension, as_of: date | None = None
) -> DataFrame:
    """Stage source rows as candidate versions: one per member and day, with its attribute hash."""
    return latest_per_day(with_effective_from(rows, spec, as_of), spec).drop(
        "source_time"
    )


def chain_versions(staged: DataFrame, spec: Dimension) -> DataFrame:
    """Build a version history from `staged` alone, without surrogate keys.

    A row with the same hash as the previous one is dropped. Each remaining version ends the day
    before the next one starts.
    """
    previous_hash = F.lag("attribute_hash").over(_version_window(spec))
    changes = (
        staged.withColumn("_repeats", F.col("attribute_hash").eqNullSafe(previous_hash))
        .filter("NOT _repeats")
        .drop("_repeats")
    )
    return _with_effective_to(changes, spec)


def build_dimension(
    rows: DataFrame, spec: Dimension, as_of: date | None = None
) -> DataFrame:
    """Build a full dimension from source rows, with keys starting at 1 and the unknown member."""
    schema = dimension_schema(rows.schema, spec)
    # The hash is larger than the attributes it covers, so recompute it after each shuffle.
    hash_cols = {"attribute_hash": attribute_hash(spec.tracked, spec.strict_hash)}
    staged = (
        stage_versions(rows, spec, as_of)
        .repartition(spec.natural_key)
        .withColumns(hash_cols)
    )
    versions = chain_versions(staged, spec).drop(*hash_cols)
    order_by = [spec.natural_key, "effective_from"]
    keyed_versions = assign_surrogate_keys(
        versions, spec.surrogate_key, order_by
    ).withColumns(hash_cols)
    return unknown_member(rows.sparkSession, schema, spec).unionByName(keyed_versions)


def classify_changes(
    dimension: DataFrame, staged: DataFrame, spec: Dimension
) -> DataFrame:
    """Label each `staged` row with its `action`, as if the rows were applied in date order.

    * NEW: the member has no version yet.
    * UNCHANGED: the version in effect on the row's start date has the same hash.
    * STALE: the row starts before the current version. History is never rewritten.
    * CORRECTED: the row starts on the same day as the current version and overwrites it.
    * CHANGED: the row starts later and creates a new version.

    Each staged member's existing versions and staged rows are sorted in a single window. From
    the current version onward, the preceding row is exactly the state a staged row is applied to.
    """
    key = spec.natural_key
    existing = (
        real_versions(dimension, spec)
        .select(
            key,
            "effective_from",
            digest_bytes("attribute_hash").alias("attribute_hash"),
        )
        .join(staged.select(key).distinct(), key, "left_semi")
        .withColumn("_stored", F.struct("effective_from", "attribute_hash"))
        .drop("attribute_hash")
    )
    version_window = Window.partitionBy(key).orderBy(
        "effective_from", F.col("_stored").isNull()
    )
    running_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "_previous_hash": F.lag("attribute_hash").over(version_window),
        "_covering": F.last("_stored", ignorenulls=True).over(running_window),
        "_current": F.last("_stored", ignorenulls=True).over(full_window),
    }
    action = F.expr("""
        CASE
            WHEN effective_from < _current.effective_from
                THEN IF(attribute_hash <=> _covering.attribute_hash, 'UNCHANGED', 'STALE')
            WHEN _previous_hash IS NULL THEN 'NEW'
            WHEN attribute_hash = _previous_hash THEN 'UNCHANGED'
            WHEN effective_from = _current.effective_from THEN 'CORRECTED'
            ELSE 'CHANGED'
        END""")
    # A staged row's hash is larger than its attributes, so recompute it after the shuffle.
    staged_hash = attribute_hash(spec.tracked, spec.strict_hash)
    stored_with_text_hash = F.col("_stored").withField(
        "attribute_hash", digest_text("_stored.attribute_hash")
    )
    row_hash = F.when(F.col("_stored").isNull(), staged_hash).otherwise(
        F.col("_stored.attribute_hash")
    )
    return (
        staged.unionByName(existing, allowMissingColumns=True)
        .repartition(key)
        .withColumn("_stored", stored_with_text_hash)
        .withColumn("attribute_hash", row_hash)
        .withColumns(window_cols)
        .filter("_stored IS NULL")
        .withColumn("action", action)
        .drop("_stored", *window_cols)
    )


def detect_changes(
    dimension: DataFrame, staged: DataFrame, spec: Dimension
) -> DataFrame:
    """Classify the `staged` rows and return those that differ from the dimension."""
    return classify_changes(dimension, staged, spec).filter("action <> 'UNCHANGED'")


def number_changes(
    changes: DataFrame, spec: Dimension, after: int, first_by: Sequence[str] = ()
) -> DataFrame:
    """Add end dates to `changes`, and assign new versions surrogate keys from ``after + 1``.

    Keys are ordered by `first_by`, then natural key and start date. The result is checkpointed.
    """
    is_new_version = F.expr(_OPENS_VERSION)
    order_by = [~is_new_version, *first_by, spec.natural_key, "effective_from"]
    end_dated = _with_effective_to(changes, spec)
    key = spec.surrogate_key
    return (
        assign_surrogate_keys(end_dated.drop("attribute_hash"), key, order_by, after)
        .withColumn("attribute_hash", attribute_hash(spec.tracked, spec.strict_hash))
        .select(
            *map(quoted, end_dated.columns),
            F.when(is_new_version, F.col(key)).alias(key),
        )
    )


def expire_versions(
    dimension: DataFrame, changes: DataFrame, spec: Dimension
) -> DataFrame:
    """Apply in-place corrections to current versions, and expire those that are superseded."""
    value_cols = (*spec.attributes, "attribute_hash")
    is_correction = F.col("action") == "CORRECTED"
    updates = (
        changes.filter("action IN ('CORRECTED', 'CHANGED')")
        .groupBy(F.col(spec.natural_key).alias("_member"))
        .agg(
            F.max(F.when(is_correction, F.struct(*value_cols))).alias("_correction"),
            F.min(F.when(~is_correction, F.col("effective_from"))).alias("_next_start"),
        )
    )
    join_condition = (
        (F.col(spec.natural_key) == F.col("_member"))
        & F.col("is_current")
        & (F.col(spec.surrogate_key) != spec.unknown_key)
    )
    updated_cols = {
        name: F.expr(
            f"IF(_correction IS NULL, {quoted(name)}, _correction.{quoted(name)})"
        )
        for name in value_cols
    }
    updated_cols["effective_to"] = F.expr(
        "coalesce(date_sub(_next_start, 1), effective_to)"
    )
    updated_cols["is_current"] = F.expr("is_current AND _next_start IS NULL")
    joined = (
        dimension.withColumn("attribute_hash", digest_bytes("attribute_hash"))
        .join(updates, join_condition, "left")
        .withColumn("attribute_hash", digest_text("attribute_hash"))
    )
    return joined.withColumns(updated_cols).drop(*updates.columns)


def append_versions(dimension: DataFrame, keyed_changes: DataFrame) -> DataFrame:
    """Append the new versions in `keyed_changes` to `dimension`."""
    new_versions = keyed_changes.filter(_OPENS_VERSION).selectExpr(
        *map(quoted, dimension.columns)
    )
    return dimension.unionByName(new_versions)


def apply_changes(
    dimension: DataFrame, keyed_changes: DataFrame, spec: Dimension
) -> DataFrame:
    """Apply `keyed_changes` to `dimension`, or to any subset containing all current versions."""
    return append_versions(
        expire_versions(dimension, keyed_changes, spec), keyed_changes
    )


def merge_dimension(
    dimension: DataFrame, rows: DataFrame, spec: Dimension, as_of: date | None = None
) -> DataFrame:
    """Merge an incremental load into `dimension`. Members absent from `rows` are unchanged."""
    changes = detect_changes(dimension, stage_versions(rows, spec, as_of), spec)
    return apply_changes(
        dimension, number_changes(changes, spec, last_key(dimension, spec)), spec
    )


def dimension_history(
    versions: DataFrame, spec: Dimension, member_key: object = None
) -> DataFrame:
    """Return the versions of all members, or only of `member_key`, in chronological order.

    Adds `version_no` and `changed_columns`, the tracked columns that differ from the previous
    version.
    """
    if member_key is not None:
        versions = versions.filter(F.col(spec.natural_key) == member_key)
    version_window = _version_window(spec)
    tracked_strings = {
        name: concat_columns([name], "", spec.strict_hash) for name in spec.tracked
    }
    change_flags = {
        name: text != F.lag(text).over(version_window)
        for name, text in tracked_strings.items()
    }
    version_no = F.row_number().over(version_window)
    return versions.withColumns(
        {
            "version_no": version_no,
            "changed_columns": F.when(
                version_no > 1, concat_matching_names(change_flags)
            ),
        }
    ).orderBy(spec.natural_key, "effective_from")


def member_spans(rows: DataFrame, spec: Dimension) -> DataFrame:
    """Return one open-ended version per member from its earliest start, all with surrogate key 1.

    This covers exactly the same dates as the full dimension but costs a single aggregation, so
    it can be used wherever only the existence of a match matters.
    """
    return (
        with_effective_from(rows, spec)
        .groupBy(spec.natural_key)
        .agg(F.min("effective_from").alias("effective_from"))
        .withColumns(
            {"effective_to": date_literal(MAX_DATE), spec.surrogate_key: F.expr("1L")}
        )
    )


def _version_window(spec: Dimension) -> WindowSpec:
    return Window.partitionBy(spec.natural_key).orderBy("effective_from")


def _with_effective_to(versions: DataFrame, spec: Dimension) -> DataFrame:
    next_start = F.lead("effective_from").over(_version_window(spec))
    effective_to = F.coalesce(F.date_sub(next_start, 1), date_literal(MAX_DATE))
    return versions.withColumns(
        {"effective_to": effective_to, "is_current": next_start.isNull()}
    )
