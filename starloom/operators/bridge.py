"""Bridge table for late-arriving dimensions, and key backfill for the affected facts.

A missing dimension row never blocks a fact from loading. The fact is stored with the unknown
key, and a PENDING entry records the missing member. Entries do not expire.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_from_key
from starloom.functions.hashing import digest_bytes, digest_text, resolution_hash
from starloom.functions.text import quoted
from starloom.operators.dimensions import real_versions
from starloom.operators.facts import Dimensions, is_unresolved, temporal_lookup
from starloom.operators.merge import anti_join
from starloom.operators.skew import sparse_join
from starloom.session import checkpointed, records_frame, union_all
from starloom.specs import Fact

_BRIDGE_TYPES = {
    "resolution_hash": "string",
    "transaction_hash": "string",
    "transaction_id": "string",
    "dimension_name": "string",
    "natural_key": "string",
    "transaction_date": "date",
    "fact_key_column": "string",
    "fact_table_name": "string",
    "batch_id": "string",
    "resolution_status": "string",
    "resolved_surrogate_key": "bigint",
    "first_seen_timestamp": "timestamp",
    "resolved_timestamp": "timestamp",
    "resolved_batch_id": "string",
}
BRIDGE_COLUMNS = tuple(_BRIDGE_TYPES)
BRIDGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _BRIDGE_TYPES.items()
)

IS_PENDING = "resolution_status = 'PENDING'"
IS_RESOLVED = "resolution_status = 'RESOLVED'"


def bridge_entries(
    facts: DataFrame,
    spec: Fact,
    seen_at: datetime | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Build one PENDING entry per projected fact and failed dimension lookup, in a single pass."""
    link_structs = [
        F.struct(
            F.lit(link.name).alias("dimension_name"),
            F.col("missed")[link.name].alias("natural_key"),
            F.lit(link.key_column).alias("fact_key_column"),
            (F.col(link.key_column) == link.dimension.unknown_key).alias("_is_missed"),
        )
        for link in spec.links
    ]
    return (
        facts.filter("needs_resolution")
        .select(
            "transaction_hash",
            F.expr(f"CAST({quoted(spec.id_column)} AS STRING) AS transaction_id"),
            date_from_key("date_key").alias("transaction_date"),
            F.col("fact_batch_id").alias("batch_id"),
            F.inline(F.array(*link_structs)),
            *keep,
        )
        .filter("_is_missed")
        .withColumns(
            {
                "resolution_hash": resolution_hash(),
                "fact_table_name": F.lit(spec.name),
                "resolution_status": F.lit("PENDING"),
                "first_seen_timestamp": F.lit(seen_at).cast("timestamp"),
                "resolved_surrogate_key": F.expr("CAST(NULL AS BIGINT)"),
                "resolved_timestamp": F.expr("CAST(NULL AS TIMESTAMP)"),
                "resolved_batch_id": F.expr("CAST(NULL AS STRING)"),
            }
        )
        .selectExpr(*BRIDGE_COLUMNS, *keep)
    )


def sort_by_member(entries: DataFrame) -> DataFrame:
    """Sort `entries` by dimension, natural key and `resolution_hash`."""
    hash_cols = ("resolution_hash", "transaction_hash")
    # Checkpoint first: a global sort samples its input, which would compute the entries twice.
    compact_entries = checkpointed(
        entries.withColumns({name: digest_bytes(name) for name in hash_cols})
    )
    sorted_entries = compact_entries.orderBy(
        "dimension_name", "natural_key", "resolution_hash"
    )
    return sorted_entries.withColumns({name: digest_text(name) for name in hash_cols})


def pending_entries(bridge: DataFrame, spec: Fact) -> DataFrame:
    """Return the PENDING entries for this fact table. Several tables may share one bridge."""
    return bridge.filter(F.col("fact_table_name") == spec.name).filter(IS_PENDING)


def update_pending(
    pending: DataFrame,
    facts: DataFrame,
    spec: Fact,
    seen_at: datetime | None = None,
    restated: DataFrame | None = None,
) -> DataFrame:
    """Return the pending entries after an upsert of the projected `facts`.

    An entry regenerated by a restated fact keeps its batch id and first-seen timestamp. An entry
    that is not regenerated is dropped, since it could later backfill the wrong member's key. If
    known, pass the hashes of the `restated` facts to avoid a join against all of `facts`.
    """
    unaffected = anti_join(
        pending, facts if restated is None else restated, "transaction_hash"
    )
    audit_cols = ("batch_id", "first_seen_timestamp")
    existing = pending.select(
        "resolution_hash", F.struct(*audit_cols).alias("_earlier")
    )
    upserted = (
        sparse_join(
            bridge_entries(facts, spec, seen_at), existing, ["resolution_hash"], "left"
        )
        .withColumns(
            {name: F.coalesce(f"_earlier.{name}", name) for name in audit_cols}
        )
        .drop("_earlier")
    )
    return unaffected.unionByName(upserted)


def known_members(dimensions: Dimensions, spec: Fact) -> DataFrame:
    """Return each link's distinct members as the bridge's `dimension_name` and `natural_key`."""
    return union_all(
        real_versions(dimensions[link.dimension.name], link.dimension).select(
            F.lit(link.name).alias("dimension_name"),
            F.col(link.dimension.natural_key).cast("string").alias("natural_key"),
        )
        for link in spec.links
    ).distinct()


def match_pending(pending: DataFrame, dimensions: Dimensions, spec: Fact) -> DataFrame:
    """Return entries whose date now matches a version, with its key as `resolved_surrogate_key`."""
    return union_all(
        temporal_lookup(
            pending.filter(F.col("dimension_name") == link.name),
            dimensions[link.dimension.name],
            link.dimension,
            "natural_key",
            "transaction_date",
            "resolved_surrogate_key",
        ).filter(F.col("resolved_surrogate_key") != link.dimension.unknown_key)
        for link in spec.links
    )


def mark_resolved(
    matched: DataFrame,
    resolved_at: datetime | None = None,
    load_id: str | Column | None = None,
) -> DataFrame:
    """Mark entries that have a surrogate key as RESOLVED, recording the timestamp and load id."""
    is_resolved = F.col("resolved_surrogate_key").isNotNull()
    return matched.withColumns(
        {
            "resolution_status": F.when(is_resolved, "RESOLVED").otherwise("PENDING"),
            "resolved_timestamp": F.when(
                is_resolved, F.lit(resolved_at).cast("timestamp")
            ),
            "resolved_batch_id": F.when(is_resolved, F.lit(load_id).cast("string")),
        }
    )


def pivot_by_link(
    entries: DataFrame, spec: Fact, value_col: str, output_col: str
) -> DataFrame:
    """Pivot to one row per transaction, with each link's `value_col` in the struct `output_col`."""
    link_values = [
        F.max(F.when(F.col("dimension_name") == link.name, F.col(value_col))).alias(
            link.name
        )
        for link in spec.links
    ]
    return entries.groupBy("transaction_hash").agg(
        F.struct(*link_values).alias(output_col)
    )


def backfill_keys(facts: DataFrame, resolved: DataFrame, spec: Fact) -> DataFrame:
    """Replace unknown keys in `facts` with the `resolved` keys, using a single join.

    `needs_resolution` is cleared once all of a fact's keys are known. It is never set here.
    """
    patches = pivot_by_link(resolved, spec, "resolved_surrogate_key", "_patch")
    key_updates = {}
    for link in spec.links:
        key = F.col(link.key_column)
        patch = F.col("_patch")[link.name]
        key_updates[link.key_column] = F.coalesce(
            F.when(key == link.dimension.unknown_key, patch), key
        )
    patched = (
        facts.join(patches, "transaction_hash", "left")
        .withColumns(key_updates)
        .drop("_patch")
    )
    return clear_resolution_flag(patched, spec)


def clear_resolution_flag(facts: DataFrame, spec: Fact) -> DataFrame:
    """Clear `needs_resolution` on facts with no remaining unknown keys."""
    return facts.withColumn(
        "needs_resolution", F.col("needs_resolution") & is_unresolved(spec)
    )


def bridge_counts(bridge: DataFrame) -> DataFrame:
    """Count `entries` per dimension and status."""
    return bridge.groupBy("dimension_name", "resolution_status").agg(
        F.count("*").alias("entries")
    )


def repair_outcomes(pending: DataFrame, resolved: DataFrame, spec: Fact) -> DataFrame:
    """Count each link's entries `pending` before a repair, `resolved` by it and `still_pending`."""
    link_records = [{"dimension_name": link.name} for link in spec.links]
    flagged_dfs = [
        records_frame(pending.sparkSession, link_records, "dimension_name string"),
        pending.selectExpr("dimension_name", "true AS was_pending"),
        resolved.selectExpr("dimension_name", "true AS is_resolved"),
    ]
    status_expr = """CASE WHEN pending = 0 THEN 'NOTHING_TO_DO' WHEN resolved = 0 THEN 'UNRESOLVABLE'
        ELSE 'OK' END AS status"""
    return (
        union_all(flagged_dfs)
        .groupBy("dimension_name")
        .agg(
            F.count("was_pending").alias("pending"),
            F.count("is_resolved").alias("resolved"),
        )
        .selectExpr("*", "pending - resolved AS still_pending", status_expr)
    )
