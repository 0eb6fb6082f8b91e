"""Replay multiple daily loads in one pass, with the same result as running them sequentially.

Backfilling day by day would rewrite every table once per day. Instead, batch order is stored
in the data: each version records the batch that created it, so any earlier state of a
dimension can be reconstructed from its final state.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import column_as_date
from starloom.functions.text import quoted
from starloom.operators.asof import join_as_of
from starloom.operators.bridge import (
    BRIDGE_COLUMNS,
    IS_RESOLVED,
    bridge_entries,
    mark_resolved,
)
from starloom.operators.dimensions import (
    current_versions,
    latest_per_day,
    with_effective_from,
    real_versions,
)
from starloom.operators.facts import (
    Dimensions,
    flag_unresolved,
    deduplicate_transactions,
    with_transaction_hash,
)
from starloom.operators.sieve import filter_possible_matches
from starloom.operators.skew import sparse_join
from starloom.session import union_all
from starloom.specs import Dimension, Fact

# Fold over a member's candidates in load order, keeping those that create or correct a version.
# A window function cannot do this, as each step depends on which earlier candidates were applied.
_APPLIED_CANDIDATES = """
    aggregate(
        _candidates,
        named_struct('start', _start, 'hash', _hash, 'applied', slice(_candidates, 1, 0)),
        (state, next) -> IF(
            next.effective_from < state.start OR next.attribute_hash = state.hash,
            state,
            named_struct(
                'start', next.effective_from,
                'hash', next.attribute_hash,
                'applied', concat(state.applied, array(next)))),
        state -> state.applied)"""


def replay_changes(
    dimension: DataFrame, rows: DataFrame, spec: Dimension, as_of: date | None = None
) -> DataFrame:
    """Return the net dimension changes from loading the batches in `rows` sequentially.

    The result has one row per member and effective date, with its final attributes, its `action`
    and the batch that created it. A member has at most one candidate per batch and day, so the
    caller can bound the candidate array by limiting the number of batches in `rows`.
    """
    key = spec.natural_key
    value_columns = ("attribute_hash", *spec.attributes)
    current_df = current_versions(real_versions(dimension, spec)).select(
        key,
        F.col("effective_from").alias("_start"),
        F.col("attribute_hash").alias("_hash"),
    )
    candidate = F.struct("batch_id", "effective_from", *value_columns)
    action = F.expr("""
        CASE WHEN _start IS NULL THEN 'NEW' WHEN effective_from = _start THEN 'CORRECTED'
        ELSE 'CHANGED' END""")
    return (
        latest_per_day(with_effective_from(rows, spec, as_of), spec, per=["batch_id"])
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(candidate)).alias("_candidates"))
        .join(current_df, key, "left")
        .select(key, "_start", F.inline(F.expr(_APPLIED_CANDIDATES)))
        .groupBy(key, "effective_from", "_start")
        .agg(
            F.min("batch_id").alias("batch_id"),
            F.max_by(F.struct(*value_columns), "batch_id").alias("_final"),
        )
        .select(key, "effective_from", "batch_id", "_final.*", action.alias("action"))
    )


def add_first_match(
    rows: DataFrame,
    dimension: DataFrame,
    spec: Dimension,
    member_column: str,
    date_column: str,
    output_column: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add a struct with the first `batch` at or after `delivered` to resolve a row, and its `key`.

    A member's first version fixes its earliest effective date. A row therefore resolves in its
    own batch, in the batch where its member arrives, or never, in which case both fields are null.
    """
    member_window = Window.partitionBy(spec.natural_key).orderBy("effective_from")
    versions = (
        real_versions(dimension, spec)
        .withColumn("_arrived", F.first("batch_id").over(member_window))
        .selectExpr(
            f"{quoted(spec.natural_key)} AS member",
            # Versions from a member's first batch also match rows pending from earlier batches.
            "struct(effective_from, IF(batch_id = _arrived, '', batch_id) AS since) AS start",
            f"struct(_arrived AS arrived, {quoted(spec.surrogate_key)} AS key) AS value",
        )
    )
    lookup_date = column_as_date(rows, date_column)
    version = F.col(output_column)

    def has_started(start: Column) -> Column:
        return (start.effective_from <= lookup_date) & (
            start.since <= F.col("delivered")
        )

    match_batch = F.when(version.isNotNull(), F.greatest("delivered", version.arrived))
    joined_df = join_as_of(
        rows, versions, member_column, has_started, output_column, key_source
    )
    return joined_df.withColumn(
        output_column, F.struct(match_batch.alias("batch"), version.key.alias("key"))
    )


def replay_deliveries(rows: DataFrame, dimensions: Dimensions, spec: Fact) -> DataFrame:
    """Return one row per transaction and batch, with each lookup's key and resolving batch.

    `delivered` is the row's batch and `replaced` is the next batch containing the transaction.
    `matches` maps each link name to its `add_first_match` struct. `dimensions` must not contain
    versions created after the last batch in `rows`.
    """
    transaction_window = Window.partitionBy("business_key").orderBy("batch_id")
    window_columns = {"replaced": F.lead("batch_id").over(transaction_window)}
    deliveries = deduplicate_transactions(
        rows, spec, per=["batch_id"], neighbours=window_columns
    )
    deliveries = deliveries.withColumn("delivered", F.col("batch_id"))
    map_args = []
    for link in spec.links:
        name = f"_match_{link.name}"
        dimension = dimensions[link.dimension.name]
        deliveries = add_first_match(
            deliveries,
            dimension,
            link.dimension,
            link.column,
            spec.date_column,
            name,
            rows,
        )
        map_args += [F.lit(link.name), F.col(name)]
    match_columns = [f"_match_{link.name}" for link in spec.links]
    deliveries = with_transaction_hash(deliveries, spec)
    return deliveries.withColumn("matches", F.create_map(*map_args)).drop(
        *match_columns, "business_key"
    )


def get_final_facts(deliveries: DataFrame, spec: Fact) -> DataFrame:
    """Return each transaction's latest `replay_deliveries` row, with all key repairs applied."""
    key_exprs = {
        link.key_column: F.coalesce(
            F.col("matches")[link.name].key, F.lit(link.dimension.unknown_key)
        )
        for link in spec.links
    }
    return flag_unresolved(
        deliveries.filter("replaced IS NULL").withColumns(key_exprs), spec
    )


def replay_bridge(
    pending: DataFrame,
    deliveries: DataFrame,
    dimensions: Dimensions,
    spec: Fact,
    first_batch: str,
    now: datetime | None = None,
) -> DataFrame:
    """Return the final state of the `pending` bridge entries and those added by `deliveries`.

    An entry is pending from the failed lookup until its member arrives or its transaction is
    redelivered. If both happen in one batch, the redelivery is applied first. If its lookup
    fails for the same member, the entry is retained with its original batch ID.
    """
    all_entries = _new_bridge_entries(deliveries, spec, now).unionByName(
        _existing_bridge_entries(pending, deliveries, dimensions, spec, first_batch)
    )
    entry_window = Window.partitionBy("resolution_hash").orderBy("delivered")
    superseding_batch = F.expr("IF(_match.batch < replaced, NULL, replaced)")
    is_continuation = F.lag(superseding_batch).over(entry_window) == F.col("delivered")
    origin_columns = ("batch_id", "first_seen_timestamp")
    new_origin = F.when(~is_continuation.eqNullSafe(True), F.struct(*origin_columns))
    final_entries = (
        all_entries.withColumns(
            {
                "_origin": F.last(new_origin, ignorenulls=True).over(entry_window),
                "_is_last": F.lead("resolution_hash").over(entry_window).isNull(),
            }
        )
        .filter("_is_last AND (replaced IS NULL OR _match.batch < replaced)")
        .withColumns({name: F.col(f"_origin.{name}") for name in origin_columns})
        .withColumn("resolved_surrogate_key", F.col("_match.key"))
    )
    return mark_resolved(final_entries, now, F.col("_match.batch")).selectExpr(
        *BRIDGE_COLUMNS
    )


def _new_bridge_entries(
    deliveries: DataFrame, spec: Fact, now: datetime | None
) -> DataFrame:
    """Build bridge entries for keys that were unresolved in the batch that loaded them."""
    load_time_columns = {"fact_batch_id": F.col("delivered")}
    for link in spec.links:
        match = F.col("matches")[link.name]
        key_at_load = F.when(match.batch == F.col("delivered"), match.key)
        load_time_columns[link.key_column] = key_at_load.otherwise(
            link.dimension.unknown_key
        )
    facts = flag_unresolved(deliveries.withColumns(load_time_columns), spec)
    entries = bridge_entries(
        facts, spec, now, keep=("delivered", "replaced", "matches")
    )
    return entries.withColumn("_match", F.expr("matches[dimension_name]")).drop(
        "matches"
    )


def _existing_bridge_entries(
    pending: DataFrame,
    deliveries: DataFrame,
    dimensions: Dimensions,
    spec: Fact,
    first_batch: str,
) -> DataFrame:
    """Look up entries that were already pending. Their `delivered` is null so they sort first."""
    candidates_df = filter_possible_matches(deliveries, pending, ["transaction_hash"])
    redeliveries = candidates_df.groupBy("transaction_hash").agg(
        F.min("delivered").alias("replaced")
    )
    entries = pending.withColumn("delivered", F.lit(first_batch))
    matched_df = union_all(
        add_first_match(
            entries.filter(F.col("dimension_name") == link.name),
            dimensions[link.dimension.name],
            link.dimension,
            "natural_key",
            "transaction_date",
            "_match",
        )
        for link in spec.links
    )
    return matched_df.join(redeliveries, "transaction_hash", "left").withColumn(
        "delivered", F.expr("CAST(NULL AS STRING)")
    )


def with_repair_batch(facts: DataFrame, bridge: DataFrame, spec: Fact) -> DataFrame:
    """Add `repaired_batch_id`, the batch that cleared `needs_resolution` on the current row.

    It is null for facts that were fully resolved at load time or are still unresolved.
    """
    resolved_entries = bridge.filter(F.col("fact_table_name") == spec.name).filter(
        IS_RESOLVED
    )
    repairs = resolved_entries.groupBy("transaction_hash").agg(
        F.max("resolved_batch_id").alias("_last")
    )
    repair_batch = F.expr("IF(_last > batch_id AND NOT needs_resolution, _last, NULL)")
    joined_df = sparse_join(facts, repairs, ["transaction_hash"], "left")
    return joined_df.withColumn("repaired_batch_id", repair_batch).drop("_last")
