"""Rekey facts whose dimension version is no longer valid on their transaction date.

A fact references the version that is current at load time. A late-arriving, backdated change
can expire that version before the transaction date. Late-key repair does not handle this,
because it never revisits resolved keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_from_key
from starloom.operators.bridge import pivot_by_link
from starloom.operators.dimensions import real_versions, versions_after
from starloom.operators.facts import Dimensions, temporal_lookup
from starloom.operators.skew import join_summary, checkpoint_for_skew_join
from starloom.session import union_all
from starloom.specs import Dimension, Fact, DimensionLink


def earliest_cut(
    dimension: DataFrame, spec: Dimension, after_key: int = 0
) -> date | None:
    """Return the earliest end date of a version superseded by one with a key above `after_key`.

    The newer versions cannot have invalidated facts dated on or before that date.
    """
    versions = real_versions(dimension, spec)
    end_dates = versions_after(versions, spec, after_key).select(
        spec.natural_key, F.date_sub("effective_from", 1).alias("effective_to")
    )
    expired_versions = versions.filter("NOT is_current").join(
        end_dates, end_dates.columns, "left_semi"
    )
    return expired_versions.agg(F.min("effective_to")).first()[0]


def find_outdated_keys(
    facts: DataFrame, dimensions: Dimensions, spec: Fact
) -> DataFrame:
    """Return a row per fact and `dimension_name` whose `old_key` expired before `transaction_date`.

    `new_key` identifies the version of the same member in effect on that date.
    """
    return union_all(
        _find_outdated_keys_for_link(facts, dimensions[link.dimension.name], link)
        for link in spec.links
    )


def _find_outdated_keys_for_link(
    facts: DataFrame, dimension: DataFrame, link: DimensionLink
) -> DataFrame:
    spec = link.dimension
    expired_versions = (
        real_versions(dimension, spec)
        .filter("NOT is_current")
        .select(spec.surrogate_key, spec.natural_key, "effective_to")
        .toDF("old_key", "_member", "_ended")
    )
    fact_keys = facts.select(
        "transaction_hash",
        F.lit(link.name).alias("dimension_name"),
        date_from_key("date_key").alias("transaction_date"),
        F.col(link.key_column).alias("old_key"),
    )
    # Find versions referenced after expiry from keys and dates alone; only their facts need hashes.
    latest_dates = fact_keys.groupBy("old_key").agg(
        F.max("transaction_date").alias("_last_use")
    )
    stale_versions = (
        expired_versions.join(latest_dates, "old_key")
        .filter("_last_use > _ended")
        .drop("_last_use")
    )
    outdated_keys = join_summary(fact_keys, stale_versions, ["old_key"]).filter(
        "transaction_date > _ended"
    )
    outdated_keys = outdated_keys.select(*fact_keys.columns, "_member")
    outdated_keys = checkpoint_for_skew_join(outdated_keys, dimension)
    corrected_keys = temporal_lookup(
        outdated_keys, dimension, spec, "_member", "transaction_date", "new_key"
    )
    return corrected_keys.drop("_member")


def apply_new_keys(facts: DataFrame, outdated_keys: DataFrame, spec: Fact) -> DataFrame:
    """Replace the `outdated_keys` in `facts`, leaving all other values unchanged."""
    key_updates = pivot_by_link(outdated_keys, spec, "new_key", "_patch")
    key_exprs = {
        link.key_column: F.coalesce(F.col("_patch")[link.name], link.key_column)
        for link in spec.links
    }
    joined_df = join_summary(facts, key_updates, ["transaction_hash"], "left")
    return joined_df.withColumns(key_exprs).drop("_patch")
