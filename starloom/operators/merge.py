"""MERGE operations implemented as queries that return the updated table contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import quoted


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, ranking nulls lowest.

    The remaining columns break ties, so the result does not depend on partitioning.
    Partial aggregation before the shuffle prevents hot keys from causing skew.
    `count_as` names an optional column holding the input row count for each key.
    """
    tiebreakers = [name for name in rows.columns if name not in (*keys, *order_by)]
    sort_fields = (
        ", ".join(
            quoted(name) for name in (*order_by, *tiebreakers) if name not in keys
        )
        or "1"
    )
    count_columns = [count_as] if count_as else []
    # The aggregation is sort-based; a leading hash avoids most comparisons of long keys.
    return (
        rows.groupBy(F.xxhash64(*keys), *keys)
        .agg(
            F.expr(f"max(struct({sort_fields})) AS _latest"),
            F.count("*").alias(count_as or "_rows"),
        )
        .select(*keys, "_latest.*", *count_columns)
        .selectExpr(*map(quoted, [*rows.columns, *count_columns]))
    )


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the `rows` whose `key` does not exist in `other`."""
    other_keys = other.select(F.col(key).alias("_other"))
    return rows.join(other_keys, F.col(key) == F.col("_other"), "left_anti")


def upsert_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert `source` into `target`, replacing matched rows in full and inserting the rest."""
    return anti_join(target, source, key).unionByName(source)


def insert_if_absent(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Append `source` rows with new keys to `target`, leaving existing rows unchanged."""
    return target.unionByName(anti_join(source, target, key))


def drop_superseded(
    source: DataFrame, target: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Drop `source` rows whose key has a later row in `target`, according to `order_by`.

    Ties are kept so that reprocessing the same rows behaves the same way.
    """
    existing_df = target.select(
        F.col(key).alias("_key"), F.struct(*order_by).alias("_order")
    )
    is_superseded = (F.col(key) == F.col("_key")) & (
        F.col("_order") > F.struct(*order_by)
    )
    return source.join(existing_df, is_superseded, "left_anti")
