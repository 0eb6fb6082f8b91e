"""Joins and windows that stay parallel when keys are heavily skewed.

A national account or a placeholder id can make up a third of a sales feed. Hash partitioning
would send all of those rows to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.operators.sieve import (
    hash_keys,
    has_compatible_key_hashes,
    filter_possible_matches,
    split_by_key_hashes,
)
from starloom.session import checkpointed, union_all

# Session setting: rows per salt bucket of a hot key. Each bucket costs only one copy of the
# key's right-side rows, so it can be far smaller than a task.
HOT_KEY_ROWS_SETTING = "spark.starloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

# Any key outside the top thousand holds under 0.1% of the rows and is joined without salting.
_MOST_SPLIT_KEYS = 1_000
_MOST_SHARES = 4_096

# Keys are counted in this many hash buckets, which bounds the partial counts each task shuffles.
_KEY_BUCKETS = 65_536

# Maximum size to broadcast, as computed by `measured_bytes`.
BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for `rows`, in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(rows: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative means disabled."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the auto-broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_limit(rows)


def measured_bytes() -> Column:
    """Return an aggregate of the rows' size as JSON, which tends to overestimate their data."""
    return F.expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate with one row per key, such as per batch or per file.

    Spark cannot predict how small an aggregate will be and would shuffle `rows` first, so the
    aggregate is materialized and measured, then broadcast if it is small enough.
    """
    summary = checkpointed(summary)
    if summary.agg(measured_bytes()).first()[0] <= BROADCAST_BYTES:
        return rows.join(F.broadcast(summary), list(on), how)
    if how in ("inner", "left_semi"):
        rows = filter_possible_matches(rows, summary, on)
    return skew_join(rows, summary, on, how)


def sparse_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a left or anti join, shuffling only the `left` rows that may match `right`.

    Unless `right` can be broadcast, both sides are computed twice, so they should come from a scan.
    """
    if fits_broadcast(right) or not has_compatible_key_hashes(left, right, on):
        return left.join(right, list(on), how)
    candidates, unmatched = split_by_key_hashes(left, on, hash_keys(right, on))
    return union_all([candidates.join(right, list(on), how), unmatched])


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    key_source: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join `left`, whose keys may be skewed, to `right`, which has few rows per key.

    Equivalent to a plain inner, left, semi or anti join on the columns `on` and the extra
    condition `where`. If `right` is small, Spark broadcasts it and nothing is shuffled.
    Otherwise each hot key is salted in proportion to its row count, and only hot keys are
    replicated in `right`. Keys are counted in `key_source` if given, which avoids computing
    an expensive `left` twice. `strategy` is a join hint for the shuffle join.
    """
    right_keys = {name: f"_partner_{name}" for name in on}
    conditions = [
        F.col(name) == F.col(right_key) for name, right_key in right_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    if not fits_broadcast(right):
        bucket = F.pmod(F.hash(*on), F.lit(_KEY_BUCKETS))
        keys = (
            [bucket]
            if has_compatible_key_hashes(left, right, on)
            else [F.col(name) for name in on]
        )
        hot_keys = _find_hot_keys(left if key_source is None else key_source, keys)
        # Salt by partition id: it is stable across retries, unlike row order within a partition.
        left = _with_salt_bucket_counts(left, hot_keys, keys).withColumn(
            "_share", F.expr("spark_partition_id() % _shares")
        )
        right = _with_salt_bucket_counts(right, hot_keys, keys).withColumn(
            "_partner_share", F.expr("explode(sequence(0, _shares - 1))")
        )
        left = left.drop("_shares")
        right = right.drop("_shares")
        right = right.hint(strategy) if strategy else right
        conditions.append(F.col("_share") == F.col("_partner_share"))
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    return joined.drop(*right_keys.values(), "_share", "_partner_share")


def checkpoint_for_skew_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Checkpoint an expensive `left` if a `skew_join` with `right` would compute it twice."""
    return left if fits_broadcast(right) else checkpointed(left)


def _find_hot_keys(rows: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Return the keys that need more than one salt bucket, with their bucket counts."""
    rows_per_salt = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    row_count = F.col("_rows")
    key_names = [f"_hot_{index}" for index in range(len(keys))]
    return (
        rows.select(*keys)
        .toDF(*key_names)
        .groupBy(*key_names)
        .agg(F.count("*").alias("_rows"))
        .filter(row_count > rows_per_salt)
        .orderBy(row_count.desc(), *key_names)
        .limit(_MOST_SPLIT_KEYS)
        .select(
            *key_names,
            F.least(F.ceil(row_count / rows_per_salt), F.lit(_MOST_SHARES))
            .cast("int")
            .alias("_shares"),
        )
    )


def _with_salt_bucket_counts(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[Column]
) -> DataFrame:
    key_names = hot_keys.columns[:-1]
    conditions = [
        key.eqNullSafe(F.col(name)) for key, name in zip(keys, key_names, strict=True)
    ]
    return (
        rows.join(F.broadcast(hot_keys), conditions, "left")
        .drop(*key_names)
        .fillna(1, subset=["_shares"])
    )


def with_lookback_window(
    rows: DataFrame,
    name: str,
    window_fn: Callable[[WindowSpec], Column],
    group: Sequence[str],
    order: Sequence[str],
    stretch: Column,
    reach: int = 1,
) -> DataFrame:
    """Add column `name` using `window_fn`, which must look back at most `reach` rows.

    Equivalent to a window partitioned by `group`, but no task processes a whole group. `stretch`
    splits each group into chunks that are contiguous in `order`, and `window_fn` is evaluated
    per chunk. Only the first `reach` rows of a chunk can then be wrong. They are recomputed
    over the first and last `reach` rows of all chunks, which include their preceding rows.
    """
    chunk_window = Window.partitionBy(*group, "_stretch").orderBy(*order)
    is_head = F.row_number().over(chunk_window) <= reach
    is_tail = F.lead(F.lit(True), reach).over(chunk_window).isNull()
    boundary_window = Window.partitionBy(*group, "_interior").orderBy(*order)
    return (
        rows.withColumn("_stretch", F.struct(stretch))
        .withColumns(
            {name: window_fn(chunk_window), "_head": is_head, "_tail": is_tail}
        )
        .withColumn("_interior", F.expr("IF(_head OR _tail, NULL, _stretch)"))
        .withColumn(
            name,
            F.when(F.col("_head"), window_fn(boundary_window)).otherwise(F.col(name)),
        )
        .drop("_stretch", "_head", "_tail", "_interior")
    )
