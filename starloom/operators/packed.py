"""Broadcast a lookup table of a few million narrow rows to avoid shuffling the fact table.

A regular broadcast uses far more memory for row headers, padding and hash entries than for
values. Bucketing rows by join key hash and packing each bucket into one array per column removes
most of that overhead. The size is measured first to keep the broadcast within a fixed limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import quoted
from starloom.operators.skew import broadcast_limit
from starloom.session import checkpointed

_PACKS = 32_768
_MOST_BYTES = 120 * 1024 * 1024

# Buckets are searched linearly, so keys with very many rows need a different join strategy.
_MOST_PACK_ROWS = 1_024

# Packing a subset costs an extra fact scan, so it must cover more than this fraction of the facts.
_LEAST_SERVED = 0.2

_WIDTHS = {"boolean": 1, "int": 4, "date": 4, "bigint": 8, "timestamp": 8}
_UNSORTABLE = ("collate", "map<", "variant")


def fits_packed_join(lookup_df: DataFrame, on: str) -> bool:
    """Check in one scan whether `lookup_df` fits a `packed_join`. False if broadcasts are off."""
    if not _is_packable(lookup_df):
        return False
    row_bytes = sum(
        _estimate_value_bytes(name, dtype) for name, dtype in lookup_df.dtypes
    )
    bucket_stats = lookup_df.groupBy(_pack(on)).agg(
        F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    max_rows, total_bytes = (
        value or 0 for value in bucket_stats.agg(F.max("rows"), F.sum("bytes")).first()
    )
    return max_rows <= _MOST_PACK_ROWS and total_bytes <= _MOST_BYTES


def select_hot_key_subset(
    lookup_df: DataFrame, facts: DataFrame, on: str
) -> DataFrame | None:
    """Return as much of `lookup_df` as fits a `packed_join`, or None if it covers too few `facts`.

    Keys are prioritized by fact references per byte. A selected key keeps all of its rows.
    """
    if not _is_packable(lookup_df):
        return None
    key = quoted(on)
    row_bytes = sum(
        _estimate_value_bytes(name, dtype) for name, dtype in lookup_df.dtypes
    )
    key_sizes = lookup_df.groupBy(key).agg(
        F.count("*").alias("_rows"), F.sum(row_bytes).alias("_bytes")
    )
    fact_counts = facts.groupBy(key).agg(F.count("*").alias("_uses"))
    # There are at most a few thousand ranks regardless of key cardinality. Bucket IDs break ties.
    rank_expr = (
        F.floor(8 * F.log2(F.col("_uses") / F.col("_bytes"))) * 16 + _pack(on) % 16
    )
    eligible_keys = key_sizes.filter(F.col("_rows") <= _MOST_PACK_ROWS // 4)
    ranked_keys = checkpointed(
        eligible_keys.join(fact_counts, on).withColumn("_rank", rank_expr)
    )
    rank_stats = sorted(
        ranked_keys.groupBy("_rank").sum("_bytes", "_uses").collect(), reverse=True
    )
    remaining_bytes = _MOST_BYTES
    covered_rows = 0
    min_rank = None
    for rank, size_bytes, fact_count in rank_stats:
        if size_bytes > remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size_bytes
        covered_rows = covered_rows + fact_count
        min_rank = rank
    if covered_rows <= _LEAST_SERVED * sum(fact_count for *_, fact_count in rank_stats):
        return None
    subset_df = checkpointed(
        lookup_df.join(ranked_keys.filter(F.col("_rank") >= min_rank), on, "left_semi")
    )
    return subset_df if fits_packed_join(subset_df, on) else None


def packed_join(
    facts: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join without shuffling `facts`. The join key types must match."""
    key = F.col(quoted(on))
    value_columns = [name for name in lookup_df.columns if name != on]
    packed_columns = {
        f"_packed_{index}": name for index, name in enumerate(value_columns)
    }
    fields = [
        F.col(quoted(name)).alias(alias) for alias, name in packed_columns.items()
    ]
    # The nth key's rows run from the nth bound (inclusive) to the next bound (exclusive).
    start_positions = "transform(_keys, key -> int(array_position(_rows._key, key)))"
    packed_df = (
        lookup_df.filter(key.isNotNull())
        .select(_pack(on).alias("_pack"), key.alias("_key"), *fields)
        .repartition("_pack")
        .groupBy("_pack")
        .agg(
            F.sort_array(F.collect_list(F.struct("_key", *packed_columns))).alias(
                "_rows"
            )
        )
        .withColumn("_keys", F.array_distinct("_rows._key"))
        .withColumn(
            "_bounds", F.expr(f"concat({start_positions}, array(size(_rows) + 1))")
        )
        .select(
            "_pack", "_keys", "_bounds", *[f"_rows.{alias}" for alias in packed_columns]
        )
    )
    match_positions = F.expr(
        "IF(_nth > 0, sequence(_bounds[_nth - 1], _bounds[_nth] - 1, 1), NULL)"
    )
    explode = F.explode_outer if how == "left" else F.explode
    return (
        facts.join(F.broadcast(packed_df), _pack(on) == F.col("_pack"), how)
        .withColumn("_nth", F.array_position("_keys", key).cast("int"))
        .withColumn("_place", explode(match_positions))
        .withColumns(
            {
                name: F.expr(f"{alias}[_place - 1]")
                for alias, name in packed_columns.items()
            }
        )
        .drop(*packed_df.columns, "_nth", "_place")
    )


def _is_packable(lookup_df: DataFrame) -> bool:
    schema_string = lookup_df.schema.simpleString()
    return broadcast_limit(lookup_df) >= 0 and not any(
        dtype in schema_string for dtype in _UNSORTABLE
    )


def _pack(on: str) -> Column:
    return F.pmod(F.xxhash64(quoted(on)), F.lit(_PACKS))


def _estimate_value_bytes(name: str, kind: str) -> Column:
    """Estimate an array element's size, including padding and offsets for strings and fields."""
    if kind in _WIDTHS:
        return F.lit(_WIDTHS[kind])
    length = F.expr(f"coalesce(octet_length(CAST({quoted(name)} AS STRING)), 0)")
    return length + 16 * (1 + kind.count(":"))
