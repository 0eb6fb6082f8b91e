"""Shared vector search utilities for running blocks of queries against bounded-size shards."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.frames import get_partition_count, positions_in_runs, materialize
from starloom.operators.keys import assign_surrogate_keys


def filter_valid_vectors(rows: DataFrame, element_type: str) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with elements cast to the SQL type `element_type`.

    Drops rows with a null id or vector, or with a null or non-finite element. Deduplicates by
    id, keeping the lexicographically smallest vector.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return (
        rows.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.min(F.col("embedding").cast(f"array<{element_type}>")).alias("embedding")
        )
    )


def assign_shards(vectors: DataFrame, shard_size: int, *order_by: Column) -> DataFrame:
    """Add a zero-based ``shard`` for every `shard_size` vectors, sorted by `order_by`, then id."""
    numbered = assign_surrogate_keys(vectors, "shard", [*order_by, "vec_id"])
    return numbered.withColumn("shard", F.expr(f"(shard - 1) DIV {shard_size}"))


def max_embedding_dim(*tables: pa.Table) -> int:
    """Return the length of the longest ``embedding`` in `tables`."""
    return max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
        for table in tables
    )


def as_matrix(rows: pa.Table, dim: int) -> np.ndarray:
    """Convert the ``embedding`` column to a matrix, zero-padding vectors shorter than `dim`."""
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` scores, best first; ties go to the smaller id."""
    sorted_indices = np.lexsort((vec_ids, -scores, query_ids))
    return sorted_indices[positions_in_runs(query_ids[sorted_indices]) < k]


def search_shards(
    shards: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
    block_size: int,
) -> DataFrame:
    """Run `search_fn` on every (shard, query block) pair and merge into the top `k` per query.

    `search_fn` returns up to `k` rows (``query_id``, ``vec_id``, ``score``) per query. Nothing
    is broadcast, and a task holds one shard and about `block_size` queries at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(queries)
    n_blocks = get_partition_count(queries.count(), block_size)
    last_shard = shards.agg(F.max("shard")).first()[0] or 0
    query_blocks = queries.select(
        F.col("vec_id").alias("query_id"),
        "embedding",
        F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"),
        F.expr(f"explode(sequence(0L, {last_shard}L))").alias("shard"),
    )
    replicated_shards = shards.withColumn(
        "block", F.expr(f"explode(sequence(0L, {n_blocks - 1}L))")
    )
    score_type = queries.schema["embedding"].dataType.elementType.simpleString()
    candidates = (
        replicated_shards.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(search_fn, f"query_id long, vec_id long, score {score_type}")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
