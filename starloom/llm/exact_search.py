"""Exact top-k search with coarse-to-fine candidate pruning based on segment statistics.

Based on Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding"
(2012). Over segments of n components, the squared distance of two vectors is at least the sum of
n * (difference of means ** 2 + difference of standard deviations ** 2). Since the inner product is
(|q| ** 2 + |x| ** 2 - squared distance) / 2, a candidate can reach a given score only within a
known distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from starloom.llm.frames import get_partition_count, positions_in_runs
from starloom.llm.vectors import (
    as_matrix,
    top_k_per_query,
    assign_shards,
    search_shards,
    filter_valid_vectors,
    max_embedding_dim,
)

SEGMENT_LENGTHS = (16, 4, 2)

# Relative tolerance on the bounds, so that rounding errors never prune a true neighbour.
_BOUND_TOLERANCE = 1e-9

# Above this fraction of remaining pairs, a dense matrix product is cheaper than gathering them.
_DENSE_FRACTION = 0.05
_TILE_ROWS = 256
_PAIR_BATCH_SIZE = 8_192


def segment_statistics(matrix: np.ndarray, segment_length: int) -> np.ndarray:
    """Return scaled segment means and standard deviations.

    The mapping preserves vector norms and never increases pairwise distances.
    """
    segments = matrix.reshape(
        len(matrix), matrix.shape[1] // segment_length, segment_length
    ).astype(np.float64)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(
        segment_length
    )


def _inner_products(left: np.ndarray, right: np.ndarray, pairs: tuple) -> np.ndarray:
    """Compute the inner product for each pair of row indices in `pairs`."""
    products = np.zeros(len(pairs[0]), left.dtype)
    for start in range(0, len(products), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "ij,ij->i", left[pairs[0][batch]], right[pairs[1][batch]]
        )
    return products


def candidate_mask(
    queries: list[np.ndarray], rows: list[np.ndarray], thresholds: np.ndarray
) -> np.ndarray:
    """Flag pairs whose score may reach `thresholds`, using their statistics at each resolution."""
    squared_norm_sums = np.add.outer(
        (queries[0] ** 2).sum(axis=1), (rows[0] ** 2).sum(axis=1)
    )
    max_squared_distances = (
        squared_norm_sums * (1 + _BOUND_TOLERANCE) - 2 * thresholds[:, None]
    )
    is_candidate = np.ones(squared_norm_sums.shape, bool)
    for query_stats, row_stats in zip(queries, rows, strict=True):
        if is_candidate.sum() > _DENSE_FRACTION * is_candidate.size:
            is_candidate &= (
                squared_norm_sums - 2 * (query_stats @ row_stats.T)
                <= max_squared_distances
            )
        else:
            pairs = is_candidate.nonzero()
            lower_bounds = squared_norm_sums[pairs] - 2 * _inner_products(
                query_stats, row_stats, pairs
            )
            is_candidate[pairs] = lower_bounds <= max_squared_distances[pairs]
    return is_candidate


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    """Scan a shard in tiles, using each query's current k-th best score to prune the next tile."""
    padded_dim = (
        get_partition_count(max_embedding_dim(shard, query_block), SEGMENT_LENGTHS[0])
        * SEGMENT_LENGTHS[0]
    )
    rows = as_matrix(shard, padded_dim)
    queries = as_matrix(query_block, padded_dim)
    row_ids = shard["vec_id"].to_numpy()
    query_ids = query_block["query_id"].to_numpy()
    query_stats = [segment_statistics(queries, length) for length in SEGMENT_LENGTHS]
    thresholds = np.full(len(queries), -np.inf)
    query_indices = np.zeros(0, np.int64)
    vec_ids = row_ids[:0]
    scores = np.zeros(0, rows.dtype)
    for start in range(0, len(rows), _TILE_ROWS):
        tile, tile_ids = (
            rows[start : start + _TILE_ROWS],
            row_ids[start : start + _TILE_ROWS],
        )
        tile_stats = [segment_statistics(tile, length) for length in SEGMENT_LENGTHS]
        is_candidate = candidate_mask(query_stats, tile_stats, thresholds) & (
            query_ids[:, None] != tile_ids
        )
        pairs = is_candidate.nonzero()
        exact_scores = _inner_products(queries, tile, pairs)
        meets_threshold = exact_scores >= thresholds[pairs[0]]
        query_indices = np.concatenate([query_indices, pairs[0][meets_threshold]])
        vec_ids = np.concatenate([vec_ids, tile_ids[pairs[1][meets_threshold]]])
        scores = np.concatenate([scores, exact_scores[meets_threshold]])
        top_indices = top_k_per_query(query_indices, vec_ids, scores, k)
        query_indices = query_indices[top_indices]
        vec_ids = vec_ids[top_indices]
        scores = scores[top_indices]
        is_kth_best = positions_in_runs(query_indices) == k - 1
        thresholds[query_indices[is_kth_best]] = scores[is_kth_best]
    return pa.table(
        {"query_id": query_ids[query_indices], "vec_id": vec_ids, "score": scores}
    )


def exact_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = 8_192,
    block_size: int = 2_048,
) -> DataFrame:
    """Return each query's top `k` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns, and self-matches are excluded. Scores
    are 64-bit integers if both hold integers, and doubles otherwise; they must not overflow.
    Ties are broken by the smaller id, and a query with fewer than `k` candidates returns them all.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Ids are
    deduplicated, and shorter vectors are zero-padded. Other columns are ignored, and either
    input may be empty.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (rows, queries)
    ]
    component_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k)

    shards_df = assign_shards(filter_valid_vectors(rows, component_type), shard_size)
    valid_queries_df = filter_valid_vectors(queries, component_type)
    return search_shards(shards_df, valid_queries_df, search, k, block_size)
