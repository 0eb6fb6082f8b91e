"""Approximate maximum inner product search, using one pruned graph per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import materialize
from starloom.llm.pruned_graph import beam_search, build_graph
from starloom.llm.vectors import (
    as_matrix,
    top_k_per_query,
    assign_shards,
    search_shards,
    filter_valid_vectors,
    max_embedding_dim,
)

INDEX_SCHEMA = "shard long, node long, vec_ids array<long>, embedding array<double>, neighbours array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 256
_OUTLIER_NORM_FACTOR = 32


def _filter_searchable_vectors(rows: DataFrame) -> DataFrame:
    nonzero_df = rows.filter(F.exists("embedding", lambda value: value != 0))
    return filter_valid_vectors(nonzero_df, "double")


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.hypot.reduce(matrix, axis=1, initial=0)[:, None]).astype(
        np.float32
    )


def _scale_to_unit_ball(matrix: np.ndarray) -> np.ndarray:
    """Scale vectors into the unit ball, clipping outlier norms so the rest do not round to zero."""
    norms = np.hypot.reduce(matrix, axis=1, initial=0)
    norms = np.minimum(norms, _OUTLIER_NORM_FACTOR * np.median(norms))
    return _l2_normalize(matrix) * (norms / norms.max()).astype(np.float32)[:, None]


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def build_index(
    rows: DataFrame,
    degree: int = 32,
    build_width: int = 48,
    alpha: float = 1.2,
    shard_size: int = 4_096,
) -> DataFrame:
    """Build a sharded graph index over `rows` (``vec_id``, ``embedding``), with `INDEX_SCHEMA`.

    Each shard holds `shard_size` vectors of similar norm, so ranking by inner product approximates
    ranking by distance. Duplicate vectors in a shard share one node, so they cannot trap a search.

    Rows with a null id, or with a vector that is null, zero or contains a null or non-finite
    component, are dropped. Ids are deduplicated, and shorter vectors are zero-padded. Other
    columns are ignored, and empty input produces an empty index.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        matrix = as_matrix(shard, max_embedding_dim(shard))
        nodes, node_indices, id_counts = np.unique(
            matrix, axis=0, return_inverse=True, return_counts=True
        )
        graph = build_graph(_scale_to_unit_ball(nodes), degree, build_width, alpha)
        is_edge = graph < len(nodes)
        vec_ids = shard["vec_id"].to_numpy()[np.argsort(node_indices, kind="stable")]
        return pa.table(
            {
                "shard": shard["shard"][: len(nodes)],
                "node": np.arange(len(nodes)),
                "vec_ids": _to_list_array(vec_ids, id_counts),
                "embedding": _to_list_array(
                    nodes.ravel(), np.full(len(nodes), nodes.shape[1])
                ),
                "neighbours": _to_list_array(
                    graph[is_edge].astype(np.int32), is_edge.sum(axis=1)
                ),
            }
        )

    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, value: acc + value * value
    )
    with_norms_df = _filter_searchable_vectors(rows).withColumn("square", squared_norm)
    shards_df = assign_shards(with_norms_df, shard_size, F.col("square")).drop("square")
    # Shards are small but compute-intensive, so their partitions must not be coalesced.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_shards = shards_df.repartition(n_partitions, "shard").groupBy("shard")
    return materialize(grouped_shards.applyInArrow(build_shard_index, INDEX_SCHEMA))


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return _RESULT_SCHEMA.empty_table()
    shard, sentinel = shard.sort_by("node"), len(shard)
    dim = max_embedding_dim(shard, query_block)
    matrix = as_matrix(shard, dim)
    points = _scale_to_unit_ball(matrix)
    degrees = pc.list_value_length(shard["neighbours"]).to_numpy()
    graph = np.full((sentinel, degrees.max()), sentinel)
    graph[np.arange(degrees.max()) < degrees[:, None]] = pc.list_flatten(
        shard["neighbours"]
    )
    # Each node needs only its first k + 1 ids: ties favour smaller ids, and one may be a self-match.
    smallest_ids = pc.list_slice(shard["vec_ids"], 0, k + 1).combine_chunks()
    results = []
    for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
        batch = query_block.slice(start, _QUERY_BATCH_SIZE)
        queries = as_matrix(batch, dim)
        candidates = beam_search(points, graph, _l2_normalize(queries), beam_width)
        query_indices = np.nonzero(candidates != sentinel)[0]
        nodes = candidates[candidates != sentinel]
        exact_scores = np.einsum("ij,ij->i", queries[query_indices], matrix[nodes])
        id_lists = smallest_ids.take(nodes)
        vec_ids = id_lists.flatten().to_numpy()
        pair_indices = id_lists.value_parent_indices().to_numpy()
        query_ids = batch["query_id"].to_numpy()[query_indices[pair_indices]]
        scores = exact_scores[pair_indices]
        non_self = np.flatnonzero(vec_ids != query_ids)
        top_indices = non_self[
            top_k_per_query(query_ids[non_self], vec_ids[non_self], scores[non_self], k)
        ]
        results.append(
            pa.table(
                [query_ids[top_indices], vec_ids[top_indices], scores[top_indices]],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 80,
    block_size: int = 4_096,
) -> DataFrame:
    """Return each query's approximate top `k`: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A beam search runs in every shard, and its candidates are rescored by the inner product of the
    original vectors in double precision. A wider beam improves recall. Self-matches are excluded,
    ties are broken by the smaller id, and a query with fewer than `k` candidates returns them
    all. `queries` follow the same input rules as `build_index`; either input may be empty.
    """

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, max(beam_width, k + 1))

    return search_shards(
        index, _filter_searchable_vectors(queries), search, k, block_size
    )


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of `exact_df` neighbours in `retrieved_df`, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(join_keys).join(
        retrieved_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    n_hits, n_expected = joined_df.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0
