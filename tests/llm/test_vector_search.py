import math

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.exact_search import (
    SEGMENT_LENGTHS,
    exact_top_k,
    segment_statistics,
    candidate_mask,
)
from starloom.llm.graph_search import build_index, recall, search_index
from starloom.llm.pruned_graph import robust_prune
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.support import VECTOR_SCHEMA, add_conflicting_columns
from tests.support import make_df, listed

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf]),
    (None, [9.0]),
]


def table(spark, matrix, schema=VECTOR_SCHEMA):
    return make_df(spark, schema, *enumerate(matrix.tolist()))


def compute_recall(actual, expected):
    pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    return np.mean([(query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected])


def test_bounds_tighten_with_finer_segments_and_prune_most_candidates():
    random_walks = np.random.default_rng(0).normal(size=(400, 32)).cumsum(axis=1)
    levels = [segment_statistics(random_walks, length) for length in SEGMENT_LENGTHS]
    distances = [
        ((level - level[0]) ** 2).sum(axis=1) for level in (*levels, random_walks)
    ]
    assert (np.diff(distances, axis=0) >= -1e-9).all()
    scores = random_walks[:20] @ random_walks.T
    thresholds = np.sort(scores, axis=1)[:, -5]
    is_candidate = candidate_mask([level[:20] for level in levels], levels, thresholds)
    assert (
        is_candidate[scores >= thresholds[:, None]].all() and is_candidate.mean() < 0.05
    )


def test_exact_search_handles_ties_across_shards_and_blocks(large_scale_spark):
    matrix = np.random.default_rng(1).integers(-2, 3, (1500, 19))
    matrix[::3] = matrix[0]
    vectors_df = table(large_scale_spark, matrix, "vec_id long, embedding array<int>")
    neighbours_df = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        7,
        shard_size=700,
        block_size=30,
    )
    expected = brute_force.top_k(dict(enumerate(matrix)), range(0, 1500, 20), 7)
    assert sorted(listed(neighbours_df)) == expected


def test_exact_search_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.0, 0.0]),
    ]
    vectors_df = add_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, *valid_rows, *INVALID_VECTORS)
    )
    padded = {1: [1, 2], 2: [3, 0], 3: [0, 0], 4: [0, 0]}
    assert sorted(listed(exact_top_k(vectors_df, vectors_df, 5))) == brute_force.top_k(
        padded, padded, 5
    )
    assert exact_top_k(vectors_df.limit(0), vectors_df, 5).count() == 0
    assert exact_top_k(vectors_df, vectors_df.limit(0), 5).count() == 0


def test_exact_neighbours_match_reference_sql(spark, data_root):
    actual = queries.exact_neighbours(spark, data_root / "sf0.1").toArrow()
    assert_matches_sql(actual, queries.EXACT_NEIGHBOURS_SQL, data_root / "sf0.1")


def test_robust_prune_drops_occluded_candidate_unless_relaxed():
    angles = np.radians([0, 10, 11, 80, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    node = np.array([0])
    candidates = np.array([[0, 1, 2, 3, 4, 4, 5]])
    assert robust_prune(points, node, candidates, 4, 1.0).tolist() == [[1, 4, 5, 5]]
    assert robust_prune(points, node, candidates, 4, 1.2).tolist() == [[1, 4, 3, 5]]


@pytest.mark.parametrize("shape", ["varied lengths", "clusters", "copies"])
def test_graph_search_recall_is_at_least_90_percent(spark, shape):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(2400, 48))
    if shape == "varied lengths":
        matrix *= rng.lognormal(sigma=0.7, size=(2400, 1))
    elif shape == "clusters":
        matrix += 8 * rng.normal(size=(60, 48))[np.arange(2400) // 40]
    else:
        matrix[::3] = matrix[0]
        matrix[1::6] = matrix[0] + 0.05 * matrix[1::6]
    vectors_df = table(spark, matrix)
    index_df = build_index(vectors_df, shard_size=1200)
    assert index_df.selectExpr("explode(vec_ids)").distinct().count() == len(matrix)
    actual = listed(
        search_index(index_df, vectors_df.filter("vec_id % 25 = 0"), 10, block_size=50)
    )
    expected = brute_force.top_k(dict(enumerate(matrix)), range(0, 2400, 25), 10)
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9


def test_graph_search_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (5, [1.0, 2.0]),
        (6, [-1.0, 0.0]),
    ]
    vectors_df = add_conflicting_columns(
        make_df(
            spark, VECTOR_SCHEMA, *valid_rows, (3, []), (4, [0.0]), *INVALID_VECTORS
        )
    )
    padded = {1: [1, 2], 2: [3, 0], 5: [1, 2], 6: [-1, 0]}
    index_df = build_index(vectors_df, shard_size=3)
    neighbours_df = search_index(index_df, vectors_df, 5)
    assert sorted(listed(neighbours_df)) == brute_force.top_k(padded, padded, 5)
    assert recall(neighbours_df.filter("rank = 1"), neighbours_df) == pytest.approx(
        1 / 3
    )
    assert search_index(index_df, vectors_df.limit(0), 5).count() == 0
    assert search_index(build_index(vectors_df.limit(0)), vectors_df, 5).count() == 0


def test_approximate_neighbours_have_exact_scores_and_high_recall(spark, data_root):
    rows = listed(queries.read_table(spark, data_root / "sf0.1", "embeddings"))
    vectors = {vec_id: np.array(embedding) for vec_id, embedding, _ in rows}
    actual = listed(queries.approximate_neighbours(spark, data_root / "sf0.1"))
    expected = brute_force.top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert compute_recall(actual, expected) >= 0.95
    exact_scores = [
        vectors[query_id] @ vectors[vec_id] for query_id, _, vec_id, _ in actual
    ]
    assert [score for *_, score in actual] == pytest.approx(exact_scores, abs=1e-14)
