import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import shingles
from starloom.llm.components import connected_components
from starloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from starloom.llm.queries import near_duplicates, read_table
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import make_df, listed

SEQUENCES = st.lists(st.integers(0, 2), max_size=14).map(
    lambda items: np.array(items, np.uint64)
)


def apply_random_edits(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice([[], ["the"], [f"new{seed}"]])
    return words


@settings(max_examples=500, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_banded_distance_matches_full_edit_distance_within_limit(left, right, limit):
    distance = brute_force.edit_distance(left, right)
    assert shingles.banded_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


def test_order_minhash_is_sensitive_to_order_and_repetition():
    def estimate_similarity(left, right):
        seeds = shingles.sketch_seeds(600)
        sketches = [
            shingles.order_minhash(np.array(s, np.uint64), seeds, 3)
            for s in (left, right)
        ]
        return np.mean(sketches[0] == sketches[1])

    items = list(range(200))
    assert 0.65 < estimate_similarity(items, items[:180]) < 0.8
    assert estimate_similarity(items, items[::-1]) == 0
    assert estimate_similarity([1, 2] * 100, [1, 2] * 10) < 0.02


def test_finds_connected_components_across_tasks(large_scale_spark):
    chain = random.Random(7).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(100, 140)],
        (300, 300),
    ]
    edges_df = make_df(large_scale_spark, "a long, b long", *edges, *edges[:5])
    expected = {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 140), 200], 100),
    }
    assert sorted(listed(connected_components(edges_df, links_per_task=40))) == sorted(
        expected.items()
    )


def test_duplicate_clusters_match_all_pairs_comparison(large_scale_spark):
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    texts = [apply_random_edits(base, seed % 9 + 2, seed) for seed in range(70)]
    texts += [
        [*generate_text(seed, seed), *passage, *generate_text(-seed, 9)]
        for seed in range(1, 30)
    ]
    chain = [generate_text("chain", 200)]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], 5, seed))
    texts += [*chain, *[base[::-1]] * 40, base[75:] + base[:75]]
    texts += [["so"] * 90, ["so"] * 99, ["so"] * 9]
    texts = dict(enumerate(map(" ".join, texts)))
    expected = brute_force.cluster_duplicates(texts)
    sizes = Counter(expected.values())
    actual = listed(
        near_duplicate_classes(documents(large_scale_spark, texts.values()))
    )
    assert sorted(actual) == [
        (doc_id, class_id, sizes[class_id], doc_id == class_id)
        for doc_id, class_id in expected.items()
    ]


def test_deduplication_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    words = generate_text("long", 60_000)
    docs_df = make_edge_case_documents(spark, " ".join(words))
    extra_texts = [
        " ".join(apply_random_edits(words, 200, 1)).upper(),
        "two words",
        "Two\twords",
        "two others",
    ]
    extra_df = documents(spark, extra_texts).selectExpr("doc_id + 10 AS doc_id", "text")
    deduplicated_df = drop_near_duplicates(
        docs_df.unionByName(extra_df, allowMissingColumns=True)
    )
    assert deduplicated_df.columns == docs_df.columns
    actual = sorted(listed(deduplicated_df, "doc_id", "doc"))
    assert actual == [(1, "mine"), (2, "mine"), (11, None), (13, None)]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_corpus_duplicate_clusters_match_brute_force(spark, data_root):
    texts = dict(
        listed(read_table(spark, data_root / "sf0.001", "documents"), "doc_id", "text")
    )
    actual = dict(
        listed(near_duplicates(spark, data_root / "sf0.001"), "doc_id", "class_id")
    )
    assert actual == brute_force.cluster_duplicates(texts)
