"""The Bloom filter lets rows skip a shuffle and never changes results, even when saturated."""

import pytest

from starloom.operators import sieve, skew
from starloom.operators.facts import deduplicate_transactions
from starloom.queries.inputs import FACT_SALES, SALES
from tests.support import collect_multiset, make_feed_df, make_df, make_sale


@pytest.fixture(params=["roomy", "full"])
def any_sieve(request, monkeypatch):
    if request.param == "full":
        monkeypatch.setattr(sieve, "_WORD_BITS", 0)


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("kind", ["long", "int"])
def test_sparse_join_matches_regular_join(large_scale_spark, any_sieve, how, kind):
    large_df = large_scale_spark.range(600).selectExpr(
        "nullif(id % 200, 7) AS key", "id"
    )
    lookup_rows = [(key, -key) for key in range(0, 300, 9)]
    small_df = make_df(
        large_scale_spark, f"key {kind}, value int", *lookup_rows, (9, 1), (None, 2)
    )
    assert collect_multiset(
        skew.sparse_join(large_df, small_df, ["key"], how)
    ) == collect_multiset(large_df.join(small_df, "key", how))


def test_only_repeated_keys_are_duplicate_candidates(spark):
    df = spark.range(1010, numPartitions=4).selectExpr("nullif(id % 1000, 3) AS key")
    candidates_df, unique_df = sieve.split_duplicate_candidates(df, ["key"])
    assert collect_multiset(candidates_df) == {
        (None if key == 3 else key,): 2 for key in range(10)
    }
    assert collect_multiset(unique_df) == {(key,): 1 for key in range(10, 1000)}


def test_large_and_small_loads_deduplicate_identically(
    spark, large_scale_spark, any_sieve
):
    sales = [
        make_sale(f"S{n % 40}", n % 2 or None, amount=n, line=n) for n in range(50)
    ]
    small_scale_df, large_scale_df = (
        deduplicate_transactions(
            make_feed_df(session, SALES, *sales, sales[20]), FACT_SALES
        )
        for session in (spark, large_scale_spark)
    )
    assert large_scale_df.dtypes == small_scale_df.dtypes
    assert collect_multiset(large_scale_df) == collect_multiset(small_scale_df)


def test_false_positive_rate_is_low_with_twelve_million_keys(spark):
    key_hashes = sieve.hash_keys(spark.range(12_000_000, numPartitions=2), ["id"])
    candidates_df, _ = sieve.split_by_key_hashes(
        spark.range(-100_000, 100), ["id"], key_hashes
    )
    counts = collect_multiset(candidates_df.selectExpr("id >= 0"))
    assert counts[True,] == 100
    assert counts[False,] < 1_000
