"""Verify that large-scale operators match baseline results and produce the expected plans."""

import re
from bisect import bisect_right
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom import Batches
from starloom.operators import skew
from starloom.operators.asof import join_as_of
from starloom.operators.facts import build_facts, deduplicate_transactions
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.quality import RuleEvaluator
from starloom.operators.star import build_coverage_dimensions
from starloom.queries.inputs import (
    FACT_SALES,
    SALES,
    read_clean_feeds,
    read_clean_rows,
    read_table,
)
from starloom.specs import Rule
from tests.support import collect_multiset, make_df, listed, get_physical_plan


def make_skewed_df(spark, num_rows=600):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 97 END AS key"
    )
    return spark.range(num_rows, numPartitions=12).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(large_scale_spark, how):
    skewed_df = make_skewed_df(large_scale_spark)
    lookup_df = make_df(
        large_scale_spark, "key long, floor long", (0, 0), (0, 300), (5, 0), (None, 0)
    )
    expected_df = skewed_df.join(
        lookup_df,
        (skewed_df.key == lookup_df.key) & (skewed_df.id >= lookup_df.floor),
        how,
    ).drop(lookup_df.key)
    assert collect_multiset(
        skew.skew_join(skewed_df, lookup_df, ["key"], how, F.expr("id >= floor"))
    ) == collect_multiset(expected_df)


def test_skew_join_spreads_hot_keys_across_partitions(large_scale_spark):
    lookup_df = large_scale_spark.range(97).withColumnRenamed("id", "key")
    joined_df = skew.skew_join(
        make_skewed_df(large_scale_spark), lookup_df, ["key"], "left"
    )
    key_partitions = collect_multiset(joined_df, "key", F.spark_partition_id())
    for hot_key in (0, None):
        assert (
            len(
                [partition_id for key, partition_id in key_partitions if key == hot_key]
            )
            > 1
        )


def test_skew_join_broadcasts_small_table_without_shuffle(spark):
    lookup_df = make_df(spark, "key long", (0,))
    plan = get_physical_plan(
        skew.skew_join(make_skewed_df(spark), lookup_df, ["key"], "left")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_summary_is_broadcast_only_below_size_threshold(
    large_scale_spark, monkeypatch, limit, join
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    skewed_df = make_skewed_df(large_scale_spark)
    joined_df = skew.join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert re.search(r"\w+Join", get_physical_plan(joined_df))[0] == join
    assert joined_df.count() == 500


@pytest.mark.parametrize(("reach", "stretch"), [(1, 1), (1, 50), (7, 10), (7, 90)])
def test_chunked_lookback_matches_single_window_per_group(spark, reach, stretch):
    def sum_preceding_rows(window):
        return F.sum("id").over(window.rowsBetween(-reach, -1))

    df = make_skewed_df(spark)
    chunk_id = F.expr(f"id div {stretch}")
    chunked_df = skew.with_lookback_window(
        df, "total", sum_preceding_rows, ["key"], ["id"], chunk_id, reach
    )
    group_window = Window.partitionBy("key").orderBy("id")
    assert collect_multiset(chunked_df) == collect_multiset(
        df.withColumn("total", sum_preceding_rows(group_window))
    )


def test_as_of_join_matches_binary_search_across_blocks(large_scale_spark):
    starts_by_key = {0: list(range(7, 500, 3)), 5: [300], 8: list(range(100, 133))}
    records = [
        (key, start, -start)
        for key, starts in starts_by_key.items()
        for start in starts
    ]
    versions_df = make_df(
        large_scale_spark, "member int, start long, value long", *records
    )
    df = make_skewed_df(large_scale_spark)
    joined_df = join_as_of(
        df, versions_df, "key", lambda start: start <= F.col("id"), "found"
    )

    def find_expected_value(time, key):
        index = bisect_right(starts_by_key.get(key, []), time)
        return -starts_by_key[key][index - 1] if index else None

    assert collect_multiset(joined_df) == {
        (time, key, find_expected_value(time, key)): 1 for time, key in listed(df)
    }


def test_as_of_join_filters_history_before_shuffle_for_small_load(spark):
    versions_df = spark.range(10**6).selectExpr(
        "id div 4 AS member", "id % 4 AS start", "id AS value"
    )
    df = make_df(spark, "key long, time long", (5, 2), (5, 9), (-1, 0), (None, 0))
    joined_df = join_as_of(
        df, versions_df, "key", lambda start: start <= F.col("time"), "found", df
    )
    plan = get_physical_plan(joined_df)
    assert plan.index("hashpartitioning(member") < plan.index("LeftSemi, BuildRight")
    assert collect_multiset(joined_df, "key", "found") == {
        (5, 22): 1,
        (5, 23): 1,
        (-1, None): 1,
        (None, None): 1,
    }


def test_surrogate_keys_are_contiguous_across_partitions(large_scale_spark):
    df = large_scale_spark.range(1000, numPartitions=7).selectExpr(
        "id * 7919 % 1000 AS n"
    )
    keyed_df = assign_surrogate_keys(df, "key", ["n"], after=40)
    assert sorted(listed(keyed_df)) == [(n, n + 41) for n in range(1000)]
    assert len(collect_multiset(keyed_df, F.spark_partition_id())) == 3
    assert assign_surrogate_keys(df.limit(0), "key", ["n"]).count() == 0


def test_fact_row_and_key_rules_share_one_scan(spark, data_root):
    sales_df = read_table(spark, data_root / "sf0.001", SALES.name)
    rules = [*SALES.rules, Rule("duplicate_key", "sales_id")]
    for column in ("customer_id", "product_id"):
        rules.append(
            Rule("referential_integrity", column, ref_table="known", ref_column="id")
        )
    reference_df = spark.range(3).selectExpr("string(id) AS id")
    assert (
        get_physical_plan(
            RuleEvaluator(sales_df, rules, {"known": reference_df}).counts()
        ).count("FileScan")
        == 1
    )


def test_all_row_rules_share_one_scan(spark, data_root):
    sales_df = read_table(spark, data_root / "sf0.001", SALES.name)
    plan = get_physical_plan(RuleEvaluator(sales_df, SALES.rules).counts(["batch_id"]))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_deduplication_partially_aggregates_before_single_shuffle(spark, data_root):
    sales_df = read_clean_rows(spark, data_root / "sf0.001", SALES)
    plan = get_physical_plan(
        deduplicate_transactions(sales_df, replace(FACT_SALES, measures=()))
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")
    assert "net_amount" not in plan


def test_batch_filter_is_pushed_down_to_scan(spark, data_root):
    sales_df = Batches(after="B").select(
        read_table(spark, data_root / "sf0.001", SALES.name)
    )
    assert "GreaterThan(batch_id,B)" in get_physical_plan(sales_df)


def test_large_fact_load_avoids_nested_loop_joins_and_python_udfs(
    large_scale_spark, data_root
):
    sources = read_clean_feeds(large_scale_spark, data_root / "sf0.001")
    dimensions = build_coverage_dimensions(sources, FACT_SALES.links)
    plan = get_physical_plan(build_facts(sources[SALES.name], dimensions, FACT_SALES))
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)
