from dataclasses import replace

from starloom.functions.dates import MAX_DATE
from starloom.operators.bridge import BRIDGE_SCHEMA, repair_outcomes
from starloom.operators.facts import deduplicate_transactions, temporal_lookup
from starloom.operators.merge import (
    drop_superseded,
    insert_if_absent,
    latest_by_key,
    upsert_by_key,
)
from starloom.operators.star import Star
from starloom.queries.inputs import CUSTOMER_LINK, DIM_CUSTOMER, FACT_SALES, SALES
from starloom.session import records_frame
from starloom.specs import DimensionLink
from tests.support import (
    collect_multiset,
    customer,
    day,
    make_feed_df,
    make_feed_dfs,
    make_df,
    make_timestamp,
    listed,
    product,
    make_sale,
)


def test_merge_strategies_resolve_key_conflicts(spark):
    target_df = make_df(spark, "key int, n int", (1, 5), (2, 5), (3, 5))
    source_df = make_df(spark, "key int, n int", (1, 4), (2, 5), (4, 1))
    assert dict(listed(upsert_by_key(target_df, source_df, "key"))) == {
        1: 4,
        2: 5,
        3: 5,
        4: 1,
    }
    assert dict(listed(insert_if_absent(target_df, source_df, "key"))) == {
        1: 5,
        2: 5,
        3: 5,
        4: 1,
    }
    assert dict(listed(drop_superseded(source_df, target_df, "key", ["n"]))) == {
        2: 5,
        4: 1,
    }


def test_tie_breaking_is_independent_of_partitioning(spark):
    df = make_df(
        spark, "key int, n int, text string", *[(1, 1, text) for text in "bdac"]
    )
    for num_partitions in (1, 3):
        assert listed(
            latest_by_key(df.repartition(num_partitions), ["key"], ["n"])
        ) == [(1, 1, "d")]


def test_deduplication_keeps_entire_latest_record_including_nulls(spark):
    latest_sale = make_sale("S1", 5, "C2", amount=None, batch="B2", line=10)
    sales_df = make_feed_df(
        spark,
        SALES,
        latest_sale,
        make_sale("S1", 5, batch="B2", line=9),
        make_sale("S1", 5, line=99),
        latest_sale,
    )
    deduplicated_df = deduplicate_transactions(sales_df, FACT_SALES)
    assert listed(deduplicated_df, "customer_id", "net_amount", "deliveries") == [
        ("C2", None, 4)
    ]


def test_temporal_lookup_has_inclusive_bounds_and_never_matches_unknown_member(spark):
    schema = (
        "customer_key long, customer_id string, effective_from date, effective_to date"
    )
    versions = [(1, "C1", day(2), day(4)), (2, "C1", day(6), MAX_DATE)]
    dimension_df = make_df(spark, schema, *versions, (-1, "UNKNOWN", day(0), MAX_DATE))
    expected = {("C1", 1): -1, ("C1", 2): 1, ("C1", 4): 1, ("C1", 5): -1, ("C1", 6): 2}
    expected |= {("C1", None): -1, ("c1", 3): -1, (None, 3): -1, ("UNKNOWN", 3): -1}
    fact_rows = [
        (key, day_number, make_timestamp(day_number, hour=23))
        for key, day_number in expected
    ]
    fact_df = make_df(spark, "who string, n int, at timestamp", *fact_rows)
    result_df = temporal_lookup(fact_df, dimension_df, DIM_CUSTOMER, "who", "at")
    assert collect_multiset(result_df, "who", "n", "customer_key") == {
        (*k, v): 1 for k, v in expected.items()
    }


def test_repair_handles_late_arriving_dimensions_and_restated_facts(spark):
    initial_feeds = make_feed_dfs(
        spark,
        [
            make_sale("both late", 5, "late", "late"),
            make_sale("half", 5, "late", "never"),
            make_sale("too early", 1, "late"),
            make_sale("moved", 5, "late"),
            make_sale("resent", 5, "never"),
            make_sale("no key", 5, None),
        ],
        products=[product("P1", 1)],
    )
    incremental_feeds = make_feed_dfs(
        spark,
        [
            make_sale("moved", 5, "other", batch="B2"),
            make_sale("resent", 5, "never", batch="B2"),
        ],
        [customer("late", 3, batch="B2")],
        [product("late", 5, batch="B2")],
    )
    star = (
        Star.first_load(FACT_SALES, initial_feeds, "L1")
        .load(incremental_feeds, "L2")
        .repair()
    )
    fact_rows = listed(
        star.fact, "sales_id", "customer_key", "product_key", "needs_resolution"
    )
    assert len(fact_rows) == 6
    assert set(fact_rows) == {
        ("both late", 1, 2, False),
        ("half", 1, -1, True),
        ("too early", -1, 1, True),
        ("moved", -1, 1, True),
        ("resent", -1, 1, True),
        ("no key", -1, 1, True),
    }
    pending_df = star.bridge.filter("resolution_status = 'PENDING'")
    assert set(listed(pending_df, "transaction_id", "natural_key", "batch_id")) == {
        ("half", "never", "L1"),
        ("too early", "late", "L1"),
        ("moved", "other", "L2"),
        ("resent", "never", "L1"),
        ("no key", None, "L1"),
    }
    rerun = star.repair()
    assert (collect_multiset(rerun.fact), collect_multiset(rerun.bridge)) == (
        collect_multiset(star.fact),
        collect_multiset(star.bridge),
    )


def test_supports_role_playing_dimension(spark):
    payer_link = DimensionLink("payer", DIM_CUSTOMER, "product_id", key="payer_key")
    spec = replace(FACT_SALES, links=(CUSTOMER_LINK, payer_link))
    initial_feeds = make_feed_dfs(
        spark, [make_sale("S1", 5, "C1", "C2")], [customer("C1", 1)]
    )
    star = Star.first_load(spec, initial_feeds, "L1")
    star = star.load(make_feed_dfs(spark, customers=[customer("C2", 1)]), "L2").repair()
    assert listed(star.fact, "customer_key", "payer_key", "needs_resolution") == [
        (1, 2, False)
    ]


def test_repair_outcomes_include_every_dimension_link(spark):
    entry = {"dimension_name": "customer", "resolution_status": "PENDING"}
    pending_df = records_frame(spark, [entry], BRIDGE_SCHEMA)
    outcomes_df = repair_outcomes(pending_df, pending_df.limit(0), FACT_SALES)
    assert sorted(listed(outcomes_df)) == [
        ("customer", 1, 0, 1, "UNRESOLVABLE"),
        ("product", 0, 0, 0, "NOTHING_TO_DO"),
    ]
