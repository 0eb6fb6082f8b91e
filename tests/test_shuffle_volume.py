"""No job shuffles the 64-byte hashes of all fact rows, even with broadcast joins disabled."""

import json
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom import Batches, Warehouse
from starloom.operators.bridge import sort_by_member
from starloom.operators.dimensions import build_dimension, merge_dimension
from starloom.operators.facts import build_facts, deduplicate_transactions
from starloom.operators.quality import RuleEvaluator
from starloom.operators.replay import with_repair_batch
from starloom.operators.star import Star, build_coverage_dimensions
from starloom.plans.backfill import backfill_gold
from starloom.plans.facts import needs_rebalance
from starloom.plans.silver import standardize_batches
from starloom.queries.inputs import CUSTOMER_LINK, CUSTOMERS, SALES, filter_batches
from starloom.specs import Rule
from starloom.streaming.gold import stream_fact
from tests.support import (
    SMALL_FACT,
    SMALL_MODEL,
    collect_multiset,
    customer,
    make_feed_df,
    make_df,
    make_sale,
)

HISTORY, RESTATED, ADDED = 20_000, 100, 10_000
FACTS = HISTORY + ADDED
HASH_BYTES = 64


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="module")
def measure(session, tmp_path_factory):
    """Provide a function that runs a job and returns (result, max shuffle bytes of any stage)."""
    jvm = session._jvm
    spark_context = session.sparkContext._jsc.sc()
    event_log_conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    event_log_conf.set("spark.eventLog.rolling.enabled", "false")

    def measure_shuffle(job):
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            event_log_conf,
        )
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            result = job()
            spark_context.listenerBus().waitUntilEmpty(60_000)
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        bytes_by_stage = Counter()
        for event in map(json.loads, (log_dir / "job").read_text().splitlines()):
            if metrics := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
                bytes_by_stage[event["Stage ID"]] += metrics["Shuffle Bytes Written"]
        return result, max(bytes_by_stage.values())

    return measure_shuffle


@pytest.fixture(scope="module")
def sources(session):
    """Synthetic sales for 100 customers. B2 restates a few sales and adds the last 20 customers.

    Of those, only C99 is effective early enough to cover its sales. B2 also backdates a C1 change.
    """
    generated_columns = {
        "sales_id": F.expr(f"'S' || id % {FACTS}"),
        "customer_id": F.expr("'C' || id % 100"),
        "batch_id": F.expr(f"IF(id < {HISTORY}, 'B1', 'B2')"),
        "line_no": F.col("id"),
    }
    template_df = F.broadcast(make_feed_df(session, SALES, make_sale("S", 10)))
    sales_df = session.range(FACTS + RESTATED, numPartitions=2).crossJoin(template_df)
    customers = [
        *(customer(f"C{n}", 1) for n in range(80)),
        *(customer(f"C{n}", 15, batch="B2") for n in range(80, 99)),
        customer("C99", 1, batch="B2"),
        customer("C1", 5, channel="Online", batch="B2"),
    ]
    return {
        SALES.name: sales_df.withColumns(generated_columns)
        .drop("id")
        .localCheckpoint(),
        CUSTOMERS.name: make_feed_df(session, CUSTOMERS, *customers),
    }


def test_backfill_shuffles_source_rows_before_hashing(
    session, sources, measure, tmp_path
):
    warehouse = Warehouse(session, str(tmp_path), SMALL_MODEL)

    def run_backfill():
        backfill_gold(warehouse, sources=sources)
        tables = [
            warehouse.serve("gold", name)
            for name in (SMALL_FACT.name, SMALL_FACT.bridge)
        ]
        repaired_df = with_repair_batch(*tables, SMALL_FACT)
        return dict(repaired_df.groupBy("repaired_batch_id").count().collect())

    repair_counts, shuffle_bytes = measure(run_backfill)
    assert repair_counts == {"B2": 199, None: FACTS - 199}
    assert shuffle_bytes < FACTS * HASH_BYTES


def test_in_memory_star_is_hashed_after_dimension_lookups(sources, measure):
    pending_count, shuffle_bytes = measure(
        lambda: Star.first_load(SMALL_FACT, sources, "L").bridge.count()
    )
    assert pending_count == FACTS * 19 // 100
    assert shuffle_bytes < FACTS * HASH_BYTES / 2


def test_load_spanning_many_months_needs_rebalance(sources):
    sales_df = sources[SALES.name]
    multi_year_df = sales_df.withColumn(
        "order_date", F.expr("date_sub(order_date, int(line_no % 2000))")
    )
    assert needs_rebalance(multi_year_df, SMALL_FACT) and not needs_rebalance(
        sales_df, SMALL_FACT
    )


def test_deduplication_does_not_shuffle_unique_transactions(sources, measure):
    latest_df = deduplicate_transactions(sources[SALES.name], SMALL_FACT)
    totals, shuffle_bytes = measure(
        latest_df.agg(F.sum("quantity"), F.sum("deliveries")).first
    )
    assert totals == (FACTS, FACTS + RESTATED)
    assert shuffle_bytes < FACTS * 12


@pytest.fixture
def packing(session):
    """Enable broadcasts, with a threshold too low for Spark to auto-broadcast any table."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_in_memory_dimension_is_hashed_after_shuffles(session, measure):
    template_df = F.broadcast(make_feed_df(session, CUSTOMERS, customer("C", 1)))
    generated_columns = dict.fromkeys(
        ("customer_id", "customer_name"), F.expr("'C' || id")
    )
    customers_df = (
        session.range(ADDED, numPartitions=2)
        .crossJoin(template_df)
        .withColumns(generated_columns)
    )
    dimension_df, shuffle_bytes = measure(
        lambda: build_dimension(customers_df, SMALL_FACT.links[0].dimension)
    )
    assert dimension_df.select("attribute_hash").distinct().count() == ADDED + 1
    assert shuffle_bytes < ADDED * HASH_BYTES


def test_finds_unresolved_facts_without_shuffling_fact_rows(sources, measure, packing):
    dimensions = build_coverage_dimensions(sources, SMALL_FACT.links)
    facts_df = build_facts(sources[SALES.name], dimensions, SMALL_FACT)
    unresolved_df, shuffle_bytes = measure(
        facts_df.filter("needs_resolution").localCheckpoint
    )
    assert unresolved_df.count() == FACTS * 19 // 100
    assert shuffle_bytes < FACTS * 12


def test_interleaved_batches_write_few_silver_files_without_shuffle(
    session, sources, measure, tmp_path
):
    warehouse = Warehouse(session, str(tmp_path), SMALL_MODEL)
    interleaved_df = sources[SALES.name].withColumn(
        "batch_id", F.expr("'B' || line_no % 35")
    )
    landed_df = interleaved_df.repartition(8).localCheckpoint()
    _, shuffle_bytes = measure(
        lambda: standardize_batches(warehouse, SALES, landed=landed_df)
    )
    silver_df = warehouse.table("silver", SALES.name).read()
    assert collect_multiset(silver_df, "batch_id", "line_no") == collect_multiset(
        landed_df, "batch_id", "line_no"
    )
    assert len(silver_df.inputFiles()) <= 35 * 4
    assert shuffle_bytes < FACTS


@pytest.fixture
def second_load(sources, measure, packing):
    """Return an in-memory star after both batches and the second load's max stage shuffle bytes."""
    star = Star.first_load(
        SMALL_FACT, filter_batches(sources, Batches.named("B1")), "L1"
    )
    return measure(
        lambda: star.load(filter_batches(sources, Batches.named("B2")), "L2")
    )


def test_reading_unresolved_facts_does_not_shuffle_entire_incremental_load(
    second_load, measure
):
    unresolved_count, shuffle_bytes = measure(
        second_load[0].fact.filter("needs_resolution").count
    )
    assert unresolved_count == 5899
    assert shuffle_bytes < unresolved_count * HASH_BYTES


def test_in_memory_bridge_update_does_not_shuffle_entire_incremental_load(second_load):
    star, shuffle_bytes = second_load
    assert star.bridge.count() == 5899
    assert shuffle_bytes < ADDED * HASH_BYTES


def test_valid_foreign_keys_are_not_shuffled(session, measure):
    rule = Rule(
        "referential_integrity", column="key", ref_table="parent", ref_column="id"
    )
    keys_df = session.range(FACTS * 4, numPartitions=12).selectExpr(
        f"id % {ADDED} AS key"
    )
    edge_case_keys = [(key,) for key in (None, -1, -64, -65, 2**40, 2**40 + 1, ADDED)]
    child_df = keys_df.union(make_df(session, "key long", *edge_case_keys))
    parent_df = session.range(1, ADDED).union(
        make_df(session, "id long", (-64,), (2**40,), (None,))
    )
    (result,), shuffle_bytes = measure(
        RuleEvaluator(child_df, [rule], {"parent": parent_df}).judge
    )
    assert (result.rows_checked, result.rows_failed) == (FACTS * 4 + 7, 12 + 3)
    assert shuffle_bytes < ADDED * 24


def test_bridge_sort_shuffles_hashes_at_half_size(session, measure):
    hashes_df = session.range(ADDED).selectExpr("sha2(string(id), 256) AS hash")
    # Synthetic values that are not lowercase hex digests.
    invalid_hashes_df = make_df(
        session, "hash string", (None,), ("",), ("x" * 32,), ("AB" * 32,), ("ab",)
    )
    bridge_df = hashes_df.union(invalid_hashes_df).selectExpr(
        "sha2(coalesce(hash, 'none'), 256) AS resolution_hash",
        "hash AS transaction_hash",
        "'customer' AS dimension_name",
        "left(hash, 1) AS natural_key",
    )
    sorted_rows, shuffle_bytes = measure(lambda: sort_by_member(bridge_df).collect())
    assert sorted_rows == bridge_df.orderBy("natural_key", "resolution_hash").collect()
    assert shuffle_bytes < ADDED * 1.5 * HASH_BYTES


def test_incremental_load_does_not_shuffle_unaffected_bridge_entries(second_load):
    star, shuffle_bytes = second_load
    first_load_count = star.bridge.filter("batch_id = 'L1'").count()
    assert first_load_count == HISTORY // 5 - 1
    assert shuffle_bytes < first_load_count * HASH_BYTES / 2


def test_dimension_merge_shuffles_stored_hashes_at_half_size(session, measure):
    spec = CUSTOMER_LINK.dimension
    template_df = F.broadcast(make_feed_df(session, CUSTOMERS, customer("C", 1)))
    generated_columns = dict.fromkeys(
        ("customer_id", "customer_name"), F.expr("'C' || id")
    )
    customers_df = (
        session.range(ADDED, numPartitions=2)
        .crossJoin(template_df)
        .withColumns(generated_columns)
    )
    stored_df = build_dimension(customers_df, spec).localCheckpoint()
    updates_df = make_feed_df(
        session, CUSTOMERS, customer("C1", 5, channel="Online", batch="B2")
    )
    merge = partial(merge_dimension, stored_df, updates_df, spec)
    hashes, shuffle_bytes = measure(lambda: collect_multiset(merge(), "attribute_hash"))
    assert (
        hashes > collect_multiset(stored_df, "attribute_hash")
        and hashes.total() == ADDED + 2
    )
    assert shuffle_bytes < ADDED * HASH_BYTES
