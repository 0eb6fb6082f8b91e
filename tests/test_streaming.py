"""Streaming matches batch results regardless of micro-batch boundaries, ordering and restarts.

Each edge-case table has its rows randomly split across three files. Delivering the files one
at a time simulates out-of-order arrival.
"""

import shutil
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starloom import Warehouse
from starloom.operators.standardize import silver_rows
from starloom.plans.silver import roll_back_batch, standardize_batches
from starloom.queries import streams
from starloom.queries.inputs import (
    CUSTOMERS,
    DIM_CUSTOMER,
    SALES,
    stream_table,
    table_path,
)
from starloom.queries.late_arrivals import PENDING_BRIDGE_ENTRIES_SQL
from starloom.streaming import gold, monitors
from starloom.streaming.silver import stream_files_to_silver
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.support import (
    SALES_HEADER,
    SMALL_MODEL,
    customer,
    make_feed_df,
    listed,
    make_sale,
    stopping_before_publish,
    write_file,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def deliver(odd_dir, inbox):
    def copy_part(table_name, part):
        table_dir = inbox / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        shutil.copy(odd_dir / table_dir.name / f"{part}.parquet", table_dir)

    return copy_part


@pytest.fixture
def run_in_parts(deliver):
    """Stream a table in three parts, injecting one failure before the second part is published."""

    def run(table_name, start_query, failing_table):
        for part in range(3):
            deliver(table_name, part)
            if part == 1:
                with stopping_before_publish(
                    failing_table, raises=StreamingQueryException
                ):
                    start_query().awaitTermination()
            else:
                start_query().awaitTermination()

    return run


def make_silver_stream(spark, inbox, dataset):
    return silver_rows(stream_table(spark, inbox, dataset.name), dataset)


def assert_shared_columns_match(rows, expected_sql, data_dir):
    shared_columns = [
        name
        for name in connect_duckdb(data_dir).sql(expected_sql).columns
        if name in rows.columns
    ]
    projected_sql = f"SELECT {', '.join(shared_columns)} FROM ({expected_sql})"
    assert_matches_sql(rows.select(shared_columns).toArrow(), projected_sql, data_dir)


def test_dimension_history_matches_batch(
    spark, warehouse, inbox, odd_dir, run_in_parts
):
    def start_query():
        return gold.stream_dimension_history(
            warehouse, DIM_CUSTOMER, make_silver_stream(spark, inbox, CUSTOMERS)
        )

    run_in_parts(CUSTOMERS.name, start_query, "*_history")
    history_df = gold.get_history_table(warehouse, DIM_CUSTOMER).read()
    assert_shared_columns_match(
        history_df, streams.STREAM_CUSTOMER_HISTORY_SQL, odd_dir
    )


def test_hourly_counts_match_batch(spark, warehouse, inbox, odd_dir, run_in_parts):
    def start_query():
        sales_stream = stream_table(spark, inbox, SALES.name)
        conditions = {"negative_amounts": F.col("net_amount") < 0}
        return monitors.stream_hourly_counts(
            warehouse, SALES.name, sales_stream, conditions
        )

    run_in_parts(SALES.name, start_query, "*_by_hour")
    counts_df = monitors.get_hourly_counts_table(warehouse, SALES.name).read()
    assert_shared_columns_match(counts_df, streams.STREAM_QUALITY_MONITOR_SQL, odd_dir)


def test_checks_join_to_runs_regardless_of_arrival_order(
    spark, warehouse, inbox, odd_dir, deliver
):
    def run_stream():
        log_streams = [
            stream_table(spark, inbox, table_name) for table_name in log_tables
        ]
        monitors.stream_failed_checks(warehouse, *log_streams).awaitTermination()

    log_tables = ("dq_check_log", "run_log")
    unmatched_sql = """SELECT check_id FROM dq_check_log ANTI JOIN run_log USING (run_id)
        WHERE check_status = 'FAILED' AND severity = 'error'"""
    for part in range(3):
        for table_name in log_tables:
            deliver(table_name, part)
        if part == 1:
            with stopping_before_publish(
                "waiting_checks", raises=StreamingQueryException
            ):
                run_stream()
        run_stream()
        unmatched_df = monitors.waiting_checks(warehouse).read().select("check_id")
        assert_matches_sql(unmatched_df.toArrow(), unmatched_sql, inbox)
    matched_checks = monitors.read_failed_checks(warehouse).toArrow()
    assert_matches_sql(matched_checks, streams.STREAM_DQ_ALERTS_SQL, odd_dir)


def test_each_file_is_standardized_exactly_once(warehouse, inbox):
    def run_stream():
        stream_files_to_silver(warehouse, SALES, str(inbox)).awaitTermination()

    write_file(inbox / "a 1.csv", SALES_HEADER, "S1,,C1,P1", "S1,,C1,P1", "S2,,,P1")
    write_file(inbox / "empty.csv", SALES_HEADER)
    write_file(inbox / "b.csv.tmp", SALES_HEADER, "S9,,C1,P1")
    run_stream()
    write_file(inbox / "b.csv", SALES_HEADER, "S3,,C1,P1")
    with stopping_before_publish("*_error", raises=StreamingQueryException):
        run_stream()
    run_stream()
    silver_df, errors_df = (
        warehouse.serve("silver", name) for name in (SALES.name, SALES.error_table_name)
    )
    assert sorted(listed(silver_df, "sales_id", "batch_id")) == [
        ("S1", "a 1.csv"),
        ("S1", "a 1.csv"),
        ("S3", "b.csv"),
    ]
    assert listed(errors_df, "sales_id") == [("S2",)]
    assert sorted(listed(warehouse.audit.runs.read(), "batch_id", "status")) == [
        ("a 1.csv", "DQ_FAILED"),
        ("b.csv", "FAILED"),
        ("b.csv", "OK"),
        ("empty.csv", "OK"),
    ]


def test_glob_characters_in_filename_cause_no_duplicates_and_subdirectories_are_ignored(
    warehouse, inbox
):
    for name in ("a[1].csv", "b.csv", "archive.csv/c.csv"):
        write_file(inbox / name, SALES_HEADER, "S1,,C1,P1")
    stream_files_to_silver(warehouse, SALES, str(inbox)).awaitTermination()
    silver_df = warehouse.serve("silver", SALES.name)
    assert sorted(listed(silver_df, "batch_id")) == [("a[1].csv",), ("b.csv",)]


def test_late_arriving_dimension_rows_resolve_and_rekey_facts(spark, tmp_path, inbox):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), SMALL_MODEL)

    def append_to_source(dataset, *records):
        df = make_feed_df(spark, dataset, *records)
        df.write.mode("append").parquet(table_path(inbox, dataset.name))

    def run_and_get_customer_keys():
        sources = {
            dataset.name: make_silver_stream(spark, inbox, dataset)
            for dataset in (SALES, CUSTOMERS)
        }
        gold.stream_star_schema(warehouse, sources).awaitTermination()
        return dict(
            listed(warehouse.serve("gold", "fact_sales"), "sales_id", "customer_key")
        )

    append_to_source(SALES, make_sale("S1", 2), make_sale("S2", 9))
    append_to_source(CUSTOMERS)
    assert run_and_get_customer_keys() == {"S1": -1, "S2": -1}
    append_to_source(CUSTOMERS, customer("C1", 1))
    assert run_and_get_customer_keys() == {"S1": 1, "S2": 1}
    append_to_source(CUSTOMERS, customer("C1", 5, "Web", "B2"))
    assert run_and_get_customer_keys() == {"S1": 1, "S2": 2}


def test_star_streamed_in_one_micro_batch_matches_batch_load(spark, odd_dir):
    fact_df = streams.stream_whole_star(spark, str(odd_dir))
    assert_matches_sql(fact_df.toArrow(), streams.STREAM_SILVER_TO_FACT_SQL, odd_dir)
