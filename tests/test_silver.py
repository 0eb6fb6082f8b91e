from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from starloom import ALL_BATCHES, Batches, Warehouse
from starloom.plans import silver
from starloom.queries.inputs import CUSTOMERS, PRODUCTS, SALES
from starloom.specs import ConfigError, Model, Rule
from tests.support import (
    NOW,
    SALES_HEADER,
    collect_multiset,
    customer,
    list_data_files,
    make_feed_df,
    listed,
    product,
    make_sale,
    write_file,
)

SALES_ROWS = [
    make_sale(" S1 ", 1, amount=-5),
    make_sale("S2", 1, batch="B2"),
    make_sale("S3", 1, None, None, batch="B2"),
]


def load(warehouse, *rows, batches=ALL_BATCHES):
    dataset = warehouse.model.datasets[SALES.name]
    landed_df = make_feed_df(warehouse.spark, SALES, *rows)
    return sorted(
        silver.standardize_batches(
            warehouse, dataset, batches, landed_df
        ).batches.collect()
    )


def with_dataset_settings(warehouse, **settings):
    datasets = {**warehouse.model.datasets, SALES.name: replace(SALES, **settings)}
    return Warehouse(
        warehouse.spark, warehouse.root, Model(datasets), clock=lambda: NOW
    )


def read_sales_ids(warehouse, layer, table_name=SALES.name):
    return sorted(
        sales_id
        for (sales_id,) in listed(warehouse.serve(layer, table_name), "sales_id")
    )


def test_each_batch_is_counted_validated_and_logged_separately(warehouse):
    runs = load(warehouse, *SALES_ROWS)
    assert read_sales_ids(warehouse, "bronze") == [" S1 ", "S2", "S3"]
    assert read_sales_ids(warehouse, "silver") == ["S1", "S2"]
    assert read_sales_ids(warehouse, "silver", SALES.error_table_name) == ["S3", "S3"]
    assert [run.details["error_rows"] for run in runs] == [0, 2]

    run_log_df = warehouse.audit.runs.read()
    columns = ("batch_id", "status", "rows_read", "rows_written", "rows_rejected")
    assert sorted(listed(run_log_df, *columns)) == [
        ("B1", "OK", 1, 1, 0),
        ("B2", "DQ_FAILED", 2, 1, 1),
    ]
    checks_df = warehouse.audit.checks.read().join(run_log_df, ["run_id", "batch_id"])
    assert checks_df.count() == 14
    assert sorted(
        listed(checks_df.filter("check_status <> 'PASSED'"), "batch_id", "check_name")
    ) == [
        ("B1", "not_negative.net_amount"),
        ("B2", "not_null.customer_id"),
        ("B2", "not_null.product_id"),
    ]


def test_rerun_overwrites_batch_and_bronze_keeps_only_latest_run(warehouse):
    def snapshot_silver():
        return [
            collect_multiset(warehouse.serve("silver", name))
            for name in (SALES.name, SALES.error_table_name)
        ]

    load(warehouse, *SALES_ROWS)
    before = snapshot_silver()
    load(warehouse, *SALES_ROWS, batches=Batches.named("B2"))
    assert snapshot_silver() == before
    assert read_sales_ids(warehouse, "bronze") == ["S2", "S3"]

    load(warehouse, make_sale("S1", 1, None), make_sale("S3", 1, batch="B2"))
    assert read_sales_ids(warehouse, "silver") == ["S3"]
    assert read_sales_ids(warehouse, "silver", SALES.error_table_name) == ["S1"]


def test_respects_write_modes_and_keep_rejected(warehouse):
    warehouse = with_dataset_settings(
        warehouse, bronze_mode="append", silver_mode="overwrite", keep_rejected=True
    )
    load(warehouse, SALES_ROWS[0])
    [run] = load(warehouse, *SALES_ROWS[1:])
    assert read_sales_ids(warehouse, "bronze") == [" S1 ", "S2", "S3"]
    assert read_sales_ids(warehouse, "silver") == ["S2", "S3"]
    assert [check.status for check in run.checks[:2]] == ["PASSED", "PASSED"]


def test_each_file_is_a_batch_even_when_empty(warehouse, tmp_path):
    write_file(tmp_path / "in" / "a.csv", SALES_HEADER, "S1,2026-03-01,C1,P1")
    write_file(tmp_path / "in" / "b.csv", SALES_HEADER)
    run = silver.standardize_files(warehouse, SALES, str(tmp_path / "in"))
    assert sorted(listed(run.batches, "batch_id", "rows_written")) == [
        ("a.csv", 1),
        ("b.csv", 0),
    ]


def test_many_files_are_validated_and_logged_without_collecting_to_driver(
    spark, warehouse, tmp_path, monkeypatch
):
    for i in range(1_000):
        line = f"S{i},2026-03-01,{'C1' if i % 10 else ''},P1"
        write_file(tmp_path / "in" / f"{i}.csv", SALES_HEADER, line)
    dataframe_cls = type(spark.range(0))
    collected = []
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    run = silver.standardize_files(warehouse, SALES, str(tmp_path / "in"))
    assert sum(map(len, collected)) < 10
    totals = (run.status, run.rows_read, run.rows_written, run.rows_rejected)
    assert totals == ("DQ_FAILED", 1_000, 900, 100)
    assert run.details == {"batches": 1_000, "failed_batches": 100}

    run_log_df = warehouse.audit.runs.read()
    assert collect_multiset(run_log_df, "status", "rows_written") == {
        ("OK", 1): 900,
        ("DQ_FAILED", 0): 100,
    }
    checks_df = (
        warehouse.audit.checks.read()
        .join(run_log_df, "run_id")
        .dropDuplicates(["check_id"])
    )
    assert collect_multiset(checks_df, "check_status") == {
        ("PASSED",): 6_900,
        ("FAILED",): 100,
    }


def test_load_without_batches_is_logged_as_skipped(spark, warehouse):
    run = silver.standardize_batches(
        warehouse, SALES, landed=make_feed_df(spark, SALES)
    )
    assert listed(warehouse.audit.runs.read(), "run_id", "status") == [
        (run.run_id, "SKIPPED")
    ]


def test_silver_rule_can_reference_another_silver_table(spark, warehouse):
    rule = Rule(
        "referential_integrity",
        "customer_id",
        ref_table=CUSTOMERS.name,
        ref_column="customer_id",
    )
    warehouse = with_dataset_settings(warehouse, rules=(rule,))
    customers_df = make_feed_df(spark, CUSTOMERS, customer("C1", 1))
    silver.standardize_batches(warehouse, CUSTOMERS, landed=customers_df)
    runs = load(warehouse, make_sale("S1", 1), make_sale("S2", 1, "C9", batch="B2"))
    assert [run.checks[0].status for run in runs] == ["PASSED", "WARNING"]


def test_failed_load_is_logged_and_leaves_silver_unchanged(warehouse):
    warehouse = with_dataset_settings(warehouse, required=("net_amount",))
    load(warehouse, make_sale("S1", 1))
    with pytest.raises(PySparkException, match="required column 'net_amount'"):
        load(warehouse, make_sale("S2", 1, amount=None))
    assert read_sales_ids(warehouse, "silver") == ["S1"]
    failed_run = warehouse.audit.runs.read().filter("status = 'FAILED'").first()
    assert failed_run.batch_id == "B1" and "net_amount" in failed_run.error_message
    checks_df = warehouse.audit.checks.read().filter(f"run_id = '{failed_run.run_id}'")
    assert collect_multiset(checks_df, "check_status") == {
        ("SKIPPED",): len(SALES.rules)
    }


def test_dataset_failure_does_not_block_other_datasets(spark, warehouse):
    landed_dfs = {
        CUSTOMERS.name: make_feed_df(spark, CUSTOMERS).drop("region"),
        PRODUCTS.name: make_feed_df(spark, PRODUCTS, product("P1", 1)),
    }
    with pytest.raises(ConfigError, match="lack region"):
        silver.standardize_datasets(warehouse, landed_dfs)
    assert sorted(listed(warehouse.audit.runs.read(), "target_object", "status")) == [
        ("silver.customer_master", "FAILED"),
        ("silver.product_master", "OK"),
    ]


def test_audit_log_failure_does_not_fail_load(warehouse, tmp_path, caplog):
    write_file(
        tmp_path / "warehouse" / "audit", "a file where the logs' folder should be"
    )
    [run] = load(warehouse, make_sale("S1", 1))
    assert (run.status, read_sales_ids(warehouse, "silver")) == ("OK", ["S1"])
    assert "could not log" in caplog.text


def test_rollback_leaves_other_batches_unchanged(warehouse):
    warehouse = with_dataset_settings(warehouse, bronze_mode="append")
    load(warehouse, *SALES_ROWS)
    table = warehouse.table("silver", SALES.name)
    other_batch_files = {
        path for path in list_data_files(table) if "batch_id=B1" in path
    }
    assert silver.roll_back_batch(warehouse, SALES, "B2").status == "OK"
    assert silver.roll_back_batch(warehouse, SALES, "B2").status == "SKIPPED"
    assert list_data_files(table) == other_batch_files
    assert read_sales_ids(warehouse, "bronze") == [" S1 "]
    assert read_sales_ids(warehouse, "silver", SALES.error_table_name) == []
