"""Shared test data builders and assertion helpers."""

import json
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from starloom.models import SALES_MODEL
from starloom.queries.inputs import (
    CUSTOMER_LINK,
    CUSTOMERS,
    DIM_CUSTOMER,
    FACT_SALES,
    INPUT_SCHEMAS,
    PRODUCTS,
    SALES,
    SALES_COLUMNS,
)
from starloom.session import records_frame
from starloom.storage.tables import Table

NOW = datetime(2026, 3, 20, 12, tzinfo=UTC)
SALES_HEADER = ",".join(SALES_COLUMNS)

# Minimal star schema with one dimension and no data quality rules, for tests that run many loads.
SMALL_FACT = replace(FACT_SALES, links=(CUSTOMER_LINK,), rules=())
SMALL_MODEL = replace(
    SALES_MODEL,
    calendars={},
    dimensions={DIM_CUSTOMER.name: replace(DIM_CUSTOMER, rules=())},
    facts={SMALL_FACT.name: SMALL_FACT},
)


def day(day_number):
    """Return the given day of March 2026; out-of-range values roll over into other months."""
    return (
        None if day_number is None else date(2026, 2, 28) + timedelta(days=day_number)
    )


def make_timestamp(day_number, hour=12):
    return (
        None
        if day_number is None
        else datetime.combine(day(day_number), time(hour), UTC)
    )


def make_df(spark, schema, *rows):
    """Create a DataFrame from row tuples and a schema."""
    columns = spark.createDataFrame([], schema).columns
    return records_frame(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def listed(rows, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def collect_multiset(rows, *columns):
    """Collect a DataFrame as a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(listed(rows, *columns))


def make_sale(
    sales_id,
    order_day,
    customer_id="C1",
    product_id="P1",
    amount=100,
    batch="B1",
    line=1,
):
    return {
        "sales_id": sales_id,
        "order_date": day(order_day),
        "customer_id": customer_id,
        "product_id": product_id,
        "quantity": 1,
        "net_amount": None if amount is None else Decimal(amount),
        "currency": "JPY",
        "source_system": "ERP",
        "batch_id": batch,
        "source_file": f"{batch}-{sales_id}.csv",
        "line_no": line,
        "landed_at": NOW,
    }


def customer(
    customer_id,
    modified_day,
    channel="Retail",
    batch="B1",
    hour=12,
    name="Made-up Mart",
):
    return {
        "customer_id": customer_id,
        "customer_name": name,
        "region": "East",
        "channel": channel,
        "last_modified": make_timestamp(modified_day, hour),
        "batch_id": batch,
        "landed_at": NOW,
    }


def product(product_id, effective_day, status="ACTIVE", batch="B1"):
    return {
        "product_id": product_id,
        "product_name": "Tea",
        "brand": "Leaf",
        "category": "Drinks",
        "status": status,
        "effective_date": day(effective_day),
        "batch_id": batch,
        "landed_at": NOW,
    }


def make_feed_df(spark, dataset, *records):
    return records_frame(spark, records, INPUT_SCHEMAS[dataset.name])


def make_feed_dfs(spark, sales=(), customers=(), products=()):
    """Create the sales, customer and product feed DataFrames, keyed by dataset name."""
    feeds = [(SALES, sales), (CUSTOMERS, customers), (PRODUCTS, products)]
    return {
        dataset.name: make_feed_df(spark, dataset, *records)
        for dataset, records in feeds
    }


def write_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def list_data_files(table):
    """Return the data files in the table's current snapshot."""
    return set(table.read().inputFiles())


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_publish(table_name, skip=0, raises=SimulatedJobFailure):
    """Allow `skip` publishes to matching tables, then fail the job just before the next one."""
    original_publish = Table.publish
    remaining_skips = iter(range(skip))

    def publish_or_fail(table, *staged, **kwargs):
        if (
            staged
            and Path(table.path).match(table_name)
            and next(remaining_skips, None) is None
        ):
            raise SimulatedJobFailure(table.path)
        original_publish(table, *staged, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Table, "publish", publish_or_fail)
        with pytest.raises(raises):
            yield


def capture_spark_events(spark, log_dir, job):
    """Run `job` and return its result and the Spark events logged. `log_dir` must be empty."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    log_conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    spark_context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        result = job()
        spark_context.listenerBus().waitUntilEmpty(60_000)
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    return result, [
        json.loads(line) for line in (log_dir / "job").read_text().splitlines()
    ]
