"""Queries that load fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models import ORDERS_MODEL
from starloom.operators.facts import fact_columns, deduplicate_transactions
from starloom.operators.standardize import silver_rows
from starloom.plans.facts import load_fact
from starloom.plans.refresh import load_dimensions
from starloom.plans.rollback import roll_back_facts
from starloom.plans.warehouse import Warehouse
from starloom.queries.inputs import (
    BAD_BATCH,
    FACT_SALES,
    FULL_LOAD,
    ONE_FULL_LOAD,
    SALES,
    SALES_COLUMNS,
    TWO_LOADS,
    Loads,
    read_clean_feeds,
    read_clean_rows,
    new_warehouse,
    table_path,
)
from starloom.queries.shared_sql import (
    TWO_LOADS_CTES,
    FACT_COLUMNS,
    ONE_LOAD_CTES,
    SALES_CTES,
)
from starloom.sources.files import scan_files


def build_loaded_warehouse(
    spark: SparkSession, data_dir: str, loads: Loads = ONE_FULL_LOAD
) -> Warehouse:
    """Create a warehouse and run `loads` for its dimensions and sales fact, without repair."""
    warehouse = new_warehouse(spark)
    sources = read_clean_feeds(spark, data_dir)
    for load_id, batches in loads.items():
        load_dimensions(warehouse, load_id, batches, sources)
        load_fact(warehouse, FACT_SALES, load_id, batches, sources)
    return warehouse


def read_sales_fact(warehouse: Warehouse, *extra_cols: str) -> DataFrame:
    """Read the sales fact, omitting metadata columns other than `extra_cols`."""
    return warehouse.serve("gold", FACT_SALES.name).selectExpr(
        *fact_columns(FACT_SALES), *extra_cols
    )


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each transaction and the number of times it was received."""
    latest_df = deduplicate_transactions(
        read_clean_rows(spark, data_dir, SALES), FACT_SALES
    )
    return latest_df.select(
        "transaction_hash", *SALES_COLUMNS, "batch_id", "deliveries"
    )


DEDUPE_TRANSACTIONS_SQL = f"""
WITH {SALES_CTES}
SELECT transaction_hash, {", ".join(SALES_COLUMNS)}, batch_id, deliveries FROM latest_sales
"""


def load_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact after a full load, with surrogate keys as of each order date."""
    return read_sales_fact(build_loaded_warehouse(spark, data_dir))


LOAD_SALES_FACT_SQL = f"{ONE_LOAD_CTES} SELECT {FACT_COLUMNS} FROM loaded_fact"


def upsert_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact after loading history and upserting later batches, without repair."""
    return read_sales_fact(
        build_loaded_warehouse(spark, data_dir, TWO_LOADS), "fact_batch_id"
    )


UPSERT_SALES_FACT_SQL = (
    f"{TWO_LOADS_CTES} SELECT {FACT_COLUMNS}, fact_batch_id FROM loaded_fact"
)


def rollback_sales_fact(
    spark: SparkSession, data_dir: str, batch_id: str = BAD_BATCH
) -> DataFrame:
    """Roll back a bad batch and return the sales fact with the earlier records restored."""
    warehouse = build_loaded_warehouse(spark, data_dir)
    roll_back_facts(warehouse, FACT_SALES, batch_id, read_clean_feeds(spark, data_dir))
    return read_sales_fact(warehouse)


ROLLBACK_SALES_FACT_SQL = f"""
WITH good_sales AS (SELECT * FROM sales_transactions WHERE batch_id <> '{BAD_BATCH}')
SELECT * FROM (WITH sales_transactions AS (FROM good_sales) FROM ({LOAD_SALES_FACT_SQL}))
"""


def onboard_orders_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a second star schema with integer natural keys from config alone; return its fact."""
    warehouse = new_warehouse(spark, ORDERS_MODEL)
    spec = ORDERS_MODEL.facts["fact_orders"]
    sources = {}
    for name, table in {"customer": "customer", "order_headers": "orders"}.items():
        dataset = ORDERS_MODEL.datasets[name]
        raw_df = scan_files(spark, table_path(data_dir, table), dataset)
        sources[name] = silver_rows(
            raw_df.withColumn("batch_id", F.lit(FULL_LOAD)), dataset
        )
    load_dimensions(warehouse, FULL_LOAD, sources=sources)
    load_fact(warehouse, spec, FULL_LOAD, sources=sources)
    return warehouse.serve("gold", spec.name).select(*fact_columns(spec))


ONBOARD_ORDERS_FACT_SQL = """
SELECT sha256(concat(o_orderkey, '|', o_orderdate::DATE)) AS transaction_hash, o_orderkey,
    strftime(o_orderdate, '%Y%m%d')::INTEGER AS date_key, coalesce(found, -1) AS customer_key,
    o_orderstatus, found IS NULL AS needs_resolution
FROM orders
LEFT JOIN (SELECT c_custkey, row_number() OVER (ORDER BY c_custkey) AS found FROM customer)
    ON c_custkey = o_custkey AND o_orderdate >= DATE '1996-01-01'
"""
