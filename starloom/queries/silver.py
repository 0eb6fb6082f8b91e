"""Queries that load the source datasets through Bronze into Silver."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.analytics.stewardship import reconcile_layers
from starloom.models import ORDERS_MODEL
from starloom.operators.facts import deduplicate_transactions
from starloom.operators.quality import is_rejected
from starloom.operators.standardize import standardize
from starloom.plans import silver
from starloom.plans.declared import write_with_constraints
from starloom.plans.warehouse import Warehouse
from starloom.queries.inputs import (
    BAD_BATCH,
    CUSTOMERS,
    FULL_LOAD,
    PRODUCTS,
    REPORTED_SALES,
    SALES,
    SALES_COLUMNS,
    read_clean_rows,
    new_warehouse,
    read_table,
    table_path,
)
from starloom.queries.shared_sql import CSV_CTES, MASTER_CTES, REPORT_CTES, SALES_CTES
from starloom.sources.lines import extract_data_lines, split_text_columns
from starloom.specs import Dataset, Rule
from starloom.storage.layout import needs_shuffle, compute_partition_stats

_DECLARED_SALES = """
    sales_id string NOT NULL, order_date date, customer_id string, product_id string,
    quantity int, net_amount decimal(18,2), currency string, source_system string,
    batch_id string NOT NULL"""

_METADATA_COLUMNS = ("source_file", "line_no", "landed_at", "processed_date")


def standardize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sales batches to Bronze and Silver, quarantining rows without IDs; return Silver."""
    return (
        _build_silver_warehouse(spark, data_dir, SALES)
        .serve("silver", SALES.name)
        .drop(*_METADATA_COLUMNS)
    )


STANDARDIZE_SALES_SQL = f"""
WITH {SALES_CTES} SELECT {", ".join(SALES_COLUMNS)}, batch_id FROM clean_sales
"""


def standardize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all customer extracts; return Silver with names unmasked via the `pii_reader` role."""
    warehouse = _build_silver_warehouse(spark, data_dir, CUSTOMERS)
    return warehouse.serve("silver", CUSTOMERS.name, roles=["pii_reader"]).drop(
        *_METADATA_COLUMNS
    )


STANDARDIZE_CUSTOMERS_SQL = f"""
WITH {MASTER_CTES} SELECT * EXCLUDE (effective_from) FROM clean_customer
"""


def standardize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all full product extracts to Bronze and Silver; return Silver."""
    warehouse = _build_silver_warehouse(spark, data_dir, PRODUCTS)
    return warehouse.serve("silver", PRODUCTS.name).drop(*_METADATA_COLUMNS)


STANDARDIZE_PRODUCTS_SQL = f"""
WITH {MASTER_CTES} SELECT * EXCLUDE (effective_from) FROM clean_product
"""


def refresh_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both master datasets concurrently, and return the logged runs with warning counts."""
    warehouse = new_warehouse(spark)
    master_data = {
        name: read_table(spark, data_dir, name)
        for name in (CUSTOMERS.name, PRODUCTS.name)
    }
    silver.standardize_datasets(warehouse, master_data)
    warning_counts = (
        warehouse.audit.checks.read()
        .groupBy("run_id")
        .agg(F.expr("int(count_if(check_status = 'WARNING')) AS warnings"))
    )
    return (
        warehouse.audit.runs.read()
        .join(warning_counts, "run_id")
        .selectExpr(
            "substring_index(target_object, '.', -1) AS dataset",
            "batch_id",
            "rows_read",
            "rows_written",
            "rows_rejected",
            "warnings",
            "status",
        )
    )


REFRESH_MASTER_DATA_SQL = """
SELECT dataset, batch_id, count(*) AS rows_read, count(id) AS rows_written,
    count(*) - count(id) AS rows_rejected,
    (bool_or(name IS NULL)::INTEGER + bool_or(odd_status IS TRUE)::INTEGER) AS warnings,
    IF(count(*) > count(id), 'DQ_FAILED', 'OK') AS status
FROM (
    SELECT 'customer_master' AS dataset, batch_id, customer_id AS id, customer_name AS name,
        false AS odd_status
    FROM customer_master
    UNION ALL
    SELECT 'product_master', batch_id, product_id, product_name,
        upper(trim(status, ' ')) NOT IN ('ACTIVE', 'INACTIVE', 'DELISTED')
    FROM product_master)
GROUP BY dataset, batch_id
"""


def quarantine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected sales to the error table, one row per rule violation, and return the table."""
    warehouse = new_warehouse(spark)
    sales = standardize(read_table(spark, data_dir, SALES.name), SALES)
    silver.store_rejected(warehouse, SALES, sales, warehouse.clock())
    errors = warehouse.serve("silver", SALES.error_table_name)
    return errors.select(*SALES_COLUMNS, "batch_id", "error_reason")


QUARANTINE_SALES_SQL = f"""
WITH {SALES_CTES}
SELECT {", ".join(SALES_COLUMNS)}, batch_id, 'NULL in column ''' || broken || '''' AS error_reason
FROM (
    SELECT *, unnest([
        IF(sales_id IS NULL, 'sales_id', NULL), IF(customer_id IS NULL, 'customer_id', NULL),
        IF(product_id IS NULL, 'product_id', NULL)]) AS broken
    FROM standard_sales)
WHERE broken IS NOT NULL
"""


def append_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files without `promo_code`, then append those with it; return the table."""
    evolved_columns = (*SALES_COLUMNS, "promo_code")
    lines = extract_data_lines(
        read_table(spark, data_dir, "sales_file_lines"), "sales", header=evolved_columns
    )
    has_promo_code = F.col("header.promo_code").eqNullSafe("promo_code")
    warehouse = new_warehouse(spark)
    for columns, condition in [
        (SALES_COLUMNS, ~has_promo_code),
        (evolved_columns, has_promo_code),
    ]:
        schema = ", ".join(f"{name} string" for name in columns)
        raw_dataset = Dataset(
            SALES.name, schema, rules=(Rule("row_count", severity="error"),)
        )
        source_df = split_text_columns(lines.filter(condition), columns)
        silver.standardize_batches(warehouse, raw_dataset, landed=source_df)
    silver_df = warehouse.serve("silver", SALES.name)
    return silver_df.select("batch_id", "sales_id", "source_system", "promo_code")


APPEND_EVOLVING_SCHEMA_SQL = f"""
WITH {CSV_CTES}
SELECT file_name AS batch_id, sales_id, source_system,
    IF(header[9] = 'promo_code', field[9], NULL) AS promo_code
FROM file_sales
"""


def conform_to_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales batches under a NOT NULL constraint on `sales_id`; return each batch's result."""
    table = new_warehouse(spark).table("silver", SALES.name)
    sales = read_table(spark, data_dir, SALES.name)
    return write_with_constraints(table, StructType.fromDDL(_DECLARED_SALES), sales)


CONFORM_TO_CONTRACT_SQL = """
SELECT batch_id, count(*) AS rows_offered, count(*) - count(sales_id) AS violating_rows,
    IF(violating_rows > 0, 0, count(*)) AS rows_stored,
    IF(violating_rows > 0, 'REFUSED', 'WRITTEN') AS status
FROM sales_transactions GROUP BY batch_id
"""


def rollback_batch(
    spark: SparkSession, data_dir: str, batch_id: str = BAD_BATCH
) -> DataFrame:
    """Write the clean sales, roll back one batch, and return totals for the remaining batches."""
    warehouse = new_warehouse(spark)
    sales = read_clean_rows(spark, data_dir, SALES)
    table = warehouse.table("silver", SALES.name)
    table.write_batches(
        sales,
        rebalance=needs_shuffle(compute_partition_stats(sales, table.partition_by)),
    )
    silver.roll_back_batch(warehouse, SALES, batch_id)
    aggregations = [
        F.count("*").alias("row_count"),
        F.sum("net_amount").alias("net_amount"),
    ]
    return table.read().groupBy("batch_id").agg(*aggregations)


ROLLBACK_BATCH_SQL = f"""
WITH {SALES_CTES}
SELECT batch_id, count(*) AS row_count, sum(net_amount)::DECIMAL(28, 2) AS net_amount
FROM clean_sales WHERE batch_id <> '{BAD_BATCH}' GROUP BY ALL
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sales, then reconcile batch row counts across source, Bronze, Silver and fact."""
    warehouse = _build_silver_warehouse(spark, data_dir, SALES)
    bronze_df, silver_df = (
        warehouse.serve(layer, SALES.name) for layer in ("bronze", "silver")
    )
    standardized_df = standardize(bronze_df, SALES)
    return reconcile_layers(
        source=read_table(spark, data_dir, SALES.name),
        bronze=bronze_df,
        silver=silver_df,
        rejected=standardized_df.filter(is_rejected(standardized_df, SALES.rules)),
        fact=deduplicate_transactions(
            silver_df, replace(REPORTED_SALES, measures=(), degenerate=())
        ),
    )


LAYER_RECONCILIATION_SQL = f"""
WITH {REPORT_CTES}
SELECT batch_id, count(*) AS source_rows, count(*) AS bronze_rows,
    count(*) FILTER (NOT rejected) AS silver_rows, count(*) FILTER (rejected) AS rejected_rows,
    (SELECT count(*) FROM latest_sales l WHERE l.batch_id = s.batch_id) AS fact_rows,
    true AS bronze_matches, true AS silver_matches
FROM standard_sales s GROUP BY batch_id
"""


def onboard_orders_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the orders dataset using only configuration, and return its Silver table."""
    warehouse = new_warehouse(spark, ORDERS_MODEL)
    orders = ORDERS_MODEL.datasets["orders"]
    silver.standardize_files(
        warehouse, orders, table_path(data_dir, "orders"), batch_id=FULL_LOAD
    )
    return warehouse.serve("silver", orders.name).drop("batch_id", *_METADATA_COLUMNS)


ONBOARD_ORDERS_DATASET_SQL = """
SELECT o_orderkey AS order_id, o_custkey::VARCHAR AS customer_id,
    lower(trim(o_orderstatus, ' ')) AS status, upper(trim(o_orderpriority, ' ')) AS priority,
    o_orderdate::DATE AS order_date,
    TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS net_amount,
    'ORDERS' AS source_system, year(o_orderdate)::INTEGER AS order_year
FROM orders
"""


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> Warehouse:
    """Create a warehouse and load every batch of `dataset` into Bronze and Silver."""
    warehouse = new_warehouse(spark)
    silver.standardize_batches(
        warehouse, dataset, landed=read_table(spark, data_dir, dataset.name)
    )
    return warehouse
