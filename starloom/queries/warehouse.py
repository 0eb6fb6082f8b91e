"""End-to-end warehouse runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.replay import with_repair_batch
from starloom.plans.backfill import backfill_gold
from starloom.plans.jobs import run_job
from starloom.plans.refresh import refresh_gold, run_warehouse
from starloom.plans.warehouse import Warehouse
from starloom.queries.facts import read_sales_fact
from starloom.queries.inputs import (
    FACT_SALES,
    FULL_LOAD,
    HISTORY_END,
    TWO_LOADS,
    read_clean_feeds,
    new_warehouse,
    read_table,
)
from starloom.queries.shared_sql import (
    TWO_LOADS_CTES,
    TWO_LOADS_WITH_BRIDGE_CTES,
    FACT_COLUMNS,
    LOAD_PER_BATCH_CTES,
)
from starloom.session import run_concurrently


def build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and refresh Gold with a historical load, then an incremental load."""
    warehouse = new_warehouse(spark)
    sources = read_clean_feeds(spark, data_dir)
    for load_id, batches in TWO_LOADS.items():
        refresh_gold(warehouse, load_id, batches, sources)
    return warehouse


def refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the historical and incremental Gold loads and return the repaired fact table."""
    return read_sales_fact(build_refreshed_warehouse(spark, data_dir), "fact_batch_id")


REFRESH_STAR_SQL = (
    f"{TWO_LOADS_CTES} SELECT {FACT_COLUMNS}, fact_batch_id FROM fact_sales"
)


def run_warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both loads from landing to Gold and return the row count of every stored table."""
    warehouse = new_warehouse(spark)
    landed = {
        name: read_table(spark, data_dir, name) for name in warehouse.model.datasets
    }
    for load_id, batches in TWO_LOADS.items():
        run_warehouse(warehouse, load_id, batches, landed)
    return warehouse.row_counts()


RUN_WAREHOUSE_END_TO_END_SQL = f"""{TWO_LOADS_WITH_BRIDGE_CTES},
feeds AS (
    SELECT 'sales_transactions' AS name, batch_id,
        3 - list_count([sales_id, customer_id, product_id]) AS null_ids
    FROM sales_transactions
    UNION ALL SELECT 'customer_master', batch_id, (customer_id IS NULL)::INT FROM customer_master
    UNION ALL SELECT 'product_master', batch_id, (product_id IS NULL)::INT FROM product_master
    UNION ALL SELECT unnest(['sales_transactions', 'customer_master', 'product_master']), '', NULL)
SELECT 'bronze' AS layer, name AS table_name,
    count(*) FILTER (batch_id > '{HISTORY_END}') AS row_count
FROM feeds GROUP BY name
UNION ALL SELECT 'silver', name, count(*) FILTER (null_ids = 0) FROM feeds GROUP BY name
UNION ALL SELECT 'silver', name || '_error', sum(ifnull(null_ids, 0))::BIGINT FROM feeds GROUP BY 2
UNION ALL SELECT 'gold', 'dim_date', DATE '2031-01-01' - DATE '2024-01-01'
UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'gold', 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'gold', 'late_arriving_dimension_bridge', count(*) FROM bridge
"""


def backfill_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily refresh over all batches; return fact rows with their repair batch IDs."""
    warehouse = new_warehouse(spark)
    backfill_gold(warehouse, sources=read_clean_feeds(spark, data_dir))
    bridge = warehouse.serve("gold", FACT_SALES.bridge)
    return with_repair_batch(read_sales_fact(warehouse), bridge, FACT_SALES).select(
        "transaction_hash",
        "customer_key",
        "product_key",
        "needs_resolution",
        "batch_id",
        "repaired_batch_id",
    )


BACKFILL_STAR_SQL = f"""{LOAD_PER_BATCH_CTES}
SELECT transaction_hash, customer_key, product_key, needs_resolution, batch_id,
    IF(needs_resolution, NULL, greatest(customer_repair, product_repair)) AS repaired_batch_id
FROM fact_sales
"""


def run_configured_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each job declared in the model by name and return the audit run log."""
    warehouse = new_warehouse(spark)
    model = warehouse.model
    landed = {name: read_table(spark, data_dir, name) for name in model.datasets}
    run = partial(run_job, warehouse, load_id=FULL_LOAD, landed=landed)
    stages = [
        {"standardize": model.datasets, "calendar": model.calendars},
        {"dimension": model.dimensions},
    ]
    for stage in stages:
        jobs = [
            partial(run, job_type, name)
            for job_type, names in stage.items()
            for name in names
        ]
        run_concurrently(spark, jobs)
    for name in model.facts:
        run("fact", name)
        run("repair", name)
    return warehouse.audit.runs.read().select(
        "pipeline_name",
        "target_object",
        "batch_id",
        "status",
        "rows_read",
        "rows_written",
        "rows_rejected",
    )
