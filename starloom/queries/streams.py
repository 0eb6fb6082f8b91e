"""Streaming jobs that each run until all files in their input tables are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import utc_date
from starloom.operators.quality import is_rejected
from starloom.operators.standardize import silver_rows
from starloom.plans.refresh import load_dimensions
from starloom.queries.facts import LOAD_SALES_FACT_SQL, read_sales_fact
from starloom.queries.inputs import (
    CUSTOMERS,
    DIM_CUSTOMER,
    FACT_SALES,
    FULL_LOAD,
    REPORTED_SALES,
    SALES,
    read_clean_feeds,
    new_warehouse,
    stream_table,
)
from starloom.queries.reports import DAILY_MEASURES
from starloom.queries.shared_sql import ONE_LOAD_CTES, REPORT_CTES, SALES_CTES
from starloom.specs import Dataset
from starloom.streaming import gold, monitors, totals

LATE_AFTER_DAYS = 7


def stream_silver_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into the fact table using preloaded dimensions, and return the table."""
    warehouse = new_warehouse(spark)
    load_dimensions(warehouse, FULL_LOAD, sources=read_clean_feeds(spark, data_dir))
    gold.stream_fact(
        warehouse, FACT_SALES, _stream_clean_rows(spark, data_dir, SALES)
    ).awaitTermination()
    return read_sales_fact(warehouse)


STREAM_SILVER_TO_FACT_SQL = LOAD_SALES_FACT_SQL


def stream_whole_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three feeds into the dimension, fact and bridge tables; return the fact table."""
    warehouse = new_warehouse(spark)
    datasets = warehouse.model.datasets
    streams = {
        name: _stream_clean_rows(spark, data_dir, dataset)
        for name, dataset in datasets.items()
    }
    gold.stream_star_schema(warehouse, streams).awaitTermination()
    return read_sales_fact(warehouse)


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history from a change stream and return all versions."""
    warehouse = new_warehouse(spark)
    changes = _stream_clean_rows(spark, data_dir, CUSTOMERS)
    gold.stream_dimension_history(warehouse, DIM_CUSTOMER, changes).awaitTermination()
    validity_columns = ("effective_from", "effective_to", "is_current")
    history = gold.get_history_table(warehouse, DIM_CUSTOMER).read()
    return history.select(
        "customer_id", *DIM_CUSTOMER.tracked, "attribute_hash", *validity_columns
    )


STREAM_CUSTOMER_HISTORY_SQL = f"""{ONE_LOAD_CTES}
SELECT * EXCLUDE (customer_key, batch_id, opened) FROM customer_versions
"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed sales by order date and source system, and return the totals."""
    warehouse = new_warehouse(spark)
    sales = _stream_clean_rows(spark, data_dir, SALES).fillna(
        "", subset=["source_system"]
    )
    spec = REPORTED_SALES
    group_columns = ["source_system"]
    totals.stream_daily_totals(
        warehouse, spec, sales, group_columns, DAILY_MEASURES
    ).awaitTermination()
    return totals.read_current_totals(warehouse, spec, DAILY_MEASURES)


STREAM_DAILY_REVENUE_SQL = f"""
WITH {REPORT_CTES}
SELECT order_date, coalesce(source_system, '') AS source_system, count(*) AS transactions,
    sum(quantity)::BIGINT AS units_sold, sum(net_amount)::DECIMAL(28, 2) AS revenue_jpy
FROM latest_sales GROUP BY 1, 2
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed, rejected, negative and late sales per hour from the stream."""
    warehouse = new_warehouse(spark)
    sales = stream_table(spark, data_dir, SALES.name)
    conditions = {
        "rows_rejected": is_rejected(sales, SALES.rules),
        "negative_amounts": F.col("net_amount") < 0,
        "late_rows": F.datediff(utc_date("landed_at"), "order_date") > LATE_AFTER_DAYS,
    }
    monitors.stream_hourly_counts(
        warehouse, SALES.name, sales, conditions
    ).awaitTermination()
    return monitors.get_hourly_counts_table(warehouse, SALES.name).read()


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {SALES_CTES}
SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS hour_start, count(*) AS rows_landed,
    count(*) FILTER (rejected) AS rows_rejected,
    count(*) FILTER (net_amount < 0) AS negative_amounts,
    count(*) FILTER (make_timestamp(epoch_us(landed_at))::DATE - order_date > {LATE_AFTER_DAYS})
        AS late_rows
FROM standard_sales GROUP BY 1
"""


def stream_dq_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed error-severity checks joined to their runs, streaming both logs."""
    warehouse = new_warehouse(spark)
    checks, runs = (
        stream_table(spark, data_dir, log_table)
        for log_table in ("dq_check_log", "run_log")
    )
    monitors.stream_failed_checks(warehouse, checks, runs).awaitTermination()
    return monitors.read_failed_checks(warehouse)


STREAM_DQ_ALERTS_SQL = """
SELECT check_id, run_id, check_name, row_count, checked_at, pipeline_name, target_object,
    status AS run_status
FROM dq_check_log JOIN run_log USING (run_id)
WHERE check_status = 'FAILED' AND severity = 'error'
    AND checked_at BETWEEN started_at AND started_at + INTERVAL 24 HOURS
"""


def _stream_clean_rows(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    return silver_rows(stream_table(spark, data_dir, dataset.name), dataset)
