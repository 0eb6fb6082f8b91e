"""Sketches and forecasts. Results are approximate, so these queries have no reference SQL."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.analytics import profiling
from starloom.analytics.forecasts import DurationModel, forecast_demand
from starloom.operators.facts import deduplicate_transactions
from starloom.operators.standardize import standardize
from starloom.queries.inputs import (
    CUSTOMERS,
    CUSTOMER_LINK,
    PRODUCTS,
    PRODUCT_LINK,
    REPORTED_SALES,
    SALES,
    read_clean_rows,
    read_table,
)
from starloom.session import checkpointed, union_all

PROFILED_COLUMNS = {
    SALES.name: [
        "sales_id",
        "order_date",
        "customer_id",
        "product_id",
        "net_amount",
        "currency",
    ],
    CUSTOMERS.name: ["customer_id", "customer_name", "region", "channel"],
    PRODUCTS.name: ["product_id", "product_name", "brand", "status"],
}
AMOUNT_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

DURATION_TRAINING_CUTOFF = datetime(2026, 1, 26, tzinfo=UTC)
DEMAND_TRAINING_START = date(2025, 12, 8)
DEMAND_TRAINING_END = date(2026, 1, 18)
FORECAST_DAYS = 14


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the feeds' columns to help choose keys and quality rules."""
    return union_all(
        profiling.distinct_estimates(
            read_table(spark, data_dir, table), columns
        ).select(F.lit(table).alias("table_name"), "*")
        for table, columns in PROFILED_COLUMNS.items()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate `net_amount` quantiles per sales batch to detect distribution drift."""
    sales = read_table(spark, data_dir, SALES.name)
    quantiles = profiling.decimal_quantiles(
        sales, "batch_id", "net_amount", AMOUNT_QUANTILES
    )
    return quantiles.withColumnRenamed("value_count", "amounts")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct purchasing customers per day and over trailing 7- and 28-day windows."""
    spec = replace(REPORTED_SALES, links=(CUSTOMER_LINK,), measures=(), degenerate=())
    latest_df = deduplicate_transactions(read_clean_rows(spark, data_dir, SALES), spec)
    window_days = {"customers_1d": 1, "customers_7d": 7, "customers_28d": 28}
    active_df = profiling.trailing_distinct(
        latest_df, "order_date", "customer_id", window_days
    )
    return active_df.withColumnRenamed("row_count", "transactions")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customer and product IDs account for at least 1% of sales rows."""
    sales = standardize(read_table(spark, data_dir, SALES.name), SALES)
    return profiling.frequent_values(
        sales, ["customer_id", "product_id"], share=0.01
    ).selectExpr("column_name", "value AS natural_key", "row_count AS rows_estimate")


def predict_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each recent run with a model trained on earlier runs."""
    runs = read_table(spark, data_dir, "run_log")
    is_training_run = F.col("started_at") < DURATION_TRAINING_CUTOFF
    model = DurationModel.fit(runs.filter(is_training_run))
    return model.predict(runs.filter(~is_training_run)).select(
        "run_id", "predicted_seconds"
    )


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily product demand from six weeks of history, joined to actuals."""
    spec = replace(
        REPORTED_SALES, links=(PRODUCT_LINK,), measures=("quantity",), degenerate=()
    )
    daily_demand = checkpointed(
        deduplicate_transactions(read_clean_rows(spark, data_dir, SALES), spec)
        .groupBy("product_id", F.col("order_date").alias("day"))
        .agg(F.expr("coalesce(sum(quantity), 0) AS units"))
    )
    forecast = forecast_demand(
        daily_demand,
        "product_id",
        DEMAND_TRAINING_START,
        DEMAND_TRAINING_END,
        FORECAST_DAYS,
    )
    actuals = daily_demand.withColumnRenamed("day", "forecast_date")
    return forecast.join(actuals, ["product_id", "forecast_date"], "left").selectExpr(
        "product_id",
        "forecast_date",
        "coalesce(units, 0) AS actual_units",
        "forecast_units",
    )
