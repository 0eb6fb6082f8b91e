"""Reconciliation and audit queries that trace sales from source to reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics.stewardship import (
    trace_rejected_rows,
    reconcile_amounts,
    restatements,
)
from starloom.operators.star import build_coverage_dimensions
from starloom.queries.inputs import (
    DIM_DATE,
    REPORTED_SALES,
    SALES,
    read_clean_feeds,
    read_clean_rows,
    split_sales,
)
from starloom.queries.shared_sql import IN_CALENDAR, REPORT_CTES, REPORT_STAR_CTES


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and reported revenue by assigning each sales row exactly one outcome."""
    valid_df, rejected_df = split_sales(spark, data_dir)
    dimensions = build_coverage_dimensions(
        read_clean_feeds(spark, data_dir), REPORTED_SALES.links
    )
    return reconcile_amounts(
        valid_df, rejected_df, dimensions, REPORTED_SALES, DIM_DATE, "net_amount"
    )


REVENUE_RECONCILIATION_SQL = f"""{REPORT_STAR_CTES}
SELECT batch_id, outcome, count(*) AS row_count, sum(net_amount)::DECIMAL(28, 2) AS net_amount
FROM (
    SELECT batch_id, net_amount,
        CASE WHEN rejected THEN 'REJECTED'
            WHEN row_number() OVER (PARTITION BY rejected, transaction_hash
                ORDER BY batch_id DESC, source_file DESC, line_no DESC) > 1 THEN 'SUPERSEDED'
            WHEN needs_resolution THEN 'UNRESOLVED'
            WHEN {IN_CALENDAR} THEN 'REPORTED' ELSE 'OUTSIDE_CALENDAR' END AS outcome
    FROM standard_sales
    LEFT JOIN (SELECT transaction_hash, needs_resolution FROM loaded_fact) USING (transaction_hash))
GROUP BY ALL
"""


def fact_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record that restated a transaction; the fact upsert keeps no such history."""
    compare_columns = [
        "customer_id",
        "product_id",
        "quantity",
        "net_amount",
        "currency",
    ]
    sales = read_clean_rows(spark, data_dir, SALES)
    changes = restatements(sales, REPORTED_SALES, compare_columns, "net_amount")
    return changes.select(
        "source_file",
        "line_no",
        "batch_id",
        "sales_id",
        "order_date",
        "changed_columns",
        "amount_change",
    )


FACT_RESTATEMENT_AUDIT_SQL = f"""
WITH {REPORT_CTES}
SELECT source_file, line_no, batch_id, sales_id, order_date,
    concat_ws(',',
        IF(customer_id IS DISTINCT FROM lag(customer_id) OVER arrival, 'customer_id', NULL),
        IF(product_id IS DISTINCT FROM lag(product_id) OVER arrival, 'product_id', NULL),
        IF(quantity IS DISTINCT FROM lag(quantity) OVER arrival, 'quantity', NULL),
        IF(net_amount IS DISTINCT FROM lag(net_amount) OVER arrival, 'net_amount', NULL),
        IF(currency IS DISTINCT FROM lag(currency) OVER arrival, 'currency', NULL))
        AS changed_columns,
    (coalesce(net_amount, 0)::DECIMAL(19, 2) - coalesce(lag(net_amount) OVER arrival, 0))
        ::DECIMAL(19, 2) AS amount_change
FROM clean_sales
WINDOW arrival AS (PARTITION BY transaction_hash ORDER BY batch_id, source_file, line_no)
QUALIFY row_number() OVER arrival > 1 AND changed_columns <> ''
"""


def quarantine_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each quarantined sales row was replaced by a later valid record."""
    outcomes = trace_rejected_rows(*split_sales(spark, data_dir), REPORTED_SALES)
    return outcomes.select("source_file", "line_no", "batch_id", "sales_id", "outcome")


QUARANTINE_FOLLOW_UP_SQL = f"""
WITH {REPORT_CTES}
SELECT DISTINCT r.source_file, r.line_no, r.batch_id, r.sales_id,
    CASE WHEN r.sales_id IS NULL THEN 'UNTRACEABLE' WHEN l.batch_id IS NULL THEN 'MISSING'
        WHEN (l.batch_id, l.source_file, l.line_no) > (r.batch_id, r.source_file, r.line_no)
            THEN 'REPLACED'
        ELSE 'EARLIER_ROW_STANDS' END AS outcome
FROM standard_sales r LEFT JOIN latest_sales l USING (transaction_hash) WHERE r.rejected
"""
