"""Data quality reports for the source datasets and the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.analytics.profiling import null_counts, value_counts
from starloom.operators.dimensions import UNKNOWN_TEXT
from starloom.operators.quality import (
    count_duplicate_keys,
    find_orphan_keys,
    violating_rows,
)
from starloom.operators.standardize import standardize
from starloom.plans.silver import inspect_batches
from starloom.queries.facts import build_loaded_warehouse
from starloom.queries.inputs import (
    CUSTOMERS,
    FACT_SALES,
    PRODUCTS,
    SALES,
    read_clean_feeds,
    read_clean_rows,
    new_warehouse,
    read_table,
)
from starloom.queries.shared_sql import (
    IN_CALENDAR,
    MASTER_CTES,
    ONE_LOAD_CTES,
    SALES_CTES,
)
from starloom.session import run_concurrently, union_all
from starloom.specs import Rule

_TABLE_NAME = "substring_index(target_table, '.', -1)"


def dq_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the Silver rules on every batch of the three datasets; return the logged results."""
    warehouse = new_warehouse(spark)
    validation_tasks = [
        partial(inspect_batches, warehouse, dataset, read_table(spark, data_dir, name))
        for name, dataset in warehouse.model.datasets.items()
    ]
    run_concurrently(spark, validation_tasks)
    return warehouse.audit.checks.read().selectExpr(
        f"{_TABLE_NAME} AS dataset",
        "batch_id",
        "check_name",
        "severity",
        "check_status",
        "rows_checked",
        "row_count AS rows_failed",
    )


DQ_BATCH_REPORT_SQL = """
WITH judged AS (
    SELECT 'sales_transactions' AS dataset, batch_id, [
        ('not_null.sales_id', 'error', sales_id IS NULL),
        ('not_null.customer_id', 'error', customer_id IS NULL),
        ('not_null.product_id', 'error', product_id IS NULL),
        ('not_negative.net_amount', 'warning', net_amount < 0),
        ('regex.currency', 'warning',
            NOT regexp_full_match(upper(trim(currency, ' ')), '[A-Z]{3}'))] AS rules
    FROM sales_transactions
    UNION ALL
    SELECT 'customer_master', batch_id, [
        ('not_null.customer_id', 'error', customer_id IS NULL),
        ('not_null.customer_name', 'warning', customer_name IS NULL)]
    FROM customer_master
    UNION ALL
    SELECT 'product_master', batch_id, [
        ('not_null.product_id', 'error', product_id IS NULL),
        ('not_null.product_name', 'warning', product_name IS NULL),
        ('allowed_values.status', 'warning',
            upper(trim(status, ' ')) NOT IN ('ACTIVE', 'INACTIVE', 'DELISTED'))]
    FROM product_master),
verdicts AS (
    SELECT dataset, batch_id, unnest(rules || [
        ('row_count_bronze_vs_source', 'error', false),
        ('row_count_silver_vs_source', 'error', false)]) AS rule
    FROM judged)
SELECT dataset, batch_id, rule[1] AS check_name, rule[2] AS severity,
    CASE WHEN count(*) FILTER (rule[3]) = 0 THEN 'PASSED'
        WHEN rule[2] = 'error' THEN 'FAILED' ELSE 'WARNING' END AS check_status,
    count(*) AS rows_checked, count(*) FILTER (rule[3]) AS rows_failed
FROM verdicts GROUP BY dataset, batch_id, rule[1], rule[2]
"""


def dq_gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full star schema, and return the logged check results for its tables."""
    return (
        build_loaded_warehouse(spark, data_dir)
        .audit.checks.read()
        .selectExpr(
            f"{_TABLE_NAME} AS table_name",
            "substring_index(check_name, '.', 1) AS check_name",
            "coalesce(column_name, '') AS column_name",
            "severity",
            "check_status AS status",
            "rows_checked",
            "row_count AS rows_failed",
        )
    )


DQ_GOLD_REPORT_SQL = f"""{ONE_LOAD_CTES},
judged AS (
    SELECT 'dim_date' AS table_name, DATE '2031-01-01' - DATE '2024-01-01' AS rows_checked,
        unnest([('row_count_min', '', 'error', 0), ('not_null', 'date_key', 'error', 0)]) AS rule
    UNION ALL
    SELECT 'dim_customer', count(*), unnest([
        ('not_null', 'customer_key', 'error', count(*) - count(customer_key)),
        ('not_null', 'customer_id', 'error', count(*) - count(customer_id)),
        ('not_null', 'effective_from', 'error', count(*) - count(effective_from)),
        ('duplicate_key', 'customer_id,effective_from', 'error',
            count(*) - count(DISTINCT (customer_id, effective_from)))])
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', count(*), unnest([
        ('not_null', 'product_key', 'error', count(*) - count(product_key)),
        ('not_null', 'product_id', 'error', count(*) - count(product_id)),
        ('duplicate_key', 'product_id,effective_from', 'error',
            count(*) - count(DISTINCT (product_id, effective_from))),
        ('allowed_values', 'status', 'warning',
            count(*) FILTER (status NOT IN ('ACTIVE', 'INACTIVE', 'DELISTED', 'UNKNOWN')))])
    FROM dim_product
    UNION ALL
    SELECT 'fact_sales', count(*), unnest([
        ('not_null', 'transaction_hash', 'error', count(*) - count(transaction_hash)),
        ('not_null', 'date_key', 'error', count(*) - count(date_key)),
        ('not_negative', 'net_amount', 'warning', count(*) FILTER (net_amount < 0)),
        ('zero_check', 'quantity', 'warning', count(*) FILTER (quantity = 0)),
        ('referential_integrity', 'customer_key', 'warning',
            count(*) FILTER (customer_key NOT IN (SELECT customer_key FROM dim_customer))),
        ('referential_integrity', 'product_key', 'warning',
            count(*) FILTER (product_key NOT IN (SELECT product_key FROM dim_product))),
        ('referential_integrity', 'date_key', 'warning', count(*) FILTER (NOT {IN_CALENDAR}))])
    FROM fact_sales)
SELECT table_name, rule[1] AS check_name, rule[2] AS column_name, rule[3] AS severity,
    IF(rule[4] > 0, 'FAILED', 'PASSED') AS status, rows_checked, rule[4] AS rows_failed
FROM judged
"""


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate business keys in each source dataset."""
    keys = [
        (SALES, FACT_SALES.hash_columns),
        (CUSTOMERS, ("customer_id", "last_modified")),
        (PRODUCTS, ("product_id", "batch_id")),
    ]
    counts = union_all(
        count_duplicate_keys(
            standardize(read_table(spark, data_dir, dataset.name), dataset), key
        ).select(F.lit(dataset.name).alias("dataset"), "*")
        for dataset, key in keys
    )
    return counts.withColumn(
        "status", F.expr("IF(duplicate_groups > 0, 'FAILED', 'PASSED')")
    )


DUPLICATE_KEY_GROUPS_SQL = """
SELECT dataset, sum(size)::BIGINT AS rows_checked, count(*) FILTER (size > 1) AS duplicate_groups,
    sum(greatest(size - 1, 0))::BIGINT AS surplus_rows,
    IF(max(size) > 1, 'FAILED', 'PASSED') AS status
FROM (
    SELECT unnest(['sales_transactions', 'customer_master', 'product_master']) AS dataset, 0 AS size
    UNION ALL
    SELECT 'sales_transactions', count(*) FROM sales_transactions
    GROUP BY upper(trim(source_system, ' ')), trim(sales_id, ' '), order_date
    UNION ALL
    SELECT 'customer_master', count(*) FROM customer_master
    GROUP BY trim(customer_id, ' '), last_modified
    UNION ALL
    SELECT 'product_master', count(*) FROM product_master GROUP BY trim(product_id, ' '), batch_id)
GROUP BY dataset
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and product IDs in sales that are missing from every master extract."""
    sales = standardize(read_table(spark, data_dir, SALES.name), SALES)
    master_data = read_clean_feeds(spark, data_dir)
    rules = [
        Rule(
            "referential_integrity",
            link.column,
            ref_table=link.dimension.source,
            ref_column=link.dimension.natural_key,
            unknown_key=UNKNOWN_TEXT,
        )
        for link in FACT_SALES.links
    ]
    return union_all(
        find_orphan_keys(sales, rule, master_data[rule.ref_table]).select(
            F.lit(rule.column).alias("column_name"),
            F.col("orphan").alias("natural_key"),
            "row_count",
        )
        for rule in rules
    )


ORPHAN_REFERENCES_SQL = f"""
WITH {SALES_CTES}, {MASTER_CTES}
SELECT *, count(*) AS row_count FROM (
    SELECT 'customer_id' AS column_name, customer_id AS natural_key
    FROM standard_sales ANTI JOIN clean_customer USING (customer_id)
    UNION ALL
    SELECT 'product_id', product_id FROM standard_sales ANTI JOIN clean_product USING (product_id))
WHERE natural_key <> 'UNKNOWN' GROUP BY ALL
"""


def negative_amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver sales with a negative amount, for review as credit notes or errors."""
    violations = violating_rows(
        read_clean_rows(spark, data_dir, SALES), Rule("not_negative", "net_amount")
    )
    return violations.select(
        "sales_id", "customer_id", "product_id", "net_amount", "batch_id"
    )


NEGATIVE_AMOUNT_ROWS_SQL = f"""
WITH {SALES_CTES}
SELECT sales_id, customer_id, product_id, net_amount, batch_id FROM clean_sales WHERE net_amount < 0
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each critical column of the raw sales data."""
    critical_columns = [
        "sales_id",
        "order_date",
        "customer_id",
        "product_id",
        "net_amount",
    ]
    return null_counts(read_table(spark, data_dir, SALES.name), critical_columns)


NULL_PROFILE_SQL = """
SELECT unnest(['sales_id', 'order_date', 'customer_id', 'product_id', 'net_amount']) AS column_name,
    count(*) AS rows_checked,
    count(*) - unnest([count(sales_id), count(order_date), count(customer_id), count(product_id),
        count(net_amount)]) AS null_rows
FROM sales_transactions
"""


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver sales per currency and per source system, after standardization."""
    return value_counts(
        read_clean_rows(spark, data_dir, SALES), ["currency", "source_system"]
    )


VALUE_FREQUENCIES_SQL = f"""
WITH {SALES_CTES}
SELECT 'currency' AS column_name, currency AS value, count(*) AS row_count
FROM clean_sales GROUP BY ALL
UNION ALL SELECT 'source_system', source_system, count(*) FROM clean_sales GROUP BY ALL
"""
