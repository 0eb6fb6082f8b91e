"""Queries for role-based column masking, pseudonymization and row-level security."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.facts import build_facts
from starloom.operators.security import apply_masks, filter_by_role, pseudonymize
from starloom.operators.skew import checkpoint_for_skew_join
from starloom.operators.standardize import standardize
from starloom.operators.star import build_dimensions
from starloom.queries.inputs import (
    CUSTOMERS,
    CUSTOMER_LINK,
    DIM_CUSTOMER,
    REPORTED_SALES,
    SALES,
    read_clean_rows,
    read_table,
)
from starloom.queries.shared_sql import REPORT_STAR_CTES
from starloom.session import new_folder, run_concurrently, union_all
from starloom.specs import Dataset

_LANDED_CUSTOMER_MASKS = (*CUSTOMERS.bronze_masks, *CUSTOMERS.source_masks)

# A public placeholder. A real export needs a secret salt.
EXAMPLE_SALT = "example-salt"
EXAMPLE_ROLES = ("sales_east", "channel_vending")


def mask_customer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer row twice: unmasked for `pii_reader` and masked for `analyst`."""
    customers = read_table(spark, data_dir, CUSTOMERS.name).select(
        "customer_id", "customer_name", "contact_email", "contact_phone", "batch_id"
    )
    return union_all(
        apply_masks(customers, _LANDED_CUSTOMER_MASKS, [role]).select(
            F.lit(role).alias("reader_role"), "*"
        )
        for role in ("pii_reader", "analyst")
    )


MASK_CUSTOMER_COLUMNS_SQL = """
SELECT 'pii_reader' AS reader_role, customer_id, customer_name, contact_email, contact_phone,
    batch_id
FROM customer_master
UNION ALL
SELECT 'analyst', customer_id,
    left(customer_name, 1) || repeat('*', length(customer_name) - 2) || right(customer_name, 1),
    IF(contact_email IS NULL, NULL, '***@' || split_part(contact_email, '@', 2)),
    left(contact_phone, 2) || '***', batch_id
FROM customer_master
"""


def pseudonymize_customers(
    spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Export pseudonymized customers and sales; aggregate by token to show they remain joinable."""
    folder = new_folder(spark, "export")
    export_tasks = [
        partial(_export_pseudonymized, spark, data_dir, dataset, folder, salt)
        for dataset in (CUSTOMERS, SALES)
    ]
    customers, sales = run_concurrently(spark, export_tasks)
    combined_df = union_all(
        [
            customers.selectExpr("customer_token", "true AS in_master"),
            sales.selectExpr("customer_token", "false AS in_master", "net_amount"),
        ]
    )
    return (
        combined_df.filter("customer_token IS NOT NULL")
        .groupBy("customer_token")
        .agg(
            F.expr("count_if(in_master) AS master_rows"),
            F.expr("count_if(NOT in_master) AS sales_rows"),
            F.expr("sum(net_amount) AS net_amount"),
        )
    )


PSEUDONYMIZE_CUSTOMERS_SQL = f"""
SELECT sha256('{EXAMPLE_SALT}' || id) AS customer_token, coalesce(master_rows, 0) AS master_rows,
    coalesce(sales_rows, 0) AS sales_rows, net_amount
FROM (SELECT trim(customer_id, ' ') AS id, count(*) AS master_rows FROM customer_master GROUP BY 1)
FULL JOIN (
    SELECT trim(customer_id, ' ') AS id, count(*) AS sales_rows,
        sum(net_amount)::DECIMAL(28, 2) AS net_amount
    FROM sales_transactions GROUP BY 1) USING (id)
WHERE id IS NOT NULL
"""


def filter_sales_by_role(
    spark: SparkSession, data_dir: str, roles: Collection[str] = EXAMPLE_ROLES
) -> DataFrame:
    """Return the sales visible to `roles`, by customer region and channel as of the order date."""
    # Grants distinguish null from an empty string, so SCD change detection must do the same.
    link = replace(CUSTOMER_LINK, dimension=replace(DIM_CUSTOMER, strict_hash=True))
    dimensions = build_dimensions(
        {CUSTOMERS.name: read_clean_rows(spark, data_dir, CUSTOMERS)}, [link]
    )
    sales = read_clean_rows(spark, data_dir, SALES)
    facts = build_facts(sales, dimensions, replace(REPORTED_SALES, links=(link,)))
    columns = (
        "source_system",
        "sales_id",
        "order_date",
        "customer_id",
        "quantity",
        "net_amount",
    )
    customers = dimensions[DIM_CUSTOMER.name]
    grants = read_table(spark, data_dir, "role_grants")
    facts = checkpoint_for_skew_join(facts.select(link.key_column, *columns), customers)
    return filter_by_role(facts, customers, link, grants, roles).drop(link.key_column)


FILTER_SALES_BY_ROLE_SQL = f"""{REPORT_STAR_CTES},
placed AS (
    SELECT s.*, IF(c.step IS NULL, 'UNKNOWN', region) AS region,
        IF(c.step IS NULL, 'UNKNOWN', channel) AS channel
    FROM latest_sales s LEFT JOIN customer_candidates c
        ON c.customer_id = s.customer_id AND effective_from <= order_date
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY effective_from DESC) = 1)
SELECT source_system, sales_id, order_date, customer_id, quantity, net_amount FROM placed p
WHERE EXISTS (
    SELECT 1 FROM role_grants g WHERE role_name IN {EXAMPLE_ROLES}
        AND (g.region = '*' OR g.region = p.region) AND (g.channel = '*' OR g.channel = p.channel))
"""


def _export_pseudonymized(
    spark: SparkSession, data_dir: str, dataset: Dataset, folder: str, salt: str
) -> DataFrame:
    """Write a dataset to Parquet with customer IDs tokenized and PII dropped, then read it back."""
    df = standardize(read_table(spark, data_dir, dataset.name), dataset)
    pii_columns = [mask.column for mask in _LANDED_CUSTOMER_MASKS]
    export_df = pseudonymize(
        df, {"customer_id": "customer_token"}, salt, drop=pii_columns
    )
    export_df.write.parquet(f"{folder}/{dataset.name}")
    return spark.read.schema(export_df.schema).parquet(f"{folder}/{dataset.name}")
