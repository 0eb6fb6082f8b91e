"""Input tables, specs and temporary warehouse helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starloom.batches import ALL_BATCHES, Batches
from starloom.models import SALES_MODEL
from starloom.operators.facts import Dimensions, build_facts, fact_columns
from starloom.operators.quality import is_rejected
from starloom.operators.standardize import LANDING_SCHEMA, silver_rows, standardize
from starloom.operators.star import Sources, build_dimensions, build_coverage_dimensions
from starloom.plans.audit import LOGS
from starloom.plans.warehouse import Warehouse
from starloom.session import new_folder, apply_local_settings
from starloom.specs import Dataset, Fact, DimensionLink, Model
from starloom.streaming.runner import stream_parquet

SALES = SALES_MODEL.datasets["sales_transactions"]
CUSTOMERS = SALES_MODEL.datasets["customer_master"]
PRODUCTS = SALES_MODEL.datasets["product_master"]
DIM_DATE = SALES_MODEL.calendars["dim_date"]
DIM_CUSTOMER = SALES_MODEL.dimensions["dim_customer"]
DIM_PRODUCT = SALES_MODEL.dimensions["dim_product"]
FACT_SALES = SALES_MODEL.facts["fact_sales"]
CUSTOMER_LINK, PRODUCT_LINK = FACT_SALES.links

# Reports don't persist the hash, so they can use escaping to avoid collisions on IDs with a "|".
REPORTED_SALES = replace(FACT_SALES, escape_hash=True)

SALES_COLUMNS = (
    "sales_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "net_amount",
    "currency",
    "source_system",
)

# Maps each load ID to its batches.
Loads = Mapping[str, Batches]

FULL_LOAD = "FULL_LOAD"
ONE_FULL_LOAD = {FULL_LOAD: ALL_BATCHES}

# Incremental queries first load history through this batch, then load the later batches.
HISTORY_END = "BATCH_20260118"
TWO_LOADS = {
    "LOAD_1": Batches(through=HISTORY_END),
    "LOAD_2": Batches(after=HISTORY_END),
}

# Batch ID that the ingestion queries assign to landed rows.
LANDING_BATCH = "BATCH_20260201"

# Batch ID that the rollback queries revert.
BAD_BATCH = "BATCH_20260109"

_EXTRACT_SCHEMA = "batch_id string, landed_at timestamp"
INPUT_SCHEMAS = {
    SALES.name: f"{SALES.schema}, {LANDING_SCHEMA}",
    CUSTOMERS.name: (
        f"{CUSTOMERS.schema}, contact_email string, contact_phone string, {_EXTRACT_SCHEMA}"
    ),
    PRODUCTS.name: f"{PRODUCTS.schema}, {_EXTRACT_SCHEMA}",
    "sales_file_lines": "folder string, file_name string, line_no bigint, line_text string",
    "product_api_pages": "pull_id bigint, page_no int, attempt int, http_status int, body string",
    "role_grants": "role_name string, region string, channel string",
    **LOGS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        apply_local_settings(spark)
        .read.schema(INPUT_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    return stream_parquet(
        apply_local_settings(spark), table_path(data_dir, name), INPUT_SCHEMAS[name]
    )


def read_clean_rows(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a feed and return its cleaned Silver rows without writing them."""
    return silver_rows(read_table(spark, data_dir, dataset.name), dataset)


def read_clean_feeds(spark: SparkSession, data_dir: str) -> Sources:
    """Read all three feeds with `read_clean_rows`, keyed by dataset name."""
    return {
        name: read_clean_rows(spark, data_dir, feed)
        for name, feed in SALES_MODEL.datasets.items()
    }


def filter_batches(sources: Sources, batches: Batches) -> Sources:
    """Filter every feed to the rows in `batches`."""
    return {name: batches.select(df) for name, df in sources.items()}


def split_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split standardized sales into valid and rejected rows using the Silver quality rules."""
    sales = standardize(read_table(spark, data_dir, SALES.name), SALES)
    reject_condition = is_rejected(sales, SALES.rules)
    return sales.filter(~reject_condition), sales.filter(reject_condition)


def build_star(
    spark: SparkSession,
    data_dir: str,
    selected_links: Sequence[DimensionLink],
    spec: Fact = FACT_SALES,
    source_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, Dimensions]:
    """Build the full-history fact and the dimensions for `selected_links` without writing them.

    The other links only determine whether a fact row is resolved, so their history is not built.
    `source_filter` is applied to the fact's source rows before deduplication and key lookup.
    """
    feeds = {spec.source, *(link.dimension.source for link in spec.links)}
    sources = {
        name: read_clean_rows(spark, data_dir, SALES_MODEL.datasets[name])
        for name in feeds
    }
    dimensions = build_dimensions(sources, selected_links)
    coverage_dims = build_coverage_dimensions(
        sources, [link for link in spec.links if link not in selected_links]
    )
    source_df = (
        source_filter(sources[spec.source]) if source_filter else sources[spec.source]
    )
    facts = build_facts(source_df, {**coverage_dims, **dimensions}, spec)
    return facts.selectExpr(*fact_columns(spec)), dimensions


def new_warehouse(
    spark: SparkSession, model: Model = SALES_MODEL, **options
) -> Warehouse:
    """Create an empty warehouse in the session's shared directory."""
    return Warehouse(spark, new_folder(spark, "warehouse"), model, **options)
