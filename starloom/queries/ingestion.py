"""Queries that ingest data from source systems into the landing zone."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starloom.operators.standardize import find_conversion_failures
from starloom.plans import ingest
from starloom.plans.warehouse import Warehouse
from starloom.queries.inputs import (
    CUSTOMERS,
    FULL_LOAD,
    LANDING_BATCH,
    PRODUCTS,
    SALES,
    SALES_COLUMNS,
    new_warehouse,
    read_table,
    table_path,
)
from starloom.queries.shared_sql import CSV_CTES
from starloom.sources.files import scan_files
from starloom.sources.headers import detect_header_drift
from starloom.sources.incremental import find_late_rows
from starloom.sources.lines import (
    extract_data_lines,
    filter_matching_lines,
    split_text_columns,
)
from starloom.specs import FileLayout


def scan_customer_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer export with its declared schema, which excludes the contact columns."""
    dataset = replace(CUSTOMERS, files=FileLayout("parquet"))
    customers = scan_files(spark, table_path(data_dir, CUSTOMERS.name), dataset)
    return customers.select(*StructType.fromDDL(dataset.schema).names)


SCAN_CUSTOMER_PARQUET_SQL = """
SELECT customer_id, customer_name, region, channel, last_modified FROM customer_master
"""


def extract_customers_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customers changed since the last watermark and return them with the new watermark."""
    warehouse = _warehouse_with_watermarks(spark, data_dir)
    source = read_table(spark, data_dir, CUSTOMERS.name)
    run = ingest.extract_incremental(
        warehouse, CUSTOMERS, source, "last_modified", LANDING_BATCH
    )
    landed_df = (
        warehouse.landing(CUSTOMERS.name)
        .read()
        .drop("landed_at", "batch_id", "after_mark")
    )
    return landed_df.withColumn("new_watermark", F.lit(run.details["new_mark"]))


EXTRACT_CUSTOMERS_INCREMENTAL_SQL = """
SELECT customer_id, customer_name, region, channel, last_modified,
    (SELECT max(last_modified) FROM customer_master) AS new_watermark
FROM customer_master
WHERE last_modified > (
    SELECT coalesce(max(watermark_value), TIMESTAMPTZ '1900-01-01 00:00:00+00')
    FROM watermark_log WHERE source_table = 'customer_master')
"""


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the watermarks of the three feeds and report each extract's range and row count."""
    ts_cols = {
        CUSTOMERS.name: "last_modified",
        PRODUCTS.name: "landed_at",
        SALES.name: "landed_at",
    }
    sources = {
        name: (read_table(spark, data_dir, name), col) for name, col in ts_cols.items()
    }
    return ingest.advance_source_watermarks(
        _warehouse_with_watermarks(spark, data_dir), sources
    )


ADVANCE_WATERMARKS_SQL = """
WITH times AS (
    SELECT 'customer_master' AS source_table, last_modified AS changed FROM customer_master
    UNION ALL SELECT 'product_master', landed_at FROM product_master
    UNION ALL SELECT 'sales_transactions', landed_at FROM sales_transactions),
marks AS (
    SELECT source_table, max(watermark_value) AS previous_mark
    FROM (
        SELECT source_table, watermark_value FROM watermark_log
        UNION ALL SELECT unnest(['customer_master', 'product_master', 'sales_transactions']), NULL)
    GROUP BY ALL)
SELECT m.source_table, previous_mark, coalesce(max(changed), previous_mark) AS new_mark,
    count(changed) AS rows_extracted
FROM marks m LEFT JOIN times t ON m.source_table = t.source_table
    AND changed > coalesce(previous_mark, TIMESTAMPTZ '1900-01-01 00:00:00+00')
GROUP BY m.source_table, previous_mark
"""


def watermark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer rows a strict watermark would miss; flag those a 7-day lookback recovers."""
    customers = read_table(spark, data_dir, CUSTOMERS.name)
    return find_late_rows(customers, "last_modified", timedelta(days=7)).select(
        "customer_id", "last_modified", "batch_id", "mark", "caught_by_lookback"
    )


WATERMARK_MISSED_ROWS_SQL = """
WITH newest AS (SELECT batch_id, max(last_modified) AS newest FROM customer_master GROUP BY ALL),
marks AS (
    SELECT batch_id, (SELECT max(newest) FROM newest e WHERE e.batch_id < b.batch_id) AS mark
    FROM newest b)
SELECT customer_id, last_modified, batch_id, mark,
    coalesce(last_modified > mark - INTERVAL 168 HOURS, false) AS caught_by_lookback
FROM customer_master JOIN marks USING (batch_id)
WHERE last_modified IS NULL OR last_modified <= mark
"""


def extract_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest products from paginated API responses and return the landed rows."""
    warehouse = new_warehouse(spark)
    responses = read_table(spark, data_dir, "product_api_pages")
    ingest.land_pages(warehouse, PRODUCTS, responses, LANDING_BATCH)
    return warehouse.landing(PRODUCTS.name).read().drop("landed_at", "batch_id")


EXTRACT_PRODUCT_PAGES_SQL = r"""
WITH responses AS (
    SELECT pull_id, page_no, attempt, TRY_CAST(body AS JSON) -> '$.data' AS records
    FROM product_api_pages WHERE http_status = 200 AND page_no BETWEEN 1 AND 100),
filled AS (
    SELECT * FROM responses WHERE json_type(records) = 'ARRAY'
    QUALIFY attempt = max(attempt) OVER (PARTITION BY pull_id, page_no)
        AND json_array_length(records) > 0),
elements AS (
    SELECT pull_id, page_no, unnest(records::JSON[]) AS element,
        generate_subscripts(records::JSON[], 1)::INTEGER AS record_no
    FROM filled p
    WHERE page_no = (
        SELECT count(*) FROM filled q WHERE q.pull_id = p.pull_id AND q.page_no <= p.page_no))
SELECT pull_id, page_no, record_no, element ->> 'product_id' AS product_id,
    element ->> 'product_name' AS product_name, element ->> 'brand' AS brand,
    element ->> 'category' AS category, element ->> 'status' AS status,
    TRY_CAST(regexp_extract(element ->> 'effective_date', '^\d{4}-\d\d-\d\d$') AS DATE)
        AS effective_date
FROM elements
"""


def audit_product_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each product API pull completed, why it stopped, and the records skipped."""
    responses = read_table(spark, data_dir, "product_api_pages")
    return ingest.audit_pulls(new_warehouse(spark), PRODUCTS, responses)


AUDIT_PRODUCT_PULLS_SQL = """
WITH responses AS (
    SELECT *, TRY_CAST(body AS JSON) -> '$.data' AS records,
        IF(http_status = 200 AND json_type(records) = 'ARRAY', json_array_length(records), NULL)
            AS size
    FROM product_api_pages),
pages AS (SELECT pull_id, page_no, arg_max(size, attempt) AS size FROM responses GROUP BY ALL),
pulls AS (
    SELECT pull_id, count(*) AS responses, count(*) - count(size) AS unusable_responses, (
        SELECT min(page) FROM range(1, 102) numbers(page) WHERE page = 101 OR page NOT IN (
            SELECT page_no FROM pages p WHERE p.pull_id = r.pull_id AND p.size > 0)) AS stop_page
    FROM responses r GROUP BY pull_id)
SELECT pull_id,
    CASE WHEN bool_or(page_no = stop_page AND size = 0) THEN 'COMPLETE'
        WHEN stop_page = 101 THEN 'PAGE_LIMIT'
        WHEN bool_or(page_no = stop_page) THEN 'FAILED_PAGE' ELSE 'MISSING_PAGE' END AS outcome,
    stop_page::INTEGER AS stop_page,
    coalesce(sum(size) FILTER (page_no BETWEEN 1 AND stop_page - 1), 0)::BIGINT AS records_landed,
    coalesce(sum(size) FILTER (page_no >= stop_page), 0)::BIGINT AS records_left,
    responses, unusable_responses
FROM pulls JOIN pages USING (pull_id) GROUP BY pull_id, stop_page, responses, unusable_responses
"""


def land_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw sales by arrival date and hour; count rows and source files per partition."""
    raw_df = read_table(spark, data_dir, SALES.name)
    archive = ingest.archive_by_hour(
        new_warehouse(spark), SALES.name, raw_df, "landed_at", FULL_LOAD
    )
    return (
        archive.read()
        .groupBy("dt", "hour")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("source_files"),
        )
    )


LAND_BY_HOUR_SQL = """
SELECT strftime(landed, '%Y%m%d') AS dt, hour(landed)::INTEGER AS hour, count(*) AS row_count,
    count(DISTINCT source_file) AS source_files
FROM (SELECT make_timestamp(epoch_us(landed_at)) AS landed, source_file FROM sales_transactions)
GROUP BY ALL
"""


def cast_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value in the sales files that cannot be cast to its declared type."""
    schema = StructType.fromDDL(SALES.schema)
    cast_types = {
        field.name: field.dataType for field in schema if field.dataType != StringType()
    }
    lines = extract_data_lines(read_table(spark, data_dir, "sales_file_lines"), "sales")
    raw_df = split_text_columns(lines, schema.names).withColumnRenamed(
        "source_file", "file_name"
    )
    return find_conversion_failures(raw_df, cast_types, keep=["file_name", "sales_id"])


CAST_TEXT_COLUMNS_SQL = f"""
WITH {CSV_CTES}
SELECT * FROM (
    SELECT file_name, sales_id, 'order_date' AS column_name, 'date' AS target_type,
        field[2] AS raw_value
    FROM file_sales WHERE order_date IS NULL
    UNION ALL
    SELECT file_name, sales_id, 'quantity', 'int', field[5] FROM file_sales WHERE quantity IS NULL
    UNION ALL
    SELECT file_name, sales_id, 'net_amount', 'decimal(18,2)', field[6]
    FROM file_sales WHERE net_amount IS NULL)
WHERE raw_value IS NOT NULL
"""


def sales_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales files whose header has missing, extra or reordered columns versus the schema."""
    lines = filter_matching_lines(
        read_table(spark, data_dir, "sales_file_lines"), "sales"
    )
    return detect_header_drift(lines, SALES_COLUMNS)


SALES_HEADER_DRIFT_SQL = f"""
WITH headers AS (
    SELECT file_name, {list(SALES_COLUMNS)} AS declared,
        list_transform(string_split(arg_min(line_text, line_no), ','),
            lambda name: lower(trim(name, ' "' || chr(65279)))) AS listed
    FROM sales_file_lines WHERE folder = 'sales' AND ends_with(file_name, '.csv') GROUP BY 1)
SELECT file_name,
    array_to_string([c FOR c IN declared IF c NOT IN listed], ',') AS missing_columns,
    array_to_string([c FOR c IN listed IF c NOT IN declared], ',') AS extra_columns,
    array_to_string(
        [c FOR c IN declared IF list_position(listed, c) <> list_position(declared, c)], ',')
        AS moved_columns,
    listed[:len(declared)] = declared AS is_loadable
FROM headers WHERE listed <> declared
"""


def _warehouse_with_watermarks(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with a copy of the input watermark log."""
    warehouse = new_warehouse(spark)
    ingest.record_watermarks(warehouse, read_table(spark, data_dir, "watermark_log"))
    return warehouse
