"""Common table expressions shared by the DuckDB reference queries.

They implement the warehouse logic naively, processing each dimension member's rows sequentially,
so that they share no optimizations with the Spark operators they validate.
"""

from __future__ import annotations

from starloom.queries.inputs import HISTORY_END

_SALES_CTES_TEMPLATE = """
trimmed_sales AS (
    SELECT * REPLACE (
        trim(sales_id, ' ') AS sales_id, trim(customer_id, ' ') AS customer_id,
        trim(product_id, ' ') AS product_id, upper(trim(currency, ' ')) AS currency,
        upper(trim(source_system, ' ')) AS source_system)
    FROM sales_transactions),
standard_sales AS (
    SELECT *, sales_id IS NULL OR customer_id IS NULL OR product_id IS NULL AS rejected,
        {identity} AS transaction_hash
    FROM trimmed_sales),
clean_sales AS (SELECT * FROM standard_sales WHERE NOT rejected),
latest_sales AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_hash) AS deliveries FROM clean_sales
    QUALIFY row_number() OVER (
        PARTITION BY transaction_hash ORDER BY batch_id DESC, source_file DESC, line_no DESC) = 1)
"""

SALES_CTES = _SALES_CTES_TEMPLATE.format(
    identity="sha256(concat(source_system, '|', sales_id, '|', order_date))"
)

# Reports identify a transaction by its composite key rather than a hash of the concatenated values.
REPORT_CTES = _SALES_CTES_TEMPLATE.format(
    identity="to_json([concat(source_system), concat(sales_id), concat(order_date)])::VARCHAR"
)

MASTER_CTES = """
clean_customer AS (
    SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
        trim(region, ' ') AS region, trim(channel, ' ') AS channel, last_modified, batch_id,
        make_timestamp(epoch_us(coalesce(last_modified, landed_at)))::DATE AS effective_from
    FROM customer_master WHERE customer_id IS NOT NULL),
clean_product AS (
    SELECT trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
        trim(brand, ' ') AS brand, trim(category, ' ') AS category,
        upper(trim(status, ' ')) AS status, effective_date, batch_id,
        coalesce(effective_date, make_timestamp(epoch_us(landed_at))::DATE) AS effective_from
    FROM product_master WHERE product_id IS NOT NULL)
"""

CSV_CTES = r"""
split_lines AS (
    SELECT file_name, line_no, line_text,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS field
    FROM sales_file_lines WHERE folder = 'sales' AND ends_with(file_name, '.csv')),
file_lines AS (
    SELECT *, first(field) OVER in_file AS header,
        row_number() OVER in_file > 1 AND trim(line_text, ' ') <> '' AS is_data
    FROM split_lines WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)),
file_sales AS (
    SELECT file_name, field, header, field[1] AS sales_id,
        IF(regexp_full_match(field[2], '\d{4}-\d\d-\d\d'), TRY_CAST(field[2] AS DATE), NULL)
            AS order_date,
        field[3] AS customer_id, field[4] AS product_id,
        IF(regexp_full_match(field[5], '[+-]?\d+'), TRY_CAST(field[5] AS INTEGER), NULL)
            AS quantity,
        IF(regexp_full_match(field[6], '[+-]?[\d,.]+([eE][+-]?\d\d?)?'),
           TRY_CAST(replace(field[6], ',', '') AS DECIMAL(18, 2)), NULL) AS net_amount,
        field[7] AS currency, field[8] AS source_system
    FROM file_lines WHERE is_data)
"""


def _dimension_ctes(
    entity: str, attributes: list[str], time_column: str, load_expr: str
) -> str:
    """Build the SCD Type 2 CTEs for `entity`, with one load per value of `load_expr`.

    These include ``<entity>_walk``, ``<entity>_versions`` and ``dim_<entity>``.
    """
    key = f"{entity}_id"
    attribute_list = ", ".join(attributes)
    hash_input = ", '||', ".join(attributes)
    dedup_order = ", ".join(
        f"{name} DESC NULLS LAST" for name in [time_column, "batch_id", *attributes]
    )
    unknown_values = ", ".join(["'UNKNOWN'"] * (len(attributes) + 2))
    return f"""
{entity}_candidates AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY load_id, effective_from) AS step
    FROM (
        SELECT *, {load_expr} AS load_id, sha256(concat({hash_input})) AS attribute_hash
        FROM clean_{entity}
        QUALIFY row_number() OVER (
            PARTITION BY {key}, {load_expr}, effective_from ORDER BY {dedup_order}) = 1)),
{entity}_walk AS (
    SELECT {key}, step, 'NEW' AS action, effective_from AS start_now, attribute_hash AS hash_now
    FROM {entity}_candidates WHERE step = 1
    UNION ALL
    SELECT c.{key}, c.step,
        CASE WHEN effective_from < w.start_now THEN 'BACKDATED'
            WHEN attribute_hash = w.hash_now THEN 'UNCHANGED'
            WHEN effective_from = w.start_now THEN 'CORRECTED' ELSE 'CHANGED' END AS taken,
        IF(taken = 'CHANGED', effective_from, w.start_now),
        IF(taken = 'BACKDATED', w.hash_now, attribute_hash)
    FROM {entity}_walk w JOIN {entity}_candidates c ON c.{key} = w.{key} AND c.step = w.step + 1),
{entity}_versions AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY opened, {key}, effective_from) AS {entity}_key, {key},
        {attribute_list}, attribute_hash, effective_from,
        coalesce(lead(effective_from) OVER timeline - 1, DATE '9999-12-31') AS effective_to,
        lead(effective_from) OVER timeline IS NULL AS is_current, opening_batch AS batch_id, opened
    FROM (
        SELECT *, first(load_id) OVER same_day AS opened,
            first(batch_id) OVER same_day AS opening_batch
        FROM {entity}_candidates JOIN {entity}_walk USING ({key}, step)
        WHERE action IN ('NEW', 'CHANGED', 'CORRECTED')
        WINDOW same_day AS (PARTITION BY {key}, effective_from ORDER BY step)
        QUALIFY lead(step) OVER same_day IS NULL)
    WINDOW timeline AS (PARTITION BY {key} ORDER BY effective_from)),
dim_{entity} AS (
    SELECT * EXCLUDE (opened) FROM {entity}_versions
    UNION ALL SELECT -1, {unknown_values}, DATE '1900-01-01', DATE '9999-12-31', true, 'SYSTEM')
"""


def _key_as_of(entity: str, load_expr: str) -> str:
    return f"""coalesce((
        SELECT arg_max({entity}_key, effective_from) FROM {entity}_versions v
        WHERE v.{entity}_id = s.{entity}_id AND effective_from <= order_date AND opened <= {load_expr}
    ), -1)"""


def _first_covering_load(entity: str) -> str:
    return f"""IF(s.{entity}_key = -1, (
        SELECT min(opened) FROM {entity}_versions v
        WHERE v.{entity}_id = s.{entity}_id AND effective_from <= order_date), NULL)"""


def _star_ctes(load_expr: str, sales_ctes: str = SALES_CTES) -> str:
    """Build the star schema CTEs, with one refresh per value of `load_expr`.

    `load_expr` is a SQL expression over `batch_id`. `loaded_fact` is the fact table before
    late-arriving dimension keys are resolved, and `fact_sales` is the table after resolution.
    """
    customer_attributes = ["customer_name", "region", "channel"]
    product_attributes = ["product_name", "brand", "category", "status"]
    return f"""WITH RECURSIVE {sales_ctes}, {MASTER_CTES},
{_dimension_ctes("customer", customer_attributes, "last_modified", load_expr)},
{_dimension_ctes("product", product_attributes, "effective_date", load_expr)},
written_facts AS MATERIALIZED (
    SELECT *, strftime(order_date, '%Y%m%d')::INTEGER AS date_key,
        {_key_as_of("customer", "fact_batch_id")} AS customer_key,
        {_key_as_of("product", "fact_batch_id")} AS product_key
    FROM (
        SELECT *, {load_expr} AS fact_batch_id FROM clean_sales
        QUALIFY row_number() OVER (PARTITION BY transaction_hash, {load_expr}
            ORDER BY batch_id DESC, source_file DESC, line_no DESC) = 1) s),
loaded_fact AS (
    SELECT *, -1 IN (customer_key, product_key) AS needs_resolution,
        {_first_covering_load("customer")} AS customer_repair,
        {_first_covering_load("product")} AS product_repair
    FROM written_facts s
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY fact_batch_id DESC) = 1),
fact_sales AS (
    SELECT * REPLACE (-1 IN (customer_key, product_key) AS needs_resolution)
    FROM (
        SELECT * REPLACE (
            greatest(s.customer_key, {_key_as_of("customer", "customer_repair")}) AS customer_key,
            greatest(s.product_key, {_key_as_of("product", "product_repair")}) AS product_key)
        FROM loaded_fact s))
"""


ONE_LOAD_CTES = _star_ctes("left(batch_id, 0)")
REPORT_STAR_CTES = _star_ctes("left(batch_id, 0)", REPORT_CTES)
LOAD_PER_BATCH_CTES = _star_ctes("batch_id")
TWO_LOADS_CTES = _star_ctes(f"IF(batch_id <= '{HISTORY_END}', 'LOAD_1', 'LOAD_2')")

# The bridge table after both loads and late-arriving key resolution.
TWO_LOADS_WITH_BRIDGE_CTES = f"""{TWO_LOADS_CTES},
misses AS (
    SELECT transaction_hash, 'customer' AS dimension_name, customer_id AS natural_key,
        fact_batch_id
    FROM written_facts WHERE customer_key = -1
    UNION ALL
    SELECT transaction_hash, 'product', product_id, fact_batch_id
    FROM written_facts WHERE product_key = -1),
bridge AS (
    SELECT sha256(concat_ws('|', transaction_hash, dimension_name, natural_key))
            AS resolution_hash,
        transaction_hash, sales_id AS transaction_id, dimension_name, natural_key,
        order_date AS transaction_date, dimension_name || '_key' AS fact_key_column,
        first_missed AS batch_id,
        IF(IF(dimension_name = 'customer', customer_key, product_key) = -1, 'PENDING', 'RESOLVED')
            AS resolution_status,
        nullif(IF(dimension_name = 'customer', customer_key, product_key), -1)
            AS resolved_surrogate_key
    FROM fact_sales JOIN (
        SELECT transaction_hash, dimension_name, natural_key,
            min(fact_batch_id) AS first_missed, max(fact_batch_id) AS fact_batch_id
        FROM misses GROUP BY ALL) USING (transaction_hash, fact_batch_id))
"""

FACT_COLUMNS = """transaction_hash, sales_id, date_key, customer_key, product_key, quantity,
    net_amount, currency, source_system, batch_id, needs_resolution"""

IN_CALENDAR = "order_date BETWEEN DATE '2024-01-01' AND DATE '2030-12-31'"
