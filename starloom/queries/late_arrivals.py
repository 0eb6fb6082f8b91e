"""Queries that find and repair facts with late-arriving customer or product dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.analytics import reports
from starloom.analytics.stewardship import missing_members
from starloom.operators.bridge import (
    IS_PENDING,
    IS_RESOLVED,
    bridge_counts,
    bridge_entries,
    sort_by_member,
    repair_outcomes,
)
from starloom.operators.facts import build_facts, project_fact
from starloom.operators.star import Star, build_coverage_dimensions
from starloom.plans.rekey import rekey_fact
from starloom.plans.repair import repair_fact
from starloom.queries.facts import build_loaded_warehouse
from starloom.queries.inputs import (
    FACT_SALES,
    FULL_LOAD,
    REPORTED_SALES,
    SALES,
    TWO_LOADS,
    build_star,
    read_clean_feeds,
    filter_batches,
)
from starloom.queries.shared_sql import (
    TWO_LOADS_CTES,
    TWO_LOADS_WITH_BRIDGE_CTES,
    ONE_LOAD_CTES,
    REPORT_STAR_CTES,
)
from starloom.session import union_all

AGING_DAY = date(2026, 2, 2)

_ENTRY_COLUMNS = (
    "resolution_hash",
    "transaction_hash",
    "transaction_id",
    "dimension_name",
    "natural_key",
    "transaction_date",
    "fact_key_column",
)

_MISSES_SQL = """
misses AS (
    SELECT *, 'customer' AS dimension_name, customer_id AS natural_key,
        customer_id IN (SELECT customer_id FROM clean_customer) AS is_listed
    FROM loaded_fact WHERE customer_key = -1
    UNION ALL
    SELECT *, 'product', product_id, product_id IN (SELECT product_id FROM clean_product)
    FROM loaded_fact WHERE product_key = -1)
"""


def unresolved_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts left unresolved by a full load, with any keys that did resolve."""
    fact, _ = build_star(spark, data_dir, FACT_SALES.links)
    return reports.unresolved_facts(fact).select(
        "transaction_hash",
        "sales_id",
        "date_key",
        "customer_key",
        "product_key",
        "net_amount",
    )


UNRESOLVED_FACTS_SQL = f"""{ONE_LOAD_CTES}
SELECT transaction_hash, sales_id, date_key, customer_key, product_key, net_amount
FROM loaded_fact WHERE needs_resolution
"""


def pending_bridge_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge after a full load, with one entry per fact and unmatched dimension."""
    sources = read_clean_feeds(spark, data_dir)
    dimensions = build_coverage_dimensions(sources, FACT_SALES.links)
    facts = build_facts(sources[SALES.name], dimensions, FACT_SALES)
    entries = bridge_entries(project_fact(facts, FACT_SALES, FULL_LOAD), FACT_SALES)
    return sort_by_member(
        entries.select(*_ENTRY_COLUMNS, "fact_table_name", "resolution_status")
    )


PENDING_BRIDGE_ENTRIES_SQL = f"""{ONE_LOAD_CTES}, {_MISSES_SQL}
SELECT sha256(concat_ws('|', transaction_hash, dimension_name, natural_key)) AS resolution_hash,
    transaction_hash, sales_id AS transaction_id, dimension_name, natural_key,
    order_date AS transaction_date, dimension_name || '_key' AS fact_key_column,
    'fact_sales' AS fact_table_name, 'PENDING' AS resolution_status
FROM misses
"""


def pending_key_aging(
    spark: SparkSession, data_dir: str, as_of: date = AGING_DAY
) -> DataFrame:
    """Report the pending fact count, age and cause for each unmatched customer or product key."""
    sources = read_clean_feeds(spark, data_dir)
    dimensions = build_coverage_dimensions(sources, FACT_SALES.links)
    return missing_members(
        sources[SALES.name], dimensions, REPORTED_SALES, "net_amount", as_of
    )


PENDING_KEY_AGING_SQL = f"""{REPORT_STAR_CTES}, {_MISSES_SQL}
SELECT dimension_name, natural_key, count(*) AS pending_facts,
    sum(net_amount)::DECIMAL(28, 2) AS net_amount,
    make_timestamp(epoch_us(min(landed_at)))::DATE AS first_landed,
    (DATE '{AGING_DAY}' - first_landed)::INTEGER AS age_days,
    IF(is_listed, 'DATE_NOT_COVERED', 'NO_MEMBER') AS cause
FROM misses GROUP BY dimension_name, natural_key, is_listed
"""


def resolve_late_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history and later batches, repair the stored fact, and return the bridge."""
    warehouse = build_loaded_warehouse(spark, data_dir, TWO_LOADS)
    repair_fact(warehouse, FACT_SALES)
    return warehouse.serve("gold", FACT_SALES.bridge).select(
        *_ENTRY_COLUMNS, "batch_id", "resolution_status", "resolved_surrogate_key"
    )


RESOLVE_LATE_DIMENSIONS_SQL = f"{TWO_LOADS_WITH_BRIDGE_CTES} SELECT * FROM bridge"


def bridge_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bridge entries by dimension and status, before and after repair."""
    star = _build_star_with_two_loads(spark, data_dir)
    phases = {"before": star, "after": star.repair()}
    return union_all(
        bridge_counts(state.bridge).select(F.lit(phase).alias("phase"), "*")
        for phase, state in phases.items()
    )


BRIDGE_STATUS_SQL = f"""{TWO_LOADS_WITH_BRIDGE_CTES}
SELECT 'before' AS phase, dimension_name, 'PENDING' AS resolution_status, count(*) AS entries
FROM bridge GROUP BY dimension_name
UNION ALL SELECT 'after', dimension_name, resolution_status, count(*) FROM bridge GROUP BY ALL
"""


def resolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repair outcomes per dimension, with the number of facts still unresolved."""
    star = _build_star_with_two_loads(spark, data_dir)
    repaired_bridge = star.repair().bridge
    unresolved_count = repaired_bridge.filter(IS_PENDING).agg(
        F.count_distinct("transaction_hash")
    )
    return (
        repair_outcomes(star.bridge, repaired_bridge.filter(IS_RESOLVED), FACT_SALES)
        .withColumn("facts_still_unresolved", unresolved_count.scalar())
        .selectExpr(
            "*",
            "IF(facts_still_unresolved = 0, 'OK', 'PARTIAL_RESOLUTION') AS run_status",
        )
    )


RESOLUTION_SUMMARY_SQL = f"""{TWO_LOADS_WITH_BRIDGE_CTES},
counts AS (
    SELECT dimension_name, count(resolution_hash) AS pending,
        count(resolved_surrogate_key) AS resolved,
        (SELECT count(*) FROM fact_sales WHERE needs_resolution) AS facts_still_unresolved
    FROM (VALUES ('customer'), ('product')) links(dimension_name)
    LEFT JOIN bridge USING (dimension_name) GROUP BY dimension_name)
SELECT dimension_name, pending, resolved, pending - resolved AS still_pending,
    CASE WHEN pending = 0 THEN 'NOTHING_TO_DO' WHEN resolved = 0 THEN 'UNRESOLVABLE' ELSE 'OK' END
        AS status,
    facts_still_unresolved, IF(facts_still_unresolved = 0, 'OK', 'PARTIAL_RESOLUTION') AS run_status
FROM counts
"""


def unresolved_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts still unresolved after repair, with their unmatched natural keys."""
    star = _build_star_with_two_loads(spark, data_dir).repair()
    return reports.diagnose_unresolved(star.fact, star.bridge, FACT_SALES).select(
        "transaction_hash",
        "sales_id",
        "customer_key",
        "product_key",
        "net_amount",
        "fact_batch_id",
        "unresolved_customer_nk",
        "unresolved_product_nk",
    )


UNRESOLVED_DIAGNOSIS_SQL = f"""{TWO_LOADS_CTES}
SELECT transaction_hash, sales_id, customer_key, product_key, net_amount, fact_batch_id,
    IF(customer_key = -1, customer_id, NULL) AS unresolved_customer_nk,
    IF(product_key = -1, product_id, NULL) AS unresolved_product_nk
FROM fact_sales WHERE needs_resolution
"""


def rekey_outdated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey facts whose dimension version was expired by a backdated change; return the changes."""
    warehouse = build_loaded_warehouse(spark, data_dir, TWO_LOADS)
    repair_fact(warehouse, FACT_SALES)
    _run, changes = rekey_fact(warehouse, FACT_SALES)
    return changes.withColumnRenamed("transaction_date", "order_date")


REKEY_OUTDATED_FACTS_SQL = f"""{TWO_LOADS_CTES}
SELECT transaction_hash, 'customer' AS dimension_name, order_date, f.customer_key AS old_key,
    v.customer_key AS new_key
FROM fact_sales f JOIN customer_versions v USING (customer_id)
WHERE order_date BETWEEN effective_from AND effective_to
    AND f.customer_key NOT IN (-1, v.customer_key)
UNION ALL
SELECT transaction_hash, 'product', order_date, f.product_key, v.product_key
FROM fact_sales f JOIN product_versions v USING (product_id)
WHERE order_date BETWEEN effective_from AND effective_to
    AND f.product_key NOT IN (-1, v.product_key)
"""


def _build_star_with_two_loads(spark: SparkSession, data_dir: str) -> Star:
    sources = read_clean_feeds(spark, data_dir)
    (initial_load_id, initial_batches), (incremental_load_id, incremental_batches) = (
        TWO_LOADS.items()
    )
    star = Star.first_load(
        FACT_SALES, filter_batches(sources, initial_batches), initial_load_id
    )
    return star.load(filter_batches(sources, incremental_batches), incremental_load_id)
