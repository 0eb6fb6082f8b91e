"""Reconcile landed rows across layers and explain why some are missing from reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal, utc_date
from starloom.functions.text import concat_matching_names, quoted
from starloom.operators.bridge import known_members
from starloom.operators.calendar import in_calendar
from starloom.operators.facts import Dimensions, build_facts, with_business_key
from starloom.operators.merge import latest_by_key
from starloom.operators.skew import join_summary, with_lookback_window, skew_join
from starloom.session import checkpointed, union_all
from starloom.specs import Calendar, Dimension, Fact

# Columns that define the arrival order of rows in landed files.
_FILE_ORDER = ("batch_id", "source_file", "line_no")

# A transaction's rows are compared in per-file chunks of this many lines.
_LINES_PER_CHUNK = 50_000


def reconcile_layers(
    source: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    rejected: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Count rows per batch and layer, and flag whether Bronze and Silver reconcile to source."""
    layers = {"source": source, "bronze": bronze, "silver": silver}
    layers |= {"rejected": rejected, "fact": fact}
    row_counts = union_all(
        rows.groupBy("batch_id").agg(F.count("*").alias(name))
        for name, rows in layers.items()
    )
    totals = [F.expr(f"coalesce(sum({name}), 0) AS {name}_rows") for name in layers]
    return (
        row_counts.groupBy("batch_id")
        .agg(*totals)
        .selectExpr(
            "*",
            "bronze_rows = source_rows AS bronze_matches",
            "silver_rows + rejected_rows = source_rows AS silver_matches",
        )
    )


def reconcile_amounts(
    accepted: DataFrame,
    rejected: DataFrame,
    dimensions: Dimensions,
    spec: Fact,
    calendar: Calendar,
    amount_column: str,
) -> DataFrame:
    """Return the `row_count` and `amount_column` total of landed rows per batch and `outcome`.

    Each row has one outcome: REJECTED, SUPERSEDED by a later delivery, UNRESOLVED,
    OUTSIDE_CALENDAR or REPORTED. Superseded totals are computed as accepted rows minus facts,
    which avoids a second pass over each transaction's deliveries.
    """
    fact_outcome = (
        F.when(F.col("needs_resolution"), "UNRESOLVED")
        .when(in_calendar(F.col(spec.date_column), calendar), "REPORTED")
        .otherwise("OUTSIDE_CALENDAR")
    )
    outcomes = [
        (rejected, F.lit("REJECTED")),
        (accepted, F.lit("SUPERSEDED")),
        (build_facts(accepted, dimensions, spec), fact_outcome),
    ]
    totals = union_all(
        rows.groupBy("batch_id", outcome.alias("found")).agg(
            F.count("*").alias("size"),
            F.count(amount_column).alias("priced"),
            F.sum(amount_column).alias("total"),
        )
        for rows, outcome in outcomes
    )
    signed_outcomes = F.expr(
        """
        explode(IF(found IN ('REJECTED', 'SUPERSEDED'),
                   map(found, 1), map(found, 1, 'SUPERSEDED', -1))) AS (outcome, sign)"""
    )
    net_amount = F.expr(
        "IF(sum(sign * priced) > 0, sum(IF(sign > 0, total, -total)), NULL)"
    )
    return (
        totals.select("*", signed_outcomes)
        .groupBy("batch_id", "outcome")
        .agg(
            F.expr("sum(sign * size) AS row_count"),
            net_amount.cast(totals.schema["total"].dataType).alias(amount_column),
        )
        .filter("row_count > 0")
    )


def missing_members(
    rows: DataFrame, dimensions: Dimensions, spec: Fact, amount_column: str, as_of: date
) -> DataFrame:
    """Return the count, total amount and age of unresolved facts per dimension and natural key.

    `cause` is NO_MEMBER if the key is absent from the dimension, otherwise DATE_NOT_COVERED.
    """
    unresolved = build_facts(rows, dimensions, spec, keep=["landed_at"]).filter(
        "needs_resolution"
    )
    lookup_results = [
        F.struct(
            F.lit(link.name).alias("dimension_name"),
            F.col("missed")[link.name].alias("natural_key"),
            (F.col(link.key_column) == link.dimension.unknown_key).alias("is_missed"),
        )
        for link in spec.links
    ]
    members = known_members(dimensions, spec).withColumn(
        "cause", F.lit("DATE_NOT_COVERED")
    )
    first_landed = utc_date(F.min("landed_at"))
    return (
        unresolved.select(
            amount_column, "landed_at", F.inline(F.array(*lookup_results))
        )
        .filter("is_missed")
        .groupBy("dimension_name", "natural_key")
        .agg(
            F.count("*").alias("pending_facts"),
            F.sum(amount_column).alias(amount_column),
            first_landed.alias("first_landed"),
            F.datediff(date_literal(as_of), first_landed).alias("age_days"),
        )
        .join(members, ["dimension_name", "natural_key"], "left")
        .fillna("NO_MEMBER", subset=["cause"])
    )


def restatements(
    rows: DataFrame, spec: Fact, compare_columns: Sequence[str], amount_column: str
) -> DataFrame:
    """Return the landed rows that differ from their transaction's previous delivery.

    `changed_columns` lists the `compare_columns` that differ, and `amount_change` is the delta
    in `amount_column`, which must be one of them. Duplicates of the same line count once.
    """
    required_columns = dict.fromkeys(
        [*_FILE_ORDER, spec.id_column, *spec.hash_columns, *compare_columns]
    )
    lines = with_business_key(rows.selectExpr(*map(quoted, required_columns)), spec)
    with_previous = with_lookback_window(
        _filter_redelivered(lines).distinct(),
        "previous",
        lambda window: F.lag(F.struct(*compare_columns)).over(window),
        group=["business_key"],
        order=_FILE_ORDER,
        stretch=F.expr(
            f"struct(batch_id, source_file, line_no div {_LINES_PER_CHUNK})"
        ),
    )
    previous = F.col("previous")
    changed = concat_matching_names(
        {name: ~F.col(name).eqNullSafe(previous[name]) for name in compare_columns}
    )
    amount_change = F.zeroifnull(amount_column) - F.zeroifnull(previous[amount_column])
    return (
        with_previous.filter(previous.isNotNull())
        .withColumns({"changed_columns": changed, "amount_change": amount_change})
        .filter("changed_columns <> ''")
        .drop("previous", "business_key")
    )


def _filter_redelivered(lines: DataFrame) -> DataFrame:
    """Filter out single-row transactions, which are the vast majority.

    Rows are counted by a 64-bit hash of the business key. A collision only keeps a few extra rows.
    """
    hashed = lines.withColumn("_hash", F.xxhash64("business_key"))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1").drop("count")
    return join_summary(hashed, duplicate_hashes, ["_hash"], "left_semi").drop("_hash")


def trace_rejected_rows(
    accepted: DataFrame, rejected: DataFrame, spec: Fact
) -> DataFrame:
    """Return each rejected line of the landed files with the outcome of its transaction.

    The `outcome` is UNTRACEABLE if the id is null, MISSING if no row of the transaction was
    accepted, REPLACED if one was accepted later, otherwise EARLIER_ROW_STANDS.
    """
    arrival_order = F.struct(*_FILE_ORDER)
    join_keys = ["business_key"]
    rejected_lines = checkpointed(
        with_business_key(rejected, spec)
        .select(*join_keys, *_FILE_ORDER, spec.id_column)
        .distinct()
    )
    last_accepted = (
        join_summary(
            with_business_key(accepted, spec),
            rejected_lines.select(join_keys).distinct(),
            join_keys,
        )
        .groupBy(join_keys)
        .agg(F.max(arrival_order).alias("last"))
    )
    outcome = (
        F.when(F.col(spec.id_column).isNull(), "UNTRACEABLE")
        .when(F.col("last").isNull(), "MISSING")
        .when(F.col("last") > arrival_order, "REPLACED")
        .otherwise("EARLIER_ROW_STANDS")
    )
    joined = skew_join(rejected_lines, last_accepted, join_keys, "left")
    return joined.withColumn("outcome", outcome).drop("business_key", "last")


def diff_extracts(rows: DataFrame, spec: Dimension) -> DataFrame:
    """Return the members ADDED, DROPPED or CHANGED between consecutive full extracts.

    Dimensions do not record deletes, so they are only visible here. Null and empty attributes
    are treated as equal.
    """
    key = spec.natural_key
    snapshots = latest_by_key(
        rows.filter(F.col(key).isNotNull()).select(
            key, "batch_id", spec.effective_column, *spec.tracked
        ),
        (key, "batch_id"),
        (spec.effective_column, *spec.tracked),
    )
    # An unpartitioned window is safe here: there is only one row per batch.
    batch_window = Window.orderBy("batch_id")
    adjacent_batches = (
        rows.filter(F.col(key).isNotNull())
        .select("batch_id")
        .distinct()
        .withColumn("before", F.lag("batch_id").over(batch_window))
        .withColumn("after", F.lead("batch_id").over(batch_window))
    )
    member_window = Window.partitionBy(key).orderBy("batch_id")
    values = F.array(
        *[F.expr(f"coalesce(string({quoted(name)}), '')") for name in spec.tracked]
    )
    changes = F.expr("""
        stack(2,
            batch_id, before,
            CASE WHEN NOT listed_before <=> before THEN 'ADDED' WHEN differs THEN 'CHANGED' END,
            after, batch_id,
            CASE WHEN NOT listed_after <=> after THEN 'DROPPED' END
        ) AS (batch_id, previous_batch_id, change)""")
    return (
        join_summary(snapshots, adjacent_batches, ["batch_id"])
        .withColumns(
            {
                "listed_before": F.lag("batch_id").over(member_window),
                "listed_after": F.lead("batch_id").over(member_window),
                "differs": values != F.lag(values).over(member_window),
            }
        )
        .select(key, changes)
        .filter("change IS NOT NULL")
    )
