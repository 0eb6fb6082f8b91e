"""Load data from landing through Bronze to Silver, with validation and quarantine.

Any number of batches are processed in one set of Spark jobs. Each is still counted, validated and
logged as a separate run, and overwrites its own partition, so retries create no duplicates. Counts,
check results and log rows stay in Spark; only partition names go through the catalog.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.batches import ALL_BATCHES, Batches
from starloom.operators.conform import enforce_required
from starloom.operators.quality import RuleEvaluator, is_rejected, quarantine_rows
from starloom.operators.standardize import (
    apply_schema,
    silver_rules,
    add_batch_metadata,
    standardize,
)
from starloom.plans.audit import Run
from starloom.plans.warehouse import Warehouse
from starloom.session import (
    checkpointed,
    empty_frame,
    records_frame,
    run_concurrently,
    union_all,
)
from starloom.sources.files import FileSource
from starloom.specs import Dataset
from starloom.storage.layout import repartition_for_write, compute_partition_stats
from starloom.storage.tables import (
    ALL_PARTITIONS,
    PartitionFilter,
    make_partition_filter,
)


def standardize_batches(
    warehouse: Warehouse,
    dataset: Dataset,
    batches: Batches = ALL_BATCHES,
    landed: DataFrame | None = None,
) -> Run:
    """Load `batches` from `landed` if given, otherwise from the dataset's landing table.

    Each of the run's `batches` has status DQ_FAILED if an error-level rule is violated, otherwise
    OK. Its details include ``bronze_rows`` and ``error_rows``.
    """
    with _track_silver_run(warehouse, dataset, f"landing.{dataset.name}") as run:
        requested_ids = batches.ids or ()
        run.batches = _create_batch_ids_df(warehouse, requested_ids)
        if landed is None:
            landed = warehouse.landed_rows(dataset, batches)
        _load_batches(
            warehouse,
            dataset,
            apply_schema(batches.select(landed), dataset),
            requested_ids,
            run,
        )
    return run


def standardize_files(
    warehouse: Warehouse,
    dataset: Dataset,
    folder: str,
    pattern: str | None = None,
    batch_id: str | None = None,
) -> Run:
    """Load the matching files in `folder`, as a single batch if `batch_id` is given.

    Otherwise each file takes its batch ID from its folder, or is treated as its own batch.
    """
    with _track_silver_run(warehouse, dataset, folder) as run:
        requested_ids = [batch_id] if batch_id else []
        run.batches = _create_batch_ids_df(warehouse, requested_ids)
        source = FileSource(warehouse.spark, folder, dataset.files, pattern)
        rows = source.typed_rows(dataset)
        if batch_id:
            rows = rows.withColumn("batch_id", F.lit(batch_id))
        elif "batch_id" not in rows.columns:
            requested_ids, run.batches = source.names, _create_batch_ids_df(
                warehouse, source.names
            )
            rows = rows.withColumn("batch_id", F.col("source_file"))
        _load_batches(warehouse, dataset, rows, requested_ids, run)
    return run


def standardize_datasets(
    warehouse: Warehouse,
    landed: Mapping[str, DataFrame | None],
    batches: Batches = ALL_BATCHES,
) -> list[Run]:
    """Load datasets concurrently, each from its DataFrame or, if None, its landing table.

    A failed load does not stop the others; its error is raised after all have finished.
    """
    load_tasks = [
        partial(
            standardize_batches,
            warehouse,
            warehouse.model.datasets[name],
            batches,
            rows,
        )
        for name, rows in landed.items()
    ]
    return run_concurrently(warehouse.spark, load_tasks)


def inspect_batches(warehouse: Warehouse, dataset: Dataset, landed: DataFrame) -> Run:
    """Evaluate and log the dataset's rules on every batch of `landed` without loading it.

    No layer is written, so no rows can be lost and a `row_count` rule always passes.
    """
    rules = silver_rules(dataset)
    target = f"silver.{dataset.name}"
    source = f"landing.{dataset.name}"
    with warehouse.audit.track("inspect", "silver", source, target, rules=rules) as run:
        rows = standardize(apply_schema(landed, dataset), dataset)
        evaluator = RuleEvaluator(rows, rules, warehouse.parents_of(rules))
        row_count = F.col("rows_checked")
        checks = evaluator.verdicts(
            dict.fromkeys(("source", "bronze", "silver"), row_count)
        )
        counts = evaluator.counts(["batch_id"])
        run.split(counts.select("batch_id", row_count.alias("rows_read"), checks))
    return run


def create_silver(warehouse: Warehouse, dataset: Dataset) -> None:
    """Create the dataset's Bronze, Silver and error tables if they do not exist."""
    now = warehouse.clock()
    bronze_df = add_batch_metadata(empty_frame(warehouse.spark, dataset.schema), now)
    silver_df = standardize(bronze_df, dataset)
    errors_df = quarantine_rows(silver_df, (), now)
    warehouse.table("bronze", dataset.name).create(bronze_df.schema)
    warehouse.table("silver", dataset.name).create(silver_df.schema)
    warehouse.table("silver", dataset.error_table_name).create(errors_df.schema)


def store_rejected(
    warehouse: Warehouse, dataset: Dataset, rows: DataFrame, rejected_at: datetime
) -> None:
    """Write standardized `rows` that violate an error-level rule to the error table, by batch."""
    errors_df = quarantine_rows(rows, silver_rules(dataset), rejected_at)
    warehouse.table("silver", dataset.error_table_name).write_batches(errors_df)


def roll_back_batch(warehouse: Warehouse, dataset: Dataset, batch_id: str) -> Run:
    """Drop a batch's partitions from Silver, the error table, and Bronze if it retains batches.

    No data files are read or rewritten. The status is SKIPPED if no table contains the batch.
    """
    tables = [
        warehouse.table("silver", dataset.name),
        warehouse.table("silver", dataset.error_table_name),
        warehouse.table("bronze", dataset.name),
    ]
    target = f"silver.{dataset.name}"
    with warehouse.audit.track("rollback", "silver", None, target, batch_id) as run:
        run.status = "SKIPPED"
        for table in tables:
            if table.drop_partitions(make_partition_filter(batch_id={batch_id})):
                run.status = "OK"
    return run


def _track_silver_run(
    warehouse: Warehouse, dataset: Dataset, source: str
) -> AbstractContextManager[Run]:
    target = f"silver.{dataset.name}"
    rules = silver_rules(dataset)
    return warehouse.audit.track("standardize", "silver", source, target, rules=rules)


def _create_batch_ids_df(
    warehouse: Warehouse, batch_ids: Collection[str]
) -> DataFrame | None:
    records = [{"batch_id": batch_id} for batch_id in dict.fromkeys(batch_ids)]
    return (
        records_frame(warehouse.spark, records, "batch_id string") if records else None
    )


def _load_batches(
    warehouse: Warehouse,
    dataset: Dataset,
    typed_df: DataFrame,
    requested_ids: Collection[str],
    run: Run,
) -> None:
    """Write the Bronze, Silver and error tables from `typed_df`, and split `run` by batch.

    Batches in `requested_ids`, which `run` already lists, are overwritten and logged even if empty.
    """
    spark = warehouse.spark
    rules = silver_rules(dataset)
    bronze_table = warehouse.table("bronze", dataset.name)
    silver_table = warehouse.table("silver", dataset.name)
    error_table = warehouse.table("silver", dataset.error_table_name)

    count_source = partial(
        checkpointed, compute_partition_stats(typed_df, ["batch_id"])
    )
    write_bronze = partial(
        bronze_table.stage,
        add_batch_metadata(typed_df, run.started_at),
        rebalance=False,
    )
    bronze, partition_stats = run_concurrently(spark, [write_bronze, count_source])
    source_counts = partition_stats.selectExpr("batch_id", "size AS rows_read")
    if requested_ids:
        source_counts = union_all([source_counts, run.batches])
    run.batches = source_counts.select("batch_id").distinct()

    # Everything below reads from Bronze, so the raw text is parsed only once.
    rows = standardize(bronze.read(), dataset)
    batch_ids = {*requested_ids, *bronze.values("batch_id")}
    bronze_table.publish(
        bronze, replacing=_overwrite_filter(dataset.bronze_mode, batch_ids)
    )
    evaluator = RuleEvaluator(rows, rules, warehouse.parents_of(rules))
    reject_condition = is_rejected(rows, rules)
    silver_df = rows if dataset.keep_rejected else rows.filter(~reject_condition)
    repartitioned_df = repartition_for_write(
        enforce_required(silver_df, dataset.required), "batch_id", partition_stats
    )
    tasks = [
        partial(silver_table.stage, repartitioned_df, rebalance=False),
        partial(error_table.stage, quarantine_rows(rows, rules, run.started_at)),
        partial(
            checkpointed, evaluator.counts(["batch_id"], rows_rejected=reject_condition)
        ),
    ]
    silver, errors, counts = run_concurrently(spark, tasks)
    batch_ids |= silver.values("batch_id") | errors.values("batch_id")
    silver_table.publish(
        silver, replacing=_overwrite_filter(dataset.silver_mode, batch_ids)
    )
    error_table.publish(errors, replacing=make_partition_filter(batch_id=batch_ids))

    silver_counts = (
        silver.read().groupBy("batch_id").agg(F.count("*").alias("rows_written"))
    )
    run.split(
        _evaluate_batches(
            union_all([source_counts, counts, silver_counts]), dataset, evaluator
        )
    )


def _evaluate_batches(
    counts: DataFrame, dataset: Dataset, evaluator: RuleEvaluator
) -> DataFrame:
    """Return one row per batch with its row counts and check results.

    Quarantined rows are not lost, so they count towards Silver in row count reconciliation.
    """
    count_columns = counts.drop("batch_id").columns
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns]
    silver_total = F.col("rows_written") + (
        0 if dataset.keep_rejected else F.col("rows_rejected")
    )
    layer_counts = {
        "source": F.col("rows_read"),
        "bronze": F.col("rows_checked"),
        "silver": silver_total,
    }
    details = layer_counts["bronze"].alias("bronze_rows"), evaluator.error_rows().alias(
        "error_rows"
    )
    return (
        counts.groupBy("batch_id")
        .agg(*sums)
        .withColumns(
            {"details": F.struct(*details), "checks": evaluator.verdicts(layer_counts)}
        )
        .select(
            "batch_id",
            "rows_read",
            "rows_written",
            "rows_rejected",
            "details",
            "checks",
        )
    )


def _overwrite_filter(mode: str, batch_ids: Collection[str]) -> PartitionFilter:
    return (
        ALL_PARTITIONS
        if mode == "overwrite"
        else make_partition_filter(batch_id=batch_ids)
    )
