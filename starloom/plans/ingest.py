"""Ingest source data into landing: file copies, incremental extracts and paginated API pulls."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.batches import Batches
from starloom.functions.dates import date_key, utc_date
from starloom.functions.text import quoted
from starloom.plans.audit import Run
from starloom.plans.warehouse import Warehouse
from starloom.session import checkpointed, records_frame
from starloom.sources.files import FileSource
from starloom.sources.incremental import (
    compute_watermark_updates,
    filter_changed_rows,
    get_last_watermarks,
    compute_next_watermark,
)
from starloom.sources.paged import parse_page_records, summarize_pull_outcomes
from starloom.specs import Dataset, require
from starloom.storage.layout import needs_shuffle, compute_partition_stats
from starloom.storage.tables import Table, make_partition_filter

# A DataFrame, or a callable returning one. Callables run inside the tracked run, so their
# failures are logged.
Source = DataFrame | Callable[[], DataFrame]


class IncompletePullError(RuntimeError):
    """Raised when a pull fails to fetch a page or reaches its page limit."""


def land_files(
    warehouse: Warehouse,
    dataset: Dataset,
    folder: str,
    batch_id: str,
    pattern: str | None = None,
) -> Run:
    """Copy matching CSV files from a drop folder to landing, overwriting the batch.

    Values are copied as strings, and undeclared fields are preserved. Each row starts with its
    line number and its file's arrival time, which are used later for deduplication.
    The audit table ``<dataset>_files`` records `rows_copied` for each `file_name`.
    """
    require(dataset.files.format == "csv", f"{dataset.name}: only CSV files are copied")
    spark = warehouse.spark
    landing = warehouse.landing(dataset.name)
    with _track_landing_run(
        warehouse, "file_ingestion", folder, dataset, batch_id
    ) as run:
        source = FileSource(spark, folder, dataset.files, pattern)
        columns = source.field_names(StructType.fromDDL(dataset.schema).names)
        raw_df = source.rows(
            StructType([StructField(name, StringType()) for name in columns])
        )
        landing_df = raw_df.select(
            "line_no", "landed_at", *map(quoted, columns), "source_file"
        )
        landing.write(
            landing_df.withColumn("batch_id", F.lit(batch_id)),
            replacing=make_partition_filter(batch_id={batch_id}),
            subfolders=["source_file"],
            empty_is_null=True,
        )
        landed_counts = (
            landing.read(Batches.named(batch_id)).groupBy("source_file").count()
        )
        files_df = records_frame(
            spark, [{"name": name} for name in source.names], "name string"
        )
        file_stats = files_df.join(
            landed_counts, F.expr("name = source_file"), "left"
        ).select(
            F.col("name").alias("file_name"),
            F.coalesce("count", F.lit(0)).alias("rows_copied"),
            F.lit(batch_id).alias("batch_id"),
        )
        file_audit = warehouse.table("audit", f"{dataset.name}_files").write_batches(
            file_stats, [batch_id]
        )
        run.rows_read = run.rows_written = (
            file_audit.read().agg(F.sum("rows_copied")).first()[0] or 0
        )
        run.details["files"] = len(source.names)
    return run


def extract_incremental(
    warehouse: Warehouse,
    dataset: Dataset,
    source: Source,
    column: str,
    batch_id: str,
    lookback: timedelta = timedelta(0),
) -> Run:
    """Land the rows whose `column` is after the last watermark, then record the new watermark.

    The new watermark is computed before the copy, so rows that change during it are left for the
    next run. Landed rows are partitioned by their starting watermark. A retry starts from the same
    watermark and overwrites them, regardless of its batch ID. `lookback` re-reads that interval
    before the watermark, for sources that commit rows late; the dimension merge ignores the
    resulting duplicates.
    """
    watermark_log = warehouse.audit.watermarks
    landing = warehouse.landing(dataset.name)
    with _track_landing_run(
        warehouse, "incremental_ingestion", dataset.name, dataset, batch_id
    ) as run:
        source = _resolve_source(source)
        last_watermark = get_last_watermarks(watermark_log.read(), [dataset.name])[
            dataset.name
        ]
        new_watermark = compute_next_watermark(source, column, last_watermark)
        partition_value = f"{last_watermark:%Y%m%dT%H%M%S%f}"
        rows = (
            filter_changed_rows(
                source, column, last_watermark - lookback, new_watermark
            )
            .select(*map(quoted, StructType.fromDDL(dataset.schema).names))
            .withColumns(
                {**_landing_metadata(run), "after_mark": F.lit(partition_value)}
            )
        )
        landing.write(
            rows,
            make_partition_filter(after_mark={partition_value}),
            subfolders=["after_mark"],
        )
        landed = landing.read(Batches.named(batch_id)).filter(
            F.col("after_mark") == partition_value
        )
        run.rows_read = run.rows_written = landed.count()
        run.details |= {"previous_mark": last_watermark, "new_mark": new_watermark}
        if new_watermark > last_watermark:
            watermark_record = {
                "source_table": dataset.name,
                "watermark_value": new_watermark,
            }
            watermark_log.append_records([watermark_record], run.started_at.date())
    return run


def record_watermarks(warehouse: Warehouse, watermarks: DataFrame) -> None:
    """Append watermarks to the warehouse's log, e.g. when migrating from a legacy system."""
    rows = watermarks.select("source_table", "watermark_value")
    warehouse.audit.watermarks.append(rows, warehouse.clock().date())


def advance_source_watermarks(
    warehouse: Warehouse, sources: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Advance each source's watermark to its latest row and return a summary of the updates."""
    updates_df = checkpointed(
        compute_watermark_updates(warehouse.audit.watermarks.read(), sources)
    )
    advanced_df = updates_df.filter("rows_extracted > 0")
    record_watermarks(
        warehouse, advanced_df.withColumnRenamed("new_mark", "watermark_value")
    )
    return updates_df


def land_pages(
    warehouse: Warehouse,
    dataset: Dataset,
    responses: Source,
    batch_id: str,
    max_pages: int = 100,
    records_field: str = "data",
    whole: bool = False,
) -> Run:
    """Land records from paginated `responses` with their pull and page, overwriting the batch.

    A pull is incomplete if it never reached an empty page. Each one is logged with its reason as
    a failed ``pull_complete`` check and sets the status to PARTIAL. If `whole` is set, an
    incomplete pull fails the run instead, and nothing is landed.
    """
    landing = warehouse.landing(dataset.name)
    with _track_landing_run(
        warehouse, "paged_ingestion", dataset.name, dataset, batch_id
    ) as run:
        responses = _resolve_source(responses)
        outcomes = summarize_pull_outcomes(responses, max_pages, records_field)
        incomplete_pulls = checkpointed(outcomes.filter("outcome <> 'COMPLETE'"))
        run.details["cut_pulls"] = incomplete_pulls.count()
        if run.details["cut_pulls"]:
            _log_incomplete_pulls(warehouse, run, incomplete_pulls)
            run.status = "PARTIAL"
            if whole:
                raise IncompletePullError(
                    f"{dataset.name}: the pull did not reach an empty page"
                )
        records = parse_page_records(
            responses, dataset.schema, max_pages, records_field
        )
        landing.write(
            records.withColumns(_landing_metadata(run)),
            make_partition_filter(batch_id={batch_id}),
        )
        run.rows_read = run.rows_written = landing.read(Batches.named(batch_id)).count()
    return run


def audit_pulls(
    warehouse: Warehouse, dataset: Dataset, responses: DataFrame
) -> DataFrame:
    """Return `summarize_pull_outcomes` for recorded responses.

    Incomplete pulls are logged; no data is landed.
    """
    with warehouse.audit.track(
        "pull_audit", "landing", None, f"landing.{dataset.name}"
    ) as run:
        outcomes = checkpointed(summarize_pull_outcomes(responses))
        _log_incomplete_pulls(warehouse, run, outcomes.filter("outcome <> 'COMPLETE'"))
    return outcomes


def _log_incomplete_pulls(
    warehouse: Warehouse, run: Run, incomplete_pulls: DataFrame
) -> None:
    message_template = "pull %s stopped at page %s and left %s fetched records behind"
    common_fields = {
        "run_id": run.run_id,
        "batch_id": run.batch_id,
        "pipeline_name": run.pipeline_name,
        "target_table": run.target_object,
        "checked_at": run.started_at,
        "check_name": "pull_complete",
        "check_status": "FAILED",
        "severity": "warning",
        "expected_value": "COMPLETE",
    }
    checks = incomplete_pulls.select(
        F.concat_ws("-", F.lit(run.run_id), "pull_id").alias("check_id"),
        F.col("outcome").alias("actual_value"),
        F.col("records_left").alias("row_count"),
        F.format_string(message_template, "pull_id", "stop_page", "records_left").alias(
            "message"
        ),
        *[F.lit(value).alias(name) for name, value in common_fields.items()],
    )
    warehouse.audit.checks.append(checks, run.started_at.date())


def archive_by_hour(
    warehouse: Warehouse, name: str, rows: DataFrame, time_column: str, load_id: str
) -> Table:
    """Archive raw `rows` partitioned by UTC day (`dt`) and `hour`, and return the table.

    Each hour is further partitioned by load ID, so a rerun overwrites only its own rows.
    """
    table = Table(*warehouse.place_of("archive", name), ("dt", "hour", "load_id"))
    partition_columns = {
        "dt": F.lpad(date_key(utc_date(time_column)).cast("string"), 8, "0"),
        "hour": F.pmod(F.floor(F.unix_seconds(time_column) / 3600), F.lit(24)).cast(
            "int"
        ),
        "load_id": F.lit(load_id),
    }
    archive_df = rows.withColumns(partition_columns)
    rebalance = needs_shuffle(compute_partition_stats(archive_df, table.partition_by))
    table.overwrite(
        archive_df, make_partition_filter(load_id={load_id}), rebalance=rebalance
    )
    return table


def _resolve_source(source: Source) -> DataFrame:
    return source if isinstance(source, DataFrame) else source()


def _landing_metadata(run: Run) -> dict[str, Column]:
    return {"landed_at": F.lit(run.started_at), "batch_id": F.lit(run.batch_id)}


def _track_landing_run(
    warehouse: Warehouse,
    pipeline_name: str,
    source: str,
    dataset: Dataset,
    batch_id: str,
) -> AbstractContextManager[Run]:
    target = f"landing.{dataset.name}"
    return warehouse.audit.track(pipeline_name, "landing", source, target, batch_id)
