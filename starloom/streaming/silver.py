"""Streaming ingestion and standardization of incoming files."""

from __future__ import annotations

import time
from collections.abc import Callable
from threading import Lock, Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.batches import Batches, batch_sizes
from starloom.plans.silver import create_silver, standardize_batches
from starloom.plans.warehouse import Warehouse
from starloom.session import checkpointed
from starloom.sources import files
from starloom.specs import Dataset
from starloom.storage.filesystem import Folder, escape_glob
from starloom.streaming.runner import UNLIMITED_FILE_AGE, for_each_micro_batch

_POLL_INTERVAL_SECONDS = 10


def stream_files_to_silver(
    warehouse: Warehouse,
    dataset: Dataset,
    source_path: str,
    max_files_per_trigger: int = 1_000,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each new matching file into Bronze and Silver, using its name as the batch id.

    Files with names that Spark cannot read are streamed from copies in the warehouse.
    """
    spark, layout = warehouse.spark, dataset.files
    schema = files.get_read_schema(StructType.fromDDL(dataset.schema), layout)
    source_dir = Folder(spark, source_path)
    renamed_dir = Folder(spark, f"{warehouse.root}/renamed/{dataset.name}")
    copy_lock = Lock()

    def sync_unreadable_files() -> None:
        with copy_lock:
            matching_files = files.list_matching_files(source_dir, layout.pattern)
            files.copy_unreadable_files(
                source_dir, list(filter(files.is_awkward, matching_files)), renamed_dir
            )

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        sync_unreadable_files()
        df = files.assign_line_numbers(batch_df).withColumn(
            "batch_id", F.col("source_file")
        )
        df = checkpointed(df)
        batches = Batches.named(*batch_sizes(df))
        if files.is_line_based(layout):
            df = files.parse_lines(df, schema, layout)
        elif files.has_header(layout):
            df = files.drop_header_lines(df)
        if batches.ids:
            standardize_batches(warehouse, dataset, batches, df)

    create_silver(warehouse, dataset)
    sync_unreadable_files()
    source_df = _stream_files(
        spark, dataset, source_dir, layout.pattern or "*", max_files_per_trigger
    )
    source_df = source_df.filter(
        ~F.expr(files.STORED_NAME).rlike(files.UNSAFE_NAME_PATTERN)
    )
    renamed_df = _stream_files(spark, dataset, renamed_dir, "*", max_files_per_trigger)
    stream_df = files.add_lineage_columns(source_df).union(
        files.add_lineage_columns(renamed_df)
    )
    query = for_each_micro_batch(
        warehouse, f"silver_{dataset.name}", stream_df, process_batch, interval
    )
    if interval:
        Thread(
            target=_poll_while_active, args=(query, sync_unreadable_files), daemon=True
        ).start()
    return query


def _stream_files(
    spark: SparkSession,
    dataset: Dataset,
    folder: Folder,
    pattern: str,
    max_files_per_trigger: int,
) -> DataFrame:
    """Stream lines or rows from new files, keeping headers so header-only files are detected."""
    # Recursive lookup disables partition discovery. Files in subdirectories are filtered out below.
    reader = spark.readStream.options(
        pathGlobFilter=pattern,
        maxFilesPerTrigger=max_files_per_trigger,
        maxFileAge=UNLIMITED_FILE_AGE,
        recursiveFileLookup=True,
    )
    layout = dataset.files
    path = escape_glob(folder.path)
    if files.is_line_based(layout):
        df = reader.text(path)
    else:
        schema = files.get_read_schema(StructType.fromDDL(dataset.schema), layout)
        options = files.get_reader_options(layout) | {"header": "false"}
        df = reader.load(path, layout.format, schema, **options)
    depth = F.expr("regexp_count(parse_url(_metadata.file_path, 'PATH'), '/') - 1")
    return df.filter(depth == folder.depth())


def _poll_while_active(query: StreamingQuery, action: Callable[[], None]) -> None:
    while query.isActive:
        action()
        time.sleep(_POLL_INTERVAL_SECONDS)
