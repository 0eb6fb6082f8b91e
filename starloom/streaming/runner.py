"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starloom.plans.warehouse import Warehouse
from starloom.session import checkpointed, run_concurrently, union_all
from starloom.storage.filesystem import escape_glob
from starloom.storage.logs import LogTable

# By default, a file stream skips files over a week older than its newest file, such as late copies.
UNLIMITED_FILE_AGE = "36500d"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from `path`, which may be a directory or a single file."""
    # The file source requires a directory or a glob; wrapping any name in braces makes it a glob.
    parent, name = escape_glob(path.rstrip("/")).rsplit("/", 1)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
        f"{parent}/{{{name}}}"
    )


def stream_log(log: LogTable) -> DataFrame:
    """Stream rows as they are appended to a log table."""
    log.create()
    reader = log.table.spark.readStream.schema(log.schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return reader.option("recursiveFileLookup", True).parquet(
        escape_glob(log.table.path)
    )


def start(
    warehouse: Warehouse, name: str, writer: DataStreamWriter, interval: str | None
) -> StreamingQuery:
    """Start the streaming query `name`, or resume it from its checkpoint in the warehouse.

    With a trigger `interval` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = f"{warehouse.root}/streams/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def for_each_micro_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` with the DataFrame and load id of each micro-batch.

    After an interruption, the last micro-batch is replayed with the same id, so `process_batch`
    must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda df, epoch_id: process_batch(df, f"STREAM_{epoch_id:010d}")
    )
    return start(warehouse, name, writer, interval)


def for_each_multi_stream_batch(
    warehouse: Warehouse,
    name: str,
    streams: Mapping[str, DataFrame],
    process_batch: Callable[[Mapping[str, DataFrame], str], object],
    interval: str | None,
) -> StreamingQuery:
    """Like `for_each_micro_batch` for several streams in one query, with DataFrames keyed by name."""
    tagged_df = union_all(
        df.select(F.struct("*").alias(tag)) for tag, df in streams.items()
    )

    def split_and_process(batch_df: DataFrame, load_id: str) -> None:
        tasks = [
            partial(
                checkpointed, batch_df.filter(F.col(tag).isNotNull()).select(f"{tag}.*")
            )
            for tag in streams
        ]
        process_batch(
            dict(zip(streams, run_concurrently(warehouse.spark, tasks), strict=True)),
            load_id,
        )

    return for_each_micro_batch(warehouse, name, tagged_df, split_and_process, interval)
