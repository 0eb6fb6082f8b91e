"""Shared operator helpers for handling documents and intermediate results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import estimated_bytes
from starloom.session import new_folder

_SMALL_FILE_BYTES = 32 * 1024 * 1024
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BATCH_BYTES = 4 << 20

_Batch = TypeVar("_Batch")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return limit_arrow_batch_size(repartition_small_input(docs)).select(
        "doc_id", text_or_empty().alias("text")
    )


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at `BATCH_BYTES` unless a limit is set, and return `rows`.

    Spark's default is sixteen times larger, and each task holds several copies off-heap.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    return rows


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small single-file input across all cores, so it does not run as one task."""
    if estimated_bytes(rows) <= _SMALL_FILE_BYTES and len(rows.inputFiles()) == 1:
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet on shared storage and read them back, so they survive executor loss.

    Unlike a checkpoint, this supports column pruning and gives the planner size statistics. The
    directory is deleted when the application exits. Upstream shuffle files are no longer needed
    after the write, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    temp_dir = new_folder(spark, "interim")
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, True)
    try:
        rows.write.parquet(temp_dir)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(temp_dir)


def get_partition_count(rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed for `rows` rows, with a minimum of one."""
    return max(1, math.ceil(rows / rows_per_partition))


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of `texts` of about `target_bytes` each, to bound task memory."""
    byte_offsets = np.cumsum(np.r_[0, pc.binary_length(texts).to_numpy()])[:-1]
    boundaries = [
        *np.unique(byte_offsets // target_bytes, return_index=True)[1].tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences in `texts`, since Spark does not reject them."""
    raw_bytes = texts.cast(pa.binary())
    try:
        return raw_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in raw_bytes.to_pylist()],
            pa.string(),
        )


def iter_with_memory_release(batches: Iterable[_Batch]) -> Iterator[_Batch]:
    """Yield `batches`, releasing unused Arrow memory after each one.

    Python workers are reused across tasks and would otherwise hold their peak memory indefinitely.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's index within its run of equal keys: 7 7 9 9 9 gives 0 1 0 1 2."""
    indices = np.arange(len(keys))
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return indices - np.maximum.accumulate(indices * is_run_start)
