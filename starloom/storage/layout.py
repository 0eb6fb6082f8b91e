"""Control output file sizes for partitioned writes, shuffling only when necessary.

Each task writes one file per table partition it has rows for. Landed rows are usually already
clustered by batch and can be written as is. After a join or aggregation, rows are spread across
tasks, which would produce one small file per task in every partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import fits_broadcast
from starloom.session import union_all

# A file layout is acceptable if, on average, it meets either the files-per-partition limit or
# the rows-per-file target.
_MAX_FILES_PER_PARTITION = 4
_LARGE_ROW_COUNT = 100_000

# Small writes with at most _LOW_TASK_COUNT tasks are repartitioned to increase parallelism.
_LOW_TASK_COUNT = 2
_SMALL_WRITE_TASKS = 8

# A task can keep concurrent writers open for this many partitions, avoiding a sort. More
# partitions require more scans, and beyond _MAX_SCANS a shuffle is cheaper.
_PARTITIONS_PER_SCAN = 30
_MAX_SCANS = 4


def compute_partition_stats(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return row and task statistics for each table partition.

    `size` is the row count, `tasks` the approximate task count and `first` the lowest Spark
    partition ID. This evaluates the partition columns of `rows`, so it is best suited to
    DataFrames read directly from a scan.
    """
    task_count = F.approx_count_distinct("_task", rsd=0.2)
    return (
        rows.select(*partition_by, F.spark_partition_id().alias("_task"))
        .groupBy(*partition_by)
        .agg(
            F.count("*").alias("size"),
            task_count.alias("tasks"),
            F.min("_task").alias("first"),
        )
    )


def needs_shuffle(stats_df: DataFrame) -> bool:
    """Return whether the partition stats call for a shuffle before writing.

    True if the output files would be small and either each partition would have too many files
    or only one or two tasks would write them all.
    """
    totals = (
        F.count("*"),
        F.sum("tasks"),
        F.sum("size"),
        F.approx_count_distinct("first"),
    )
    num_partitions, num_files, num_rows, num_writers = (
        total or 0 for total in stats_df.agg(*totals).first()
    )
    is_fragmented = num_files > _MAX_FILES_PER_PARTITION * num_partitions
    is_serial = num_writers <= _LOW_TASK_COUNT and num_partitions > _SMALL_WRITE_TASKS
    return num_rows < _LARGE_ROW_COUNT * num_files and (is_fragmented or is_serial)


def repartition_for_write(
    rows: DataFrame, column: str, stats_df: DataFrame
) -> DataFrame:
    """Prepare scanned `rows` for a write partitioned by `column`.

    `stats_df` is the output of `compute_partition_stats`. Large, fragmented inputs with a
    limited number of partitions avoid a shuffle: each group of partitions is scanned separately
    and coalesced to a task count that produces well-sized files.
    """
    max_partitions = _MAX_SCANS * _PARTITIONS_PER_SCAN
    stats = (
        []
        if fits_broadcast(rows)
        else stats_df.orderBy(column).take(max_partitions + 1)
    )
    if len(stats) > max_partitions or sum(
        stat.tasks for stat in stats
    ) <= _MAX_FILES_PER_PARTITION * len(stats):
        return rebalance_for_write(rows, [column]) if needs_shuffle(stats_df) else rows
    num_scans = ceil(len(stats) / _PARTITIONS_PER_SCAN)
    groups, scan_id = [stats[index::num_scans] for index in range(num_scans)], F.lit(0)
    for index, group in enumerate(groups[1:], 1):
        scan_id = F.when(
            F.col(column).isin([stat[column] for stat in group]), index
        ).otherwise(scan_id)
    file_counts = [
        sum(stat.size for stat in group) // (len(group) * _LARGE_ROW_COUNT)
        for group in groups
    ]
    return union_all(
        rows.filter(scan_id == index).coalesce(
            max(file_counts[index], _MAX_FILES_PER_PARTITION)
        )
        for index in range(num_scans)
    )


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle `rows` so that each partition folder gets a few well-sized files.

    The rebalance hint splits skewed partitions across tasks. Small inputs use a fixed task count
    instead, since the hint would coalesce them into one task that writes all files sequentially.
    """
    if fits_broadcast(rows):
        return rows.repartition(_SMALL_WRITE_TASKS, *partition_by)
    return rows.hint("rebalance", *partition_by)
