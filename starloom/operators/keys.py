"""Generate consecutive surrogate keys without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpointed


def assign_surrogate_keys(
    rows: DataFrame, key_column: str, order_by: Sequence[str | Column], after: int = 0
) -> DataFrame:
    """Add `key_column` with consecutive keys starting at ``after + 1``, ordered by `order_by`.

    Each sorted range partition is numbered independently, then offset to close the gaps.
    The partitions are checkpointed first because their boundaries are sampled, and the offsets
    are only valid for the partitions that were counted. This also makes the result cheap to reuse.
    """
    partitioned_df = checkpointed(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                key_column: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min(key_column), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    next_key = after + 1
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_key - min_id
        next_key += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return partitioned_df.withColumn(key_column, F.col(key_column) + offset).drop(
        "_range"
    )
