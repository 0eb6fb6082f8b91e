"""Write batches to a table with a declared schema and NOT NULL constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.conform import conform, lacks_any, required_columns
from starloom.operators.skew import join_summary
from starloom.session import checkpointed
from starloom.storage.layout import needs_shuffle, compute_partition_stats
from starloom.storage.tables import Table


def write_with_constraints(
    table: Table, schema: StructType, rows: DataFrame
) -> DataFrame:
    """Write each batch of `rows`, rejecting the entire batch on any NOT NULL violation.

    `table` is partitioned by batch and created if it does not exist. Returns one row per batch
    with `rows_offered`, `violating_rows`, `rows_stored` and a `status` of WRITTEN or REFUSED. A
    rejected batch writes nothing and leaves any earlier load of that batch unchanged.
    """
    table.create(schema)
    typed_df = rows.to(schema.toNullable())
    batch_stats = checkpointed(
        typed_df.groupBy("batch_id").agg(
            F.count("*").alias("rows_offered"),
            F.count_if(lacks_any(required_columns(schema))).alias("violating_rows"),
        )
    )
    valid_df = join_summary(
        typed_df, batch_stats.filter("violating_rows = 0"), ["batch_id"], "left_semi"
    )
    rebalance = needs_shuffle(compute_partition_stats(typed_df, table.partition_by))
    written = table.write_batches(conform(valid_df, schema), rebalance=rebalance)
    stored_counts = (
        written.read().groupBy("batch_id").agg(F.count("*").alias("rows_stored"))
    )
    return (
        batch_stats.join(stored_counts, "batch_id", "left")
        .fillna(0, subset=["rows_stored"])
        .withColumn("status", F.expr("IF(violating_rows > 0, 'REFUSED', 'WRITTEN')"))
    )
