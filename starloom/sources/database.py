"""Parallel reads of SQL database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.specs import DatabaseSource


def read_database(spark: SparkSession, source: DatabaseSource) -> DataFrame:
    """Read a JDBC table, range-partitioned on `split_column` with one partition per connection.

    The query for the partition bounds is pushed down to the database.
    """
    table, column = source.table, source.split_column
    jdbc_options = {"url": source.url, "fetchsize": "10000", **source.options}
    bounds_query = (
        f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
    )
    lower_bound, upper_bound = spark.read.load(
        format="jdbc", query=bounds_query, **jdbc_options
    ).first()
    partition_options = jdbc_partition_options(
        column, lower_bound, upper_bound, source.connections
    )
    return spark.read.load(
        format="jdbc", dbtable=table, **jdbc_options, **partition_options
    )


def jdbc_partition_options(
    column: str, lower_bound: object, upper_bound: object, connections: int
) -> dict[str, str]:
    """Return options for a partitioned JDBC read, or an empty dict if the column has no values."""
    if lower_bound is None:
        return {}
    return {
        "partitionColumn": column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(connections),
    }
