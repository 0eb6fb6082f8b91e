"""Data profiling for feeds. Each profile scans its columns together with bounded task state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import quoted
from starloom.specs import require

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14

# A KLL sketch of this size has a normalized rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096

# Maximum decimal precision that always fits in a 64-bit integer.
_LONG_DIGITS = 18


def null_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `rows_checked` and `null_rows` for each `column_name`."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.col(quoted(name)).isNull()).alias("null_rows"),
        )
        for name in columns
    ]
    return rows.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` per `column_name` and `value`, counting null as its own value."""
    unpivoted = _unpivot_columns(rows, columns)
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def distinct_estimates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact `non_null_rows` and their `distinct_estimate` for each `column_name`."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted(name)).alias("non_null_rows"),
            F.hll_sketch_estimate(_distinct_count_sketch(name)).alias(
                "distinct_estimate"
            ),
        )
        for name in columns
    ]
    return rows.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def trailing_distinct(
    rows: DataFrame, date_column: str, column: str, window_days: Mapping[str, int]
) -> DataFrame:
    """Return `row_count` and rolling distinct estimates of `column` for each date with rows.

    `window_days` maps each estimate's name to its window length in days, including the current
    date. Rows are aggregated into one sketch per day; only the sketches are merged across days.
    """
    daily_sketches = (
        rows.filter(F.col(date_column).isNotNull())
        .groupBy(date_column)
        .agg(F.count("*").alias("size"), _distinct_count_sketch(column).alias("sketch"))
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days.values()) - 1)))
        )
    )
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days})) AS {name}"
        )
        for name, days in window_days.items()
    ]
    return (
        daily_sketches.groupBy(F.date_add(date_column, "age").alias(date_column))
        .agg(F.expr("max(IF(age = 0, size, NULL)) AS row_count"), *estimates)
        .filter("row_count IS NOT NULL")
    )


def decimal_quantiles(
    rows: DataFrame, group_column: str, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the `value_count` and approximate named `quantiles` of a decimal column per group.

    The sketch stores the decimals as unscaled integers. Doubles would lose precision, and the
    estimates would no longer be values that occur in the group.
    """
    dtype = rows.schema[column].dataType
    require(
        dtype.precision <= _LONG_DIGITS,
        f"'{column}' has more than {_LONG_DIGITS} digits",
    )
    unscaled = (F.col(column) * 10**dtype.scale).cast("long")
    estimates = [
        (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
            * Decimal(1).scaleb(-dtype.scale)
        )
        .cast(dtype)
        .alias(name)
        for name, rank in quantiles.items()
    ]
    return (
        rows.filter(F.col(column).isNotNull())
        .groupBy(group_column)
        .agg(F.kll_sketch_agg_bigint(unscaled, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            group_column,
            F.kll_sketch_get_n_bigint("sketch").alias("value_count"),
            *estimates,
        )
    )


def frequent_values(rows: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Return each `value` found in at least `share` of a column's non-null rows, with its count.

    The first pass finds candidates using ``2 / share`` counters per column, with no false
    negatives. The second counts only those exactly. Neither pass shuffles the other values.
    """
    string_df = rows.select(*[F.col(quoted(name)).cast("string") for name in columns])
    freq_items = string_df.freqItems(list(columns), share / 2).toDF(*columns)
    candidates = freq_items.unpivot(
        [], list(map(quoted, columns)), "column_name", "values"
    ).select(
        "column_name",
        F.explode("values").alias("value"),
        F.lit(True).alias("is_candidate"),
    )
    total = F.sum("row_count").over(Window.partitionBy("column_name"))
    return (
        _unpivot_columns(string_df, columns)
        .filter("value IS NOT NULL")
        .join(F.broadcast(candidates), ["column_name", "value"], "left")
        .groupBy("column_name", F.expr("IF(is_candidate, value, NULL) AS value"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / total)
        .filter(F.col("value").isNotNull() & (F.col("share") >= share))
    )


def _unpivot_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_columns = [
        F.col(quoted(name)).cast("string").alias(name) for name in columns
    ]
    return rows.unpivot([], string_columns, "column_name", "value")


def _distinct_count_sketch(name: str) -> Column:
    """Build a mergeable HLL sketch. Values are hashed to support any type and empty strings."""
    value = F.col(quoted(name))
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS)
