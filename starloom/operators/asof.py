"""An as-of join whose per-row cost barely grows with the length of a member's history.

A range join on the member key compares each row with every version of that member. For a hot
key that changes daily, that means a thousand comparisons per row for a third of all facts.
This join matches a block of versions and searches only that block, which takes about sixty
comparisons.

Versions that are too large to broadcast directly often fit once packed, so the lookup needs no
shuffle. For even larger histories, only the hot keys are packed, and only the rows for the
remaining keys are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.packed import (
    select_hot_key_subset,
    fits_packed_join,
    packed_join,
)
from starloom.operators.sieve import has_compatible_key_hashes
from starloom.operators.skew import fits_broadcast, skew_join
from starloom.session import union_all

_BLOCK_SIZE = 32


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    join_key: str,
    is_at_or_after: Callable[[Column], Column],
    output_col: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col` with the value of the latest version as of each row, or null if none.

    `versions` has the columns `member`, `start` and `value`, and `join_key` is the member column
    in `rows`. `is_at_or_after` tests a row against a version's start and must be monotonic: true
    for a member's starts up to some point and for none after. No row is dropped or duplicated.
    Hot keys are split as in `skew_join`, which also documents `key_source`.
    """
    version_window = Window.partitionBy("member").orderBy("start")
    member_key = F.col("member").try_cast(rows.schema[join_key].dataType.simpleString())
    hot_key_results = []
    if not fits_broadcast(versions):
        lookup_keys = (
            None
            if key_source is None
            else key_source.select(F.col(join_key).alias("_wanted"))
        )
        if lookup_keys is not None and fits_broadcast(lookup_keys):
            # Prefilter to the keys in a small load to avoid shuffling a large dimension.
            versions = versions.join(
                lookup_keys, member_key == F.col("_wanted"), "left_semi"
            )
        else:
            spans, value_expr = _build_spans(versions.withColumn("member", member_key))
            spans = spans.withColumnRenamed("member", join_key)
            if has_compatible_key_hashes(rows, spans, [join_key]):
                if fits_packed_join(spans, join_key):
                    return _join_spans(
                        rows,
                        spans,
                        join_key,
                        is_at_or_after,
                        output_col,
                        value_expr,
                        "left",
                    )
                hot_spans = (
                    None
                    if key_source is None
                    else select_hot_key_subset(spans, key_source, join_key)
                )
                if hot_spans is not None:
                    hot_key_results = [
                        _join_spans(
                            rows,
                            hot_spans,
                            join_key,
                            is_at_or_after,
                            output_col,
                            value_expr,
                            "inner",
                        )
                    ]
                    rows = _anti_join_spans(rows, hot_spans, join_key)
    blocks = (
        versions.withColumns(
            {
                "next": F.lead("start").over(version_window),
                "place": F.row_number().over(version_window),
            }
        )
        .groupBy("member", F.expr(f"place div {_BLOCK_SIZE}"))
        .agg(
            F.expr("min(start) AS _first"),
            F.expr("max_by(next, place) AS _after"),
            F.expr("collect_list(struct(start, next, value)) AS _block"),
        )
        .select(member_key.alias(join_key), "_first", "_after", "_block")
    )

    def is_in_range(start_col: str, end_col: str) -> Column:
        return is_at_or_after(F.col(start_col)) & ~is_at_or_after(
            F.col(end_col)
        ).eqNullSafe(True)

    # A hash join skips the sort, which avoids spills and keeps a row order that compresses well.
    in_block = is_in_range("_first", "_after")
    shuffled_result = (
        skew_join(
            rows,
            blocks,
            [join_key],
            "left",
            in_block,
            key_source,
            strategy="shuffle_hash",
        )
        .withColumn("_version", F.explode_outer("_block"))
        .filter(
            F.col("_version").isNull() | is_in_range("_version.start", "_version.next")
        )
        .withColumn(output_col, F.col("_version.value"))
        .drop("_first", "_after", "_block", "_version")
    )
    return union_all([shuffled_result, *hot_key_results])


def can_broadcast(versions: DataFrame) -> bool:
    """Return whether `versions` is small enough for `join_as_of` to avoid shuffling its rows."""
    return fits_broadcast(versions) or fits_packed_join(
        _build_spans(versions)[0], "member"
    )


def _build_spans(versions: DataFrame) -> tuple[DataFrame, Column]:
    """Return the version intervals, flattened for packing, and an expression for their value."""
    version_window = Window.partitionBy("member").orderBy("start")
    value_field = versions.schema["value"]
    value_cols = [F.col("value").alias("_value")]
    value_expr = F.col("_value")
    if isinstance(value_field.dataType, StructType) and not value_field.nullable:
        fields = {
            f"_value_{index}": field
            for index, field in enumerate(value_field.dataType.names)
        }
        value_cols = [
            F.col("value")[field].alias(alias) for alias, field in fields.items()
        ]
        value_expr = F.struct(
            *[F.col(alias).alias(field) for alias, field in fields.items()]
        )
    spans = versions.filter("member IS NOT NULL").select(
        "member",
        F.col("start").alias("_start"),
        F.lead("start").over(version_window).alias("_next"),
        (F.row_number().over(version_window) > 1).alias("_follows"),
        *value_cols,
    )
    return spans, value_expr


def _join_spans(
    rows: DataFrame,
    spans: DataFrame,
    join_key: str,
    is_at_or_after: Callable[[Column], Column],
    output_col: str,
    value_expr: Column,
    how: str,
) -> DataFrame:
    """As-of join `rows` to `spans`. Rows that predate their member's first version get null."""
    has_started, has_ended = (
        is_at_or_after(F.col(bound)).eqNullSafe(True) for bound in ("_start", "_next")
    )
    return (
        packed_join(rows, spans, join_key, how)
        .filter((has_started | ~F.col("_follows").eqNullSafe(True)) & ~has_ended)
        .withColumn(output_col, F.when(has_started, value_expr))
        .drop(*spans.columns[1:])
    )


def _anti_join_spans(rows: DataFrame, spans: DataFrame, join_key: str) -> DataFrame:
    """Return the `rows` whose join key is not in `spans`, without shuffling them."""
    members = spans.filter("NOT _follows").select(join_key, "_follows")
    return (
        packed_join(rows, members, join_key, "left")
        .filter("_follows IS NULL")
        .drop("_follows")
    )
