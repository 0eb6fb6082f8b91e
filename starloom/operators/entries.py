"""Append-only ledger entries: rows are never updated, only cancelled by a reversal.

An entry is a row with `entry_sign` 1 and its posting number in `entered_by`. Its reversal is
the same row with `entry_sign` -1, so counts and sums can be computed without a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import sparse_join

SIGN = "entry_sign"
ENTERED_BY = "entered_by"


def active_entries(entries: DataFrame, key: str) -> DataFrame:
    """Return unreversed entries. Those sharing a `key` and posting are always reversed together."""
    reversals = entries.filter(F.col(SIGN) < 0).select(key, ENTERED_BY)
    original_entries = entries.filter(F.col(SIGN) > 0)
    return sparse_join(original_entries, reversals, [key, ENTERED_BY], "left_anti").to(
        entries.schema
    )


def signed_totals(
    entries: DataFrame, group_cols: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Aggregate `transactions`, measure sums and non-null counts (``<measure>_values``) per group.

    Totals are net of reversals and additive across sets of entries. Pass the combined totals to
    `finalize_totals` for the final result.
    """
    sign = F.col(SIGN)
    agg_exprs = [F.sum(SIGN).alias("transactions")]
    for name, column in measures.items():
        posted_sum, reversed_sum = (
            F.sum(F.when(sign == sign_value, F.col(column))) for sign_value in (1, -1)
        )
        agg_exprs.append(
            (
                F.coalesce(posted_sum, F.lit(0)) - F.coalesce(reversed_sum, F.lit(0))
            ).alias(name)
        )
        agg_exprs.append(
            F.sum(sign * F.col(column).isNotNull().cast("int")).alias(f"{name}_values")
        )
    plain_sums = entries.select(
        *[F.sum(column).alias(name) for name, column in measures.items()]
    )
    sum_type_casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in plain_sums.schema
    }
    return entries.groupBy(*group_cols).agg(*agg_exprs).withColumns(sum_type_casts)


def finalize_totals(totals: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Make `signed_totals` match the active entries: drop empty groups and null out empty sums."""
    sums = {name: F.when(F.col(f"{name}_values") > 0, F.col(name)) for name in measures}
    count_cols = [f"{name}_values" for name in measures]
    return totals.filter("transactions > 0").withColumns(sums).drop(*count_cols)
