"""Lightweight run duration and demand models, both fitted in closed form using aggregations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.operators.skew import skew_join
from starloom.session import checkpointed

# Rollup levels from coarse to fine: job, unqualified table name, fully qualified target.
_RUN_GROUPS = {
    "_job": "coalesce(pipeline_name, '')",
    "_table": "substring_index(coalesce(target_object, source_object, ''), '.', -1)",
    "_target": "coalesce(target_object, '')",
}
_TABLE_DEPTH = 2

_FINISHED = """status NOT IN ('FAILED', 'STARTED')
    AND duration_seconds >= 0 AND duration_seconds < double('infinity')"""

# Weighted moments of rows read (x) and duration (y). Variability grows in proportion to
# duration, so long runs are down-weighted.
_REGRESSION_AGGREGATES = {
    "typical": "avg(y)",
    "mean_x": "try_divide(sum(w * x), sum(w))",
    "mean_y": "try_divide(sum(w * y), sum(w))",
    "spread": "sum(w * x * x) - try_divide(sum(w * x) * sum(w * x), sum(w))",
    "trend": "sum(w * x * y) - try_divide(sum(w * x) * sum(w * y), sum(w))",
}


@dataclass(frozen=True)
class DurationModel:
    """Linear model of run duration: a startup cost per table name plus a cost per row read.

    Each table's slope is shrunk towards the pooled slope of all tables, so tables with nearly
    constant row counts still get a stable estimate.
    """

    groups: DataFrame
    overall: Mapping[str, float | None]
    shared_spread: float
    shared_trend: float

    @classmethod
    def fit(cls, runs: DataFrame) -> DurationModel:
        """Fit the model on the completed `runs`."""
        observations = runs.filter(_FINISHED).selectExpr(
            *[f"{expr} AS {name}" for name, expr in _RUN_GROUPS.items()],
            "duration_seconds AS y",
            "double(rows_read) AS x",
            "IF(rows_read IS NULL, NULL, 1 / (1 + duration_seconds)) AS w",
        )
        depth = len(_RUN_GROUPS) - F.bit_count(F.grouping_id())
        moments = F.struct(
            *[F.expr(expr).alias(name) for name, expr in _REGRESSION_AGGREGATES.items()]
        )
        groups = checkpointed(
            observations.rollup(*_RUN_GROUPS).agg(
                depth.alias("depth"), moments.alias("moments")
            )
        )
        overall, pooled_sxx, pooled_sxy = groups.selectExpr(
            "max(moments) FILTER (WHERE depth = 0)",
            f"avg(moments.spread) FILTER (WHERE depth = {_TABLE_DEPTH})",
            f"avg(moments.trend) FILTER (WHERE depth = {_TABLE_DEPTH})",
        ).first()
        return cls(
            groups,
            overall.asDict() if overall else {},
            pooled_sxx or 0.0,
            pooled_sxy or 0.0,
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add `predicted_seconds` to `runs` without reading their status, end time or duration.

        An unseen table name falls back to job-level statistics, and an unseen job to global
        statistics. A run with no row count gets the mean duration for its table.
        """
        group_keys = list(_RUN_GROUPS)
        enriched = runs.withColumns(
            {name: F.expr(expr) for name, expr in _RUN_GROUPS.items()}
        )
        for depth in range(1, len(group_keys) + 1):
            level_stats = self.groups.filter(F.col("depth") == depth).select(
                *group_keys[:depth], F.col("moments").alias(f"_fit{depth}")
            )
            enriched = skew_join(enriched, level_stats, group_keys[:depth], "left")
        overall = F.struct(
            *[
                F.lit(self.overall.get(m)).cast("double").alias(m)
                for m in _REGRESSION_AGGREGATES
            ]
        )
        stats = F.coalesce("_fit2", "_fit1", overall)
        slope = F.try_divide(
            stats.trend + self.shared_trend, stats.spread + self.shared_spread + 1
        )
        estimate = stats.mean_y + F.greatest(slope, F.lit(0.0)) * (
            F.col("rows_read") - stats.mean_x
        )
        seconds = F.greatest(
            F.coalesce(estimate, "_fit3.typical", stats.typical), F.lit(0.0)
        )
        return enriched.select(*runs.columns, seconds.alias("predicted_seconds"))


def forecast_demand(
    daily_demand: DataFrame,
    item_column: str,
    first_day: date,
    last_day: date,
    horizon_days: int,
) -> DataFrame:
    """Return `forecast_units` per item and `forecast_date` for the days after `last_day`.

    `daily_demand` has `item_column`, `day` and `units`; only `first_day` to `last_day` is read.
    An item's forecast is its share of total demand times the trimmed mean total for that weekday.
    Weekly seasonality is pooled across items, as most sell too little to estimate it alone.
    """
    history = daily_demand.filter(
        F.col("day").between(date_literal(first_day), date_literal(last_day))
    )
    daily_totals = dict(history.groupBy("day").agg(F.sum("units")).collect())
    weekday_means = _trimmed_mean_by_weekday(daily_totals, first_day, last_day)
    total_units = sum(daily_totals.values())
    forecast_dates = [
        last_day + timedelta(days=offset) for offset in range(1, horizon_days + 1)
    ]
    daily_factors = [
        F.struct(
            date_literal(day).alias("forecast_date"),
            F.lit(
                weekday_means[day.weekday()] / total_units if total_units > 0 else 0.0
            ).alias("factor"),
        )
        for day in forecast_dates
    ]
    return (
        history.groupBy(item_column)
        .agg(F.sum("units").alias("units"))
        .select(item_column, "units", F.inline(F.array(*daily_factors)))
        .select(
            item_column,
            "forecast_date",
            F.expr("greatest(units * factor, 0D) AS forecast_units"),
        )
    )


def _trimmed_mean_by_weekday(
    totals: Mapping[date, int], first_day: date, last_day: date
) -> list[float]:
    """Return each weekday's mean total, dropping its min and max to limit holiday outliers."""
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    all_totals = [totals.get(day, 0) for day in days]
    weekday_means = []
    for weekday in range(7):
        weekday_totals = sorted(
            totals.get(day, 0) for day in days if day.weekday() == weekday
        )
        weekday_means.append(
            fmean(weekday_totals[1:-1] or weekday_totals or all_totals)
        )
    return weekday_means
