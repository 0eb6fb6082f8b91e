"""Validate sketch estimates against exact results and forecasts against holdout data."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from starloom.analytics.forecasts import DurationModel, forecast_demand
from starloom.analytics.profiling import distinct_estimates, frequent_values
from starloom.plans.audit import RUN_LOG_SCHEMA
from starloom.queries import estimates
from starloom.queries.inputs import read_table
from starloom.queries.shared_sql import REPORT_CTES
from starloom.session import records_frame
from tests.comparison import connect_duckdb
from tests.support import day, make_df, listed


@pytest.fixture(params=["sf0.01", "made up"])
def tables(request, data_root, odd_dir):
    return str(odd_dir if request.param == "made up" else data_root / request.param)


def query_exact_results(data_dir, query):
    return connect_duckdb(data_dir).sql(f"WITH {REPORT_CTES} {query}").fetchall()


def assert_close(estimate, expected):
    assert abs(estimate - expected) <= max(0.05 * expected, 2)


def test_approx_column_cardinality_is_within_tolerance(spark, tables):
    rows = listed(estimates.approx_column_cardinality(spark, tables))
    assert len(rows) == 14
    for table, column, non_null_count, estimate in rows:
        [expected] = query_exact_results(
            tables, f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert non_null_count == expected[0]
        assert_close(estimate, expected[1])


def test_distinct_estimates_count_empty_strings_but_not_nulls(spark):
    df = make_df(spark, "a string, b string", ("", None), ("", None), (" ", None))
    assert listed(distinct_estimates(df, ["a", "b"])) == [("a", 3, 2), ("b", 0, 0)]


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, tables):
    query = """SELECT batch_id, list(net_amount ORDER BY net_amount) FROM sales_transactions
        WHERE net_amount IS NOT NULL GROUP BY ALL"""
    amounts_by_batch = dict(query_exact_results(tables, query))
    rows = listed(estimates.approx_amount_quantiles(spark, tables))
    assert sorted(row[0] for row in rows) == sorted(amounts_by_batch)
    for batch_id, count, *values in rows:
        amounts = amounts_by_batch[batch_id]
        assert count == len(amounts) and values == sorted(values)
        for quantile, value in zip(
            estimates.AMOUNT_QUANTILES.values(), values, strict=True
        ):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_active_customers_are_within_tolerance(spark, tables):
    query = "SELECT order_date, list(customer_id) FROM latest_sales GROUP BY ALL"
    customers_by_date = {
        order_date: ids
        for order_date, ids in query_exact_results(tables, query)
        if order_date
    }
    rows = listed(estimates.approx_active_customers(spark, tables))
    assert sorted(row[0] for row in rows) == sorted(customers_by_date)
    for order_date, transaction_count, *active_counts in rows:
        assert transaction_count == len(customers_by_date[order_date])
        for window_days, estimate in zip((1, 7, 28), active_counts, strict=True):
            window = [
                customers_by_date.get(order_date - timedelta(days=lag), [])
                for lag in range(window_days)
            ]
            assert_close(estimate, len(set().union(*window)))


def test_hot_keys_match_exact_counts(spark, tables):
    query = """SELECT name, value, count(*)
        FROM (UNPIVOT trimmed_sales ON customer_id, product_id) GROUP BY name, value
        QUALIFY count(*) >= 0.01 * sum(count(*)) OVER (PARTITION BY name)"""
    hot_keys = listed(estimates.approx_hot_keys(spark, tables))
    assert hot_keys and sorted(hot_keys) == sorted(query_exact_results(tables, query))


def test_finds_frequent_value_in_long_tail_distribution(spark):
    df = spark.range(50_000, numPartitions=5).selectExpr("IF(id < 500, -1, id) AS n")
    assert listed(frequent_values(df, ["n"], 0.01), "value", "row_count") == [
        ("-1", 500)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_duration_predictions_beat_median_baseline_on_holdout(spark, data_root, scale):
    predicted = dict(listed(estimates.predict_run_duration(spark, data_root / scale)))
    runs_df = read_table(spark, data_root / scale, "run_log")
    is_holdout = F.col("started_at") >= estimates.DURATION_TRAINING_CUTOFF
    assert len(predicted) == runs_df.filter(is_holdout).count()
    assert all(0 <= seconds < math.inf for seconds in predicted.values())
    completed_df = runs_df.filter(
        "status NOT IN ('FAILED', 'STARTED') AND duration_seconds >= 0"
    )
    baseline = median(
        seconds
        for (seconds,) in listed(completed_df.filter(~is_holdout), "duration_seconds")
    )
    actual = dict(listed(completed_df.filter(is_holdout), "run_id", "duration_seconds"))
    mae = fmean(abs(predicted[run_id] - seconds) for run_id, seconds in actual.items())
    assert mae <= 0.7 * fmean(abs(baseline - seconds) for seconds in actual.values())


def test_duration_model_handles_invalid_values_and_unseen_pipelines(spark):
    def make_run(rows_read, seconds=None, status="OK", job="load", target="a.gold.t"):
        columns = (
            "rows_read",
            "duration_seconds",
            "status",
            "pipeline_name",
            "target_object",
        )
        return dict(
            zip(columns, (rows_read, seconds, status, job, target), strict=True)
        )

    def fit_and_predict(train_runs, *holdout_runs):
        model = DurationModel.fit(records_frame(spark, train_runs, RUN_LOG_SCHEMA))
        runs_with_ids = [
            {**record, "run_id": str(i)} for i, record in enumerate(holdout_runs)
        ]
        predictions_df = model.predict(
            records_frame(spark, runs_with_ids, RUN_LOG_SCHEMA)
        )
        return [
            row.predicted_seconds for row in predictions_df.orderBy("run_id").collect()
        ]

    train_runs = [
        make_run(rows_read, 10 + rows_read / 100) for rows_read in (0, 1000, 2000)
    ]
    train_runs += [
        make_run(5, math.nan),
        make_run(5, math.inf),
        make_run(5, -1.0),
        make_run(5, 9e9, "FAILED"),
    ]
    holdout_runs = [
        make_run(4000, 1.0, "FAILED"),
        make_run(4000, job="new", target=None),
        make_run(None),
        make_run(-(10**9)),
    ]
    assert fit_and_predict(train_runs, *holdout_runs) == pytest.approx(
        [50, 50, 20, 0], abs=0.01
    )
    assert fit_and_predict([], make_run(5)) == [0]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_demand_forecasts_beat_product_mean_baseline(spark, data_root, scale):
    query = """SELECT product_id, order_date, coalesce(sum(quantity), 0) FROM latest_sales
        WHERE order_date IS NOT NULL GROUP BY ALL"""
    daily_units = {
        (item, order_date): total
        for item, order_date, total in query_exact_results(data_root / scale, query)
    }
    means = {}
    for (item, order_date), total in daily_units.items():
        if (
            estimates.DEMAND_TRAINING_START
            <= order_date
            <= estimates.DEMAND_TRAINING_END
        ):
            means[item] = means.get(item, 0) + total / 42
    rows = listed(estimates.forecast_product_demand(spark, data_root / scale))
    assert len({row[:2] for row in rows}) == len(rows) == 14 * len(means)
    assert all(
        actual == daily_units.get((item, order_date), 0)
        for item, order_date, actual, _ in rows
    )
    squared_error = sum((forecast - actual) ** 2 for *_, actual, forecast in rows)
    assert squared_error <= 0.95 * sum(
        (means[item] - actual) ** 2 for item, _, actual, _ in rows
    )


def test_forecast_learns_weekly_seasonality_and_ignores_holidays_and_future_data(spark):
    monday_rows = [
        ("tea", day(2 + 7 * week), units) for week, units in enumerate([70, 0, 70, 70])
    ]
    offsetting_rows = [("returned", day(3), -5), ("kept", day(3), 5)]
    future_rows = [("tea", day(30), 999), ("new", day(31), 1)]
    daily_df = make_df(
        spark,
        "item string, day date, units long",
        *monday_rows,
        *offsetting_rows,
        *future_rows,
    )
    forecast_df = forecast_demand(daily_df, "item", day(2), day(29), horizon_days=2)
    assert {
        (item, forecast_date): units
        for item, forecast_date, units in listed(forecast_df.filter("item <> 'kept'"))
    } == {
        ("tea", day(30)): pytest.approx(70),
        ("tea", day(31)): 0,
        ("returned", day(30)): 0,
        ("returned", day(31)): 0,
    }
