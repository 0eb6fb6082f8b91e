"""Verify query results against DuckDB for every query that has reference SQL."""

import importlib
import pkgutil

import pytest

import starloom.queries
from tests.comparison import (
    assert_matches_sql,
    collect_query_cases,
    run_selected_queries,
)

CASES = collect_query_cases(
    importlib.import_module(module.name)
    for module in pkgutil.iter_modules(starloom.queries.__path__, "starloom.queries.")
)


@pytest.fixture(scope="module")
def given_results(request, spark, data_root):
    return run_selected_queries(request, CASES, spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def odd_results(request, large_scale_spark, odd_dir):
    return run_selected_queries(request, CASES, large_scale_spark, odd_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_duckdb_on_sample_data(name, given_results, data_root):
    assert_matches_sql(
        given_results[name].result(), CASES[name][1], data_root / "sf0.001"
    )


@pytest.mark.parametrize("name", CASES)
def test_matches_duckdb_on_edge_cases_with_large_scale_plans(
    name, odd_results, odd_dir
):
    result = odd_results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, CASES[name][1], odd_dir)
