"""Helpers for comparing Spark query results with their DuckDB reference SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb


def collect_query_cases(modules):
    """Return {name: (query, sql)} for each query that has reference SQL."""
    return {
        name: (query, getattr(module, f"{name.upper()}_SQL"))
        for module in modules
        for name, query in vars(module).items()
        if not name.startswith("_") and hasattr(module, f"{name.upper()}_SQL")
    }


def run_selected_queries(request, cases, spark, data_dir):
    """Concurrently run the queries for the selected tests that use the requesting fixture.

    Small inputs leave most cores idle, so this is much faster than one query per test.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = {test.callspec.params["name"] for test in tests}

    def run_query(query):
        return query(spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, cases[name][0]) for name in sorted(names)}


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result, reference_sql, data_dir):
    """Assert that the Arrow table `result` matches the columns, types and rows of `reference_sql`."""
    connection = connect_duckdb(data_dir)
    connection.register("result", result)
    actual = connection.sql("SELECT * FROM result")
    expected = connection.sql(reference_sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})


def _get_column_types(relation):
    return list(zip(relation.columns, map(str, relation.types), strict=True))


def _rows(relation):
    return Counter(
        tuple(f"{value:.10g}" if isinstance(value, float) else value for value in row)
        for row in relation.fetchall()
    )
