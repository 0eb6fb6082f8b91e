from dataclasses import replace
from datetime import date

import pytest

from starloom.operators.calendar import date_dimension
from starloom.operators.standardize import (
    apply_schema,
    silver_rows,
    silver_rules,
    standardize,
)
from starloom.specs import Calendar, ColumnSpec, ConfigError, Dataset
from tests.support import make_df, listed

PAIRS = Dataset("pairs", "a string, b string")


def test_two_columns_can_swap_names(spark):
    columns = (ColumnSpec("a", ("upper",), rename="b"), ColumnSpec("b", rename="a"))
    result_df = standardize(
        make_df(spark, PAIRS.schema, ("x", "y")), replace(PAIRS, columns=columns)
    )
    assert listed(result_df, "a", "b") == [("y", "X")]


def test_applies_transforms_then_casts_then_derived_columns(spark):
    columns = (ColumnSpec("a", ("trim",), cast="int", rename="n"),)
    dataset = replace(PAIRS, columns=columns, added={"twice": "n * 2"})
    result_df = standardize(
        make_df(spark, PAIRS.schema, (" 4 ", " kept "), ("four", None)), dataset
    )
    assert listed(result_df) == [(4, " kept ", 8), (None, None, None)]


def test_source_column_names_can_contain_dots_and_spaces(spark):
    dataset = Dataset("odd", "`Cust. No` int", (ColumnSpec("Cust. No", rename="id"),))
    landed_df = make_df(
        spark, "`Cust. No` string, other string", ("7", "x"), ("x", "x")
    )
    assert listed(silver_rows(apply_schema(landed_df, dataset), dataset)) == [(7,)]


@pytest.mark.parametrize("column", [ColumnSpec("a", rename="b"), ColumnSpec("missing")])
def test_rejects_duplicate_and_missing_columns(spark, column):
    with pytest.raises(ConfigError):
        standardize(make_df(spark, PAIRS.schema), replace(PAIRS, columns=(column,)))


def test_default_rules_use_standardized_column_name():
    rules = silver_rules(replace(PAIRS, columns=(ColumnSpec("b", rename="id"),)))
    assert [(rule.name, rule.severity) for rule in rules] == [
        ("row_count", "error"),
        ("not_null.id", "error"),
    ]


def test_date_dimension_rows(spark):
    rows = listed(
        date_dimension(spark, Calendar("days", date(2026, 12, 31), date(2027, 1, 3)))
    )
    assert rows == [
        (
            20261231,
            date(2026, 12, 31),
            2026,
            4,
            12,
            "December",
            53,
            5,
            "Thursday",
            False,
        ),
        (20270101, date(2027, 1, 1), 2027, 1, 1, "January", 53, 6, "Friday", False),
        (20270102, date(2027, 1, 2), 2027, 1, 1, "January", 53, 7, "Saturday", True),
        (20270103, date(2027, 1, 3), 2027, 1, 1, "January", 53, 1, "Sunday", True),
    ]
