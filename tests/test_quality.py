import pytest

from starloom.operators.quality import (
    RuleEvaluator,
    filter_valid_rows,
    count_duplicate_keys,
    quarantine_rows,
)
from starloom.specs import Rule
from tests.support import NOW, collect_multiset, make_df, listed

SCHEMA = "id int, code string, amount int"
PARENT = {"ref_table": "parent", "ref_column": "id"}


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        (1, "AB", 5),
        (1, "ab", -1),
        (1, None, 0),
        (None, "xABx", -2),
        (-1, "", None),
    ]
    return make_df(spark, SCHEMA, *records, (7, "CD", 1))


def collect_rule_results(rows, *rules, parents=None, **options):
    results = RuleEvaluator(rows, rules, parents).judge(**options)
    return {result.name: (result.status, result.rows_failed) for result in results}


def test_rules_count_violations_and_nulls_violate_only_not_null(spark, rows):
    results = collect_rule_results(
        rows,
        Rule("not_null", "id", "error"),
        Rule("not_negative", "amount"),
        Rule("zero_check", "amount"),
        Rule("allowed_values", "code", values=("AB", "CD")),
        Rule("allowed_values", "amount", values=(5, "not a number")),
        Rule("regex", "code", pattern="AB"),
        Rule("duplicate_key", "id"),
        Rule("duplicate_key", columns=("id", "code")),
        Rule("referential_integrity", "id", **PARENT),
        Rule("row_count_min", min=7, severity="error"),
        parents={"parent": make_df(spark, "id bigint", (7,), (7,), (None,))},
    )
    assert results == {
        "not_null.id": ("FAILED", 1),
        "not_negative.amount": ("WARNING", 2),
        "zero_check.amount": ("WARNING", 1),
        "allowed_values.code": ("WARNING", 3),
        "allowed_values.amount": ("WARNING", 4),
        "regex.code": ("WARNING", 3),
        "duplicate_key.id": ("WARNING", 1),
        "duplicate_key.id,code": ("PASSED", 0),
        "referential_integrity.id": ("WARNING", 3),
        "row_count_min": ("FAILED", 0),
    }


def test_invalid_rules_do_not_block_other_rules(spark, rows):
    results = collect_rule_results(
        rows,
        Rule("is_fresh", "id"),
        Rule("not_null", "missing"),
        Rule("not_negative", "code"),
        Rule("regex", "code", pattern="("),
        Rule("referential_integrity", "code", **PARENT),
        Rule("referential_integrity", "id", ref_table="absent", ref_column="id"),
        Rule("not_null", "code"),
        parents={"parent": make_df(spark, "id int")},
    )
    statuses = [status for status, _ in results.values()]
    assert statuses == ["SKIPPED", *["ERROR"] * 5, "WARNING"]


def test_row_count_reconciles_each_layer_with_source(rows):
    layer_counts = {"source": 6, "bronze": 6, "silver": 5}
    assert collect_rule_results(
        rows, Rule("row_count", severity="error"), layer_rows=layer_counts
    ) == {
        "row_count_bronze_vs_source": ("PASSED", 0),
        "row_count_silver_vs_source": ("FAILED", 0),
    }


def test_empty_table_fails_only_row_count_min(spark):
    rules = [Rule("not_null", "id"), Rule("duplicate_key", "id"), Rule("row_count_min")]
    results = collect_rule_results(
        make_df(spark, SCHEMA), *rules, broken_warning="FAILED"
    )
    assert [status for status, _ in results.values()] == ["PASSED", "PASSED", "FAILED"]


def test_rows_with_same_key_count_as_one_duplicate_group(rows):
    assert listed(count_duplicate_keys(rows, ["id"])) == [(6, 1, 2)]


def test_row_is_quarantined_once_per_violated_error_rule(rows):
    rules = [
        Rule("not_null", "id", "error"),
        Rule("not_negative", "amount", "error"),
        Rule("not_null", "code"),
    ]
    assert collect_multiset(
        quarantine_rows(rows, rules, NOW), "code", "error_reason"
    ) == {
        ("ab", "Negative value in column 'amount'"): 1,
        ("xABx", "Negative value in column 'amount'"): 1,
        ("xABx", "NULL in column 'id'"): 1,
    }
    assert listed(filter_valid_rows(rows, rules), "code") == [
        ("AB",),
        (None,),
        ("",),
        ("CD",),
    ]


def test_quarantine_is_empty_without_error_rules(rows):
    assert quarantine_rows(rows, [Rule("not_null", "id")], NOW).count() == 0
