"""Evaluate data quality rules: find violations, count them and report check results.

All rules for a table are evaluated in a single scan. Duplicate-key and foreign-key
rules aggregate by key first, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, NumericType

from starloom.functions.text import quoted
from starloom.operators.sieve import nullify_known_values
from starloom.operators.skew import fits_broadcast
from starloom.session import union_all
from starloom.specs import CHECK_SETTINGS, Rule

# Row-level checks and the reason each one writes to the error table.
_ERROR_REASONS = {
    "not_null": "NULL in column '{column}'",
    "not_negative": "Negative value in column '{column}'",
    "zero_check": "Zero value in column '{column}'",
    "allowed_values": "Value not in allowed list for '{column}': expected {values}",
    "regex": "Regex mismatch in '{column}': expected {pattern}",
}

_KEY_CHECKS = ("duplicate_key", "referential_integrity")

# Checks that pass or fail only at the table level.
TABLE_WIDE_CHECKS = ("row_count_min", "duplicate_key")

# Check result schema. Status is PASSED, WARNING, FAILED, SKIPPED (unknown check) or ERROR
# (invalid rule). An error-severity rule fails the run if it is violated or invalid.
_CHECK_RESULT_TYPE = (
    "struct<name string, columns string, severity string, status string, fails_run boolean, "
    "rows_checked bigint, rows_failed bigint, expected string, actual string, message string>"
)
CHECK_RESULTS_TYPE = f"array<{_CHECK_RESULT_TYPE}>"


def violates_rule(rows: DataFrame, rule: Rule) -> Column:
    """Return a non-null predicate for row-level violations. Nulls violate only `not_null`."""
    value = F.col(quoted(rule.column))
    match rule.check:
        case "not_null":
            return value.isNull()
        case "not_negative":
            is_invalid = value < 0
        case "zero_check":
            is_invalid = value == 0
        case "regex":
            is_invalid = ~value.cast("string").rlike(rule.pattern)
        case "allowed_values":
            dtype = rows.schema[rule.column].dataType.simpleString()
            is_allowed = value.isin(
                [F.lit(item).try_cast(dtype) for item in rule.values]
            )
            is_invalid = ~is_allowed.eqNullSafe(True)
        case _:
            raise ValueError(f"'{rule.check}' is not a rule on single rows")
    return value.isNotNull() & is_invalid


def is_rejected(rows: DataFrame, rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that violate any row-level rule with severity ``error``."""
    return reduce(
        or_,
        (violates_rule(rows, rule) for rule in _get_rejection_rules(rows, rules)),
        F.lit(False),
    )


def filter_valid_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that violate no error-severity rule. Warnings do not remove rows."""
    return rows.filter(~is_rejected(rows, rules))


def violating_rows(rows: DataFrame, rule: Rule) -> DataFrame:
    """Return rows that violate a row-level rule, regardless of its severity."""
    return rows.filter(violates_rule(rows, rule))


def quarantine_rows(
    rows: DataFrame, rules: Sequence[Rule], rejected_at: datetime
) -> DataFrame:
    """Return one row per error-severity violation, with `error_reason` and `error_timestamp`."""
    reasons = [
        F.when(violates_rule(rows, rule), _format_error_reason(rule))
        for rule in _get_rejection_rules(rows, rules)
    ]
    violations = F.array_compact(F.array(*reasons).cast("array<string>"))
    return (
        rows.filter(is_rejected(rows, rules))
        .withColumn("error_reason", F.explode(violations))
        .withColumn("error_timestamp", F.lit(rejected_at))
    )


def count_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count `rows_checked`, `duplicate_groups` and `surplus_rows` for `keys` in each `by` group.

    A key that occurs three times is one group with two surplus rows. Nulls compare as equal.
    """
    key_counts = rows.groupBy(*map(quoted, dict.fromkeys([*by, *keys]))).agg(
        F.count("*").alias("_rows")
    )
    return key_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(_rows), 0) AS rows_checked"),
        F.expr("count_if(_rows > 1) AS duplicate_groups"),
        F.expr("coalesce(sum(_rows - 1), 0) AS surplus_rows"),
    )


def find_orphan_keys(
    rows: DataFrame, rule: Rule, parent: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each foreign key missing from `parent` as `orphan`, with its `row_count`.

    Nulls and the rule's unknown key are exempt.
    """
    foreign_key = F.col(quoted(rule.column))
    parent_keys = parent.select(
        F.col(quoted(rule.ref_column)).alias("orphan")
    ).distinct()
    return (
        rows.groupBy(*by, foreign_key.alias("orphan"))
        .agg(F.count("*").alias("row_count"))
        .join(parent_keys, "orphan", "left_anti")
        .filter(~_is_exempt(rows, rule, F.col("orphan")))
    )


def _is_exempt(rows: DataFrame, rule: Rule, key: Column) -> Column:
    dtype = rows.schema[rule.column].dataType.simpleString()
    return key.isNull() | key.eqNullSafe(F.lit(str(rule.unknown_key)).try_cast(dtype))


class RuleEvaluator:
    """Evaluate rules against one table. `parents` holds the tables that the rules reference.

    `weight` names a column of row weights used in counts; -1 cancels out an identical row.
    """

    def __init__(
        self,
        rows: DataFrame,
        rules: Sequence[Rule],
        parents: Mapping[str, DataFrame] | None = None,
        weight: str | None = None,
    ):
        self._rows = rows
        self._weight = weight
        self._parents = parents or {}
        self._rules = {f"_failed_{index}": rule for index, rule in enumerate(rules)}
        self._obstacles = {
            name: _get_rule_error(rows, rule, self._parents)
            for name, rule in self._rules.items()
        }

    def counts(self, by: Sequence[str] = (), **extra: Column) -> DataFrame:
        """Return `rows_checked` and each rule's violation count per `by` group.

        Rows matching each `extra` condition are counted in the same scan.
        """
        runnable_rules = {
            name: rule
            for name, rule in self._rules.items()
            if not self._obstacles[name]
        }
        conditions = {"rows_checked": F.lit(True), **extra}
        for name, rule in runnable_rules.items():
            if rule.check in _ERROR_REASONS:
                conditions[name] = violates_rule(self._rows, rule)
        count_exprs = [
            self._count(condition).alias(name) for name, condition in conditions.items()
        ]
        key_rules = {
            name: rule
            for name, rule in runnable_rules.items()
            if rule.check in _KEY_CHECKS
        }
        if not key_rules:
            return self._rows.groupBy(*by).agg(*count_exprs)

        # Each rule's grouping set covers all rows, so take the totals from the first rule only.
        sums = {
            name: F.when(F.col("_rule") == min(key_rules), F.col(name))
            for name in conditions
        }
        for name, rule in key_rules.items():
            failed_count = (F.col("rows_checked") > 1).cast("long")
            if rule.check == "referential_integrity":
                is_valid = F.col("_known") | _is_exempt(self._rows, rule, F.col(name))
                failed_count = F.when(is_valid, 0).otherwise(F.col("rows_checked"))
            sums[name] = F.when(F.col("_rule") == name, failed_count)
        key_counts = self._key_groups(by, key_rules, count_exprs)
        return key_counts.groupBy(*by).agg(
            *[F.sum(value).alias(name) for name, value in sums.items()]
        )

    def _count(self, condition: Column) -> Column:
        if not self._weight:
            return F.count_if(condition)
        return F.coalesce(F.sum(F.when(condition, F.col(self._weight))), F.lit(0))

    def _key_groups(
        self,
        by: Sequence[str],
        rules: Mapping[str, Rule],
        count_exprs: Sequence[Column],
    ) -> DataFrame:
        """Aggregate `count_exprs` per `_rule` and key, flagging keys in the parent as `_known`.

        Each key is stored in a column named after its rule, which is null in other rules' rows.
        """
        rows, parent_key_dfs = self._rows, []
        for name, rule in rules.items():
            if rule.check == "duplicate_key":
                rows = rows.withColumn(
                    name, F.struct(*map(quoted, rule.checked_columns))
                )
                continue
            rows = rows.withColumn(name, F.col(quoted(rule.column)))
            parent = self._parents[rule.ref_table]
            parent_keys = parent.select(F.col(quoted(rule.ref_column)).alias(name))
            if not fits_broadcast(parent):
                # Nulls are exempt, so the many valid keys can be collapsed into the null group.
                rows = nullify_known_values(rows, name, parent_keys)
            parent_key_dfs.append(parent_keys.withColumn("_rule", F.lit(name)))
        rule_id = F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in rules])
        grouped = rows.groupingSets([[*by, name] for name in rules], *by, *rules)
        key_counts = grouped.agg(rule_id.alias("_rule"), *count_exprs)
        if not parent_key_dfs:
            return key_counts
        parent_keys = union_all(parent_key_dfs).distinct()
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_known{name}"))
            for name in parent_keys.columns
        ]
        parent_keys = parent_keys.toDF(
            *[f"_known{name}" for name in parent_keys.columns]
        )
        return key_counts.join(
            parent_keys.withColumn("_known", F.lit(True)), join_conditions, "left"
        )

    def verdicts(
        self,
        layer_rows: Mapping[str, Column | int] | None = None,
        broken_warning: str = "WARNING",
    ) -> Column:
        """Build a ``checks`` column (`CHECK_RESULTS_TYPE`) for all rules from a row of `counts`.

        A `row_count` rule compares each layer in `layer_rows` with the ``source`` entry.
        `broken_warning` is the status reported for a violated rule with severity ``warning``.
        """
        row_count = F.coalesce("rows_checked", F.lit(0))
        results = []
        for column, rule in self._rules.items():
            if rule.check not in CHECK_SETTINGS or (
                rule.check == "row_count" and not layer_rows
            ):
                message = f"check '{rule.check}' is not available here"
                results.append(
                    _build_check_result(
                        rule, rule.name, F.lit("SKIPPED"), row_count, message=message
                    )
                )
            elif rule_error := self._obstacles[column]:
                results.append(
                    _build_check_result(
                        rule, rule.name, F.lit("ERROR"), row_count, message=rule_error
                    )
                )
            else:
                is_counted = rule.check in (*_ERROR_REASONS, *_KEY_CHECKS)
                failed_count = F.coalesce(column, F.lit(0)) if is_counted else F.lit(0)
                failure_status = (
                    "FAILED" if rule.severity == "error" else broken_warning
                )
                for name, passed, expected, actual in _comparisons(
                    rule, row_count, failed_count, layer_rows
                ):
                    status = F.when(passed, "PASSED").otherwise(failure_status)
                    results.append(
                        _build_check_result(
                            rule,
                            name,
                            status,
                            row_count,
                            failed_count,
                            expected,
                            actual,
                        )
                    )
        return F.array(*results).cast(CHECK_RESULTS_TYPE).alias("checks")

    def judge(self, **options: object) -> list[Row]:
        """Evaluate the rules against the whole table and collect the check results."""
        return self.counts().select(self.verdicts(**options)).first().checks

    def error_rows(self) -> Column:
        """Return an expression for the number of error table rows, given a row of `counts`."""
        rejection_rules = _get_rejection_rules(self._rows, list(self._rules.values()))
        error_counts = [
            F.col(name) for name, rule in self._rules.items() if rule in rejection_rules
        ]
        return sum(error_counts, F.lit(0))


def unevaluated_result(rule: Rule, reason: str) -> Row:
    """Return a SKIPPED result for a rule that the run did not evaluate."""
    return Row(
        **_rule_metadata(rule, rule.name),
        status="SKIPPED",
        rows_failed=0,
        message=reason,
    )


def _rule_metadata(rule: Rule, name: str) -> dict[str, str | None]:
    columns = ",".join(rule.checked_columns) or None
    return {"name": name, "columns": columns, "severity": rule.severity}


def _build_check_result(
    rule: Rule,
    name: str,
    status: Column,
    row_count: Column,
    failed_count: Column | int = 0,
    expected: object = None,
    actual: Column | None = None,
    message: str | None = None,
) -> Column:
    fails_run = status.isin("FAILED", "ERROR") if rule.severity == "error" else False
    result_fields = (
        status,
        fails_run,
        row_count,
        failed_count,
        expected,
        actual,
        message,
    )
    return F.struct(
        *map(F.lit, (*_rule_metadata(rule, name).values(), *result_fields))
    ).cast(_CHECK_RESULT_TYPE)


def _comparisons(
    rule: Rule,
    row_count: Column,
    failed_count: Column,
    layer_rows: Mapping[str, Column | int] | None,
) -> list[tuple[str, Column, object, Column]]:
    """Return a rule's comparisons as (check name, pass condition, expected, actual) tuples."""
    if rule.check == "row_count":
        counts = {layer: F.lit(count) for layer, count in layer_rows.items()}
        source_count = counts.pop("source")
        return [
            (f"row_count_{layer}_vs_source", count == source_count, source_count, count)
            for layer, count in counts.items()
        ]
    if rule.check == "row_count_min":
        return [(rule.name, row_count >= rule.min, f">= {rule.min}", row_count)]
    return [(rule.name, failed_count == 0, 0, failed_count)]


def _get_rejection_rules(rows: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    return [
        rule
        for rule in rules
        if rule.severity == "error"
        and rule.check in _ERROR_REASONS
        and not _get_rule_error(rows, rule, {})
    ]


def _format_error_reason(rule: Rule) -> str:
    template = _ERROR_REASONS[rule.check]
    return template.format(
        column=rule.column, values=list(rule.values), pattern=rule.pattern
    )


def _get_rule_error(
    rows: DataFrame, rule: Rule, parents: Mapping[str, DataFrame]
) -> str | None:
    """Return why `rule` cannot run, or None. Rules share a scan, so they are validated up front."""
    for name in rule.checked_columns:
        if name not in rows.columns:
            return f"the table has no column '{name}'"
    if rule.check in ("not_null", "duplicate_key") or rule.column is None:
        return None
    dtype = rows.schema[rule.column].dataType
    required_type = (
        NumericType if rule.check in ("not_negative", "zero_check") else AtomicType
    )
    if not isinstance(dtype, required_type):
        return f"'{rule.check}' does not apply to type {dtype.simpleString()}"
    if rule.check == "regex":
        return _get_pattern_error(rows, rule.pattern)
    if rule.check == "referential_integrity":
        return _get_parent_error(rule, dtype, parents.get(rule.ref_table))
    return None


def _get_pattern_error(rows: DataFrame, pattern: str) -> str | None:
    try:
        rows.sparkSession._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return f"'{pattern}' is not a valid regular expression"
    return None


def _get_parent_error(
    rule: Rule, child_type: DataType, parent: DataFrame | None
) -> str | None:
    if parent is None or rule.ref_column not in parent.columns:
        return f"there is no column '{rule.ref_column}' in '{rule.ref_table}'"
    key_types = {child_type, parent.schema[rule.ref_column].dataType}
    if len(key_types) > 1 and not all(
        isinstance(dtype, NumericType) for dtype in key_types
    ):
        return f"'{rule.column}' and '{rule.ref_column}' have different types"
    return None
