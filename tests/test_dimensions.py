from dataclasses import replace

import pytest

from starloom.functions.dates import MIN_DATE, MAX_DATE
from starloom.operators.dimensions import (
    build_dimension,
    classify_changes,
    dimension_history,
    ensure_unknown_member,
    merge_dimension,
    stage_versions,
)
from starloom.queries.inputs import CUSTOMERS, DIM_CUSTOMER
from starloom.specs import Dimension
from tests.support import collect_multiset, customer, day, make_feed_df, make_df, listed

# Incoming (day, channel) updates per member. Each already has A from day 1 and B from day 10.
INCOMING = {
    "absent": [],
    "back": [(12, "C"), (14, "B")],
    "confirmed": [(5, "A"), (12, "B")],
    "corrected": [(10, "C"), (11, "C"), (12, "B")],
    "stale": [(0, "A"), (5, "B")],
}


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        customer(key, *change) for key in INCOMING for change in [(1, "A"), (10, "B")]
    ]
    return build_dimension(make_feed_df(spark, CUSTOMERS, *rows), DIM_CUSTOMER)


@pytest.fixture(scope="module")
def incoming(spark):
    changes_by_key = {**INCOMING, "UNKNOWN": [(3, "A"), (4, "B")], None: [(3, "A")]}
    rows = [
        customer(key, *change, "B2")
        for key, changes in changes_by_key.items()
        for change in changes
    ]
    return make_feed_df(spark, CUSTOMERS, *rows)


@pytest.fixture(scope="module")
def merged(stored, incoming):
    return merge_dimension(stored, incoming, DIM_CUSTOMER)


def versions_of(dimension_df, customer_id):
    columns = ("customer_key", "channel", "effective_from", "effective_to", "batch_id")
    return listed(dimension_history(dimension_df, DIM_CUSTOMER, customer_id), *columns)


def test_classifies_each_staged_version_against_preceding_state(stored, incoming):
    classified_df = classify_changes(
        stored, stage_versions(incoming, DIM_CUSTOMER), DIM_CUSTOMER
    )
    assert listed(
        classified_df.orderBy("customer_id", "effective_from"), "customer_id", "action"
    ) == [
        ("UNKNOWN", "NEW"),
        ("UNKNOWN", "CHANGED"),
        ("back", "CHANGED"),
        ("back", "CHANGED"),
        ("confirmed", "UNCHANGED"),
        ("confirmed", "UNCHANGED"),
        ("corrected", "CORRECTED"),
        ("corrected", "UNCHANGED"),
        ("corrected", "CHANGED"),
        ("stale", "STALE"),
        ("stale", "STALE"),
    ]


@pytest.mark.parametrize("member", ["absent", "confirmed", "stale"])
def test_absent_unchanged_or_stale_rows_preserve_history(stored, merged, member):
    assert versions_of(merged, member) == versions_of(stored, member)


def test_reverting_to_previous_values_creates_new_version(merged):
    assert versions_of(merged, "back") == [
        (3, "A", day(1), day(9), "B1"),
        (4, "B", day(10), day(11), "B1"),
        (13, "C", day(12), day(13), "B2"),
        (14, "B", day(14), MAX_DATE, "B2"),
    ]


def test_same_day_change_preserves_surrogate_key_and_batch_id(merged):
    assert versions_of(merged, "corrected")[1:] == [
        (8, "C", day(10), day(11), "B1"),
        (15, "B", day(12), MAX_DATE, "B2"),
    ]


def test_natural_key_named_unknown_does_not_modify_unknown_member(spark, merged):
    updates_df = make_feed_df(spark, CUSTOMERS, customer("UNKNOWN", 6, "C", "B3"))
    assert versions_of(
        merge_dimension(merged, updates_df, DIM_CUSTOMER), "UNKNOWN"
    ) == [
        (-1, "UNKNOWN", MIN_DATE, MAX_DATE, "SYSTEM"),
        (11, "A", day(3), day(3), "B2"),
        (12, "B", day(4), day(5), "B2"),
        (16, "C", day(6), MAX_DATE, "B3"),
    ]


def test_merge_is_idempotent(merged, incoming):
    assert collect_multiset(
        merge_dimension(merged, incoming, DIM_CUSTOMER)
    ) == collect_multiset(merged)
    assert collect_multiset(
        ensure_unknown_member(merged, DIM_CUSTOMER)
    ) == collect_multiset(merged)


def test_surrogate_keys_start_at_one_after_unknown_member(spark):
    unknown_only_df = build_dimension(make_feed_df(spark, CUSTOMERS), DIM_CUSTOMER)
    source_df = make_feed_df(
        spark, CUSTOMERS, customer("C1", 2, "late", hour=20), customer("C1", 2, "noon")
    )
    assert versions_of(
        merge_dimension(unknown_only_df, source_df, DIM_CUSTOMER), "C1"
    ) == [(1, "late", day(2), MAX_DATE, "B1")]


@pytest.mark.parametrize(("strict", "versions"), [(False, 1), (True, 2)])
def test_only_strict_hash_distinguishes_null_from_empty_string(spark, strict, versions):
    source_df = make_feed_df(
        spark, CUSTOMERS, customer("C1", 1, None), customer("C1", 2, "")
    )
    dimension_df = build_dimension(source_df, replace(DIM_CUSTOMER, strict_hash=strict))
    assert len(versions_of(dimension_df, "C1")) == versions


def test_supports_non_string_types_carried_columns_and_effective_from_source_column(
    spark,
):
    spec = Dimension(
        "shops",
        "shops",
        "id",
        "key",
        ("size",),
        "effective_from",
        carried=("note",),
        unknown_key=0,
    )
    schema = "id int, size int, note string, effective_from string, batch_id string"
    source_df = make_df(
        spark,
        schema,
        (10, 1, "first", "2026-03-01", "B1"),
        (10, 1, "no change", "2026-03-02", "B1"),
        (9, 2, "undated", "someday", "B1"),
    )
    dimension_df = build_dimension(source_df, spec, as_of=day(20))
    assert sorted(
        listed(dimension_df, "key", "id", "size", "note", "effective_from")
    ) == [
        (0, None, None, None, MIN_DATE),
        (1, 9, 2, "undated", day(20)),
        (2, 10, 1, "first", day(1)),
    ]
