from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import Batches
from starloom.operators import skew
from starloom.plans.declared import write_with_constraints
from starloom.session import run_concurrently
from starloom.storage.landing import LandingZone
from starloom.storage.layout import needs_shuffle, compute_partition_stats
from starloom.storage.ledger import Ledger
from starloom.storage.logs import LogTable
from starloom.storage.tables import ALL_PARTITIONS, Table
from tests.support import collect_multiset, list_data_files, day, make_df, listed

SCHEMA = "n int, batch_id string"


@pytest.fixture
def place(tmp_path):
    return f"test_{uuid4().hex}.rows", str(tmp_path / "rows")


@pytest.fixture
def table(spark, place):
    return Table(spark, *place, ["batch_id"])


def test_create_preserves_existing_rows(spark, table):
    df = make_df(spark, SCHEMA, (1, "A"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(df.schema)
    assert (table.read().columns, table.read().count()) == (df.columns, 0)
    table.write_batches(df)
    table.create(df.schema)
    assert listed(table.read()) == [(1, "A")]


def test_staged_write_is_invisible_until_published_and_replaced_files_are_retained(
    spark, table
):
    table.overwrite(make_df(spark, SCHEMA, (1, "A")))
    before_df = table.read()
    staged = table.stage(before_df.selectExpr("n + 1 AS n", "batch_id"))
    assert listed(table.read()) == [(1, "A")]
    table.publish(staged, replacing=ALL_PARTITIONS)
    assert (
        listed(table.read())
        == listed(spark.newSession().table(table.name))
        == [(2, "A")]
    )
    [retired_dir] = table.retired_folders()
    assert list(Path(retired_dir).glob("*.parquet"))


def test_batch_id_accepts_arbitrary_strings(spark, table):
    batch_ids = ["007", "", "a b/c=d%41+", "[x]{y}*?", "2026-03-01 10:00:00"]
    for _ in range(2):
        table.write_batches(make_df(spark, SCHEMA, *enumerate(batch_ids)))
    assert len(table.retired_folders()) == len(batch_ids)
    assert sorted(listed(table.read())) == list(enumerate(batch_ids))
    for i, batch_id in enumerate(batch_ids):
        assert listed(table.read(Batches.named(batch_id))) == [(i, batch_id)]


def test_new_column_reads_as_null_in_older_batches_without_rewrite(spark, table):
    table.write_batches(make_df(spark, SCHEMA, (1, "A")))
    original_files = list_data_files(table)
    table.write_batches(make_df(spark, f"{SCHEMA}, promo string", (2, "B", "x")))
    assert sorted(listed(table.read())) == [(1, None, "A"), (2, "x", "B")]
    assert original_files < list_data_files(table)


def test_rejects_column_type_change(spark, table):
    table.write_batches(make_df(spark, SCHEMA, (1, "A")))
    with pytest.raises(TypeError, match="column n is stored as int"):
        table.write_batches(make_df(spark, "n string, batch_id string", ("x", "B")))
    assert listed(table.read()) == [(1, "A")]


def test_full_overwrite_replaces_schema(spark, place):
    table = Table(spark, *place)
    table.overwrite(make_df(spark, SCHEMA, (1, "A")))
    table.overwrite(make_df(spark, "n string", ("x",)))
    assert listed(spark.table(table.name)) == [("x",)]


def test_rejected_batch_reports_zero_stored_rows_and_preserves_previous_load(
    spark, table
):
    schema = StructType.fromDDL("n int NOT NULL, batch_id string")
    write_with_constraints(table, schema, make_df(spark, SCHEMA, (1, "A")))
    result_df = write_with_constraints(
        table, schema, make_df(spark, SCHEMA, (2, "A"), (None, "A"))
    )
    assert listed(result_df, "status", "rows_stored") == [("REFUSED", 0)]
    assert listed(table.read()) == [(1, "A")]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_upsert_appends_rows_and_reversals_without_rewriting_files(
    spark, place, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    ledger = Ledger(spark, *place, "key", ["load", "month"])

    def upsert(*rows):
        ledger.upsert(
            make_df(spark, "key int, load int, month int", *rows), within="month"
        )

    upsert((1, 1, 1), (2, 1, 2), (3, 1, 2), (4, 1, None), (5, 0, 2))
    before_df = ledger.read()
    original_files = list_data_files(ledger.entries)
    upsert((2, 2, 2), (4, 2, None), (6, 2, 1))
    assert sorted(listed(ledger.read(), "key", "load")) == list(
        enumerate([1, 2, 1, 2, 0, 2], 1)
    )
    assert collect_multiset(spark.table(ledger.name)) == collect_multiset(ledger.read())
    assert (before_df.count(), ledger.entries.read().count()) == (5, 5 + 3 + 2)
    assert original_files < list_data_files(ledger.entries)


def test_upsert_loses_no_rows_on_hash_collision(spark, place, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda key: F.col(key) % 2)
    ledger = Ledger(spark, *place, "n")
    ledger.upsert(make_df(spark, SCHEMA, (1, "A"), (2, "A"), (3, "B")))
    ledger.upsert(make_df(spark, SCHEMA, (1, "C"), (5, "C")))
    assert sorted(listed(ledger.read())) == [(1, "C"), (2, "A"), (3, "B"), (5, "C")]


@pytest.mark.parametrize(
    ("size", "tasks", "batch", "shuffled"),
    [
        (0, 16, "id", False),
        (999, 16, "id div 99", False),
        (999, 16, "id % 9", True),
        (10**7, 16, "id % 2", False),
        (999, 1, "id div 99", True),
        (999, 1, "id % 2", False),
    ],
)
def test_rows_are_shuffled_only_to_avoid_many_small_files(
    spark, size, tasks, batch, shuffled
):
    df = spark.range(size, numPartitions=tasks).selectExpr(f"{batch} AS batch_id")
    assert needs_shuffle(compute_partition_stats(df, ["batch_id"])) == shuffled


def test_landing_zone_round_trip_is_lossless(large_scale_spark, place):
    # Synthetic strings covering quoting, escaping and encoding edge cases.
    strings = [None, "", " a ", "\\N", "\\\\N", 'q"x', '""', "b\\", "l\nf", "c\r\nr\r"]
    strings += ["#", "\ufeff,𠮷"]
    values = (
        Decimal("-1.50"),
        date(1900, 1, 1),
        datetime(2026, 3, 1, 0, 0, 1, 123456, UTC),
    )
    schema = "first string, amount decimal(18,2), d date, t timestamp, last string, batch_id string"
    records = [(text, *values, text, "B1") for text in strings]
    df = make_df(large_scale_spark, schema, *records, (*[None] * 5, "B1"))
    landing = LandingZone(large_scale_spark, *place)
    landing.write(df, ALL_PARTITIONS)
    assert collect_multiset(landing.read()) == collect_multiset(df)


def test_log_table_supports_concurrent_appends(spark, place):
    log = LogTable(spark, *place, "n int, note string")
    assert log.read().count() == 0
    log.create()
    assert log.read().count() == 0
    run_concurrently(
        spark, [partial(log.append_records, [{"n": n}], day(n % 2)) for n in range(4)]
    )
    assert sorted(listed(log.read())) == [(n, None, day(n % 2)) for n in range(4)]
