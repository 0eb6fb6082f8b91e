import json
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from starloom import Batches
from starloom.plans import ingest
from starloom.plans.silver import standardize_batches
from starloom.queries.inputs import CUSTOMERS, PRODUCTS, SALES, SALES_COLUMNS
from starloom.sources.database import jdbc_partition_options
from starloom.sources.files import scan_files
from starloom.sources.paged import fetch_pages, parse_page_records
from starloom.specs import Dataset, FileLayout
from tests.support import (
    SALES_HEADER,
    SimulatedJobFailure,
    collect_multiset,
    customer,
    day,
    make_feed_df,
    make_df,
    make_timestamp,
    listed,
    make_sale,
    write_file,
)


@pytest.fixture
def drop_folder(tmp_path):
    """Create a folder of synthetic files containing some deliberately malformed rows."""
    drop_dir = tmp_path / "drop"
    lines = [
        'S1,2026-03-01, C1 ,"",x,"1,200.505",JPY,ERP,"by, hand"',
        "",
        "  ",
        "S2,01.03.2026",
    ]
    write_file(drop_dir / "a b.csv", SALES_HEADER.upper(), *lines)
    write_file(drop_dir / "empty.csv", SALES_HEADER)
    write_file(drop_dir / "other.txt", SALES_HEADER, "S3")
    write_file(drop_dir / "archive" / "old.csv", SALES_HEADER, "S4")
    return str(drop_dir)


def test_scan_maps_columns_by_position_and_nulls_only_invalid_values(
    spark, drop_folder
):
    assert listed(
        scan_files(spark, drop_folder, SALES), "source_file", *SALES_COLUMNS
    ) == [
        ("a b.csv", "S1", day(1), " C1 ", None, None, Decimal("1200.51"), "JPY", "ERP"),
        ("a b.csv", "S2", *[None] * 7),
    ]
    assert listed(scan_files(spark, drop_folder, SALES, "other.*"), "sales_id") == [
        ("S3",)
    ]
    assert scan_files(spark, drop_folder, SALES, "nothing.csv").count() == 0


def test_reader_options_pass_through(spark, tmp_path):
    write_file(tmp_path / "a.txt", "1;02.03.2026")
    layout = FileLayout(
        options={"sep": ";", "header": False, "dateFormat": "dd.MM.yyyy"}
    )
    df = scan_files(
        spark, str(tmp_path), Dataset("days", "n int, d date", files=layout)
    )
    assert listed(df, "n", "d") == [(1, day(2))]


def test_line_numbers_preserve_order_across_file_splits(spark, tmp_path):
    write_file(tmp_path / "long.csv", "n", *range(3000))
    write_file(tmp_path / "short.csv", "n", *range(50))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    df = scan_files(session, str(tmp_path), Dataset("numbers", "n int"))
    ordered_values = [n for *_, n in sorted(listed(df, "source_file", "line_no", "n"))]
    assert ordered_values == [*range(3000), *range(50)]


def test_scan_reads_multiline_json_arrays(spark, tmp_path):
    records = [
        {"product_id": "P1", "effective_date": "2026-03-01"},
        {"effective_date": "soon"},
    ]
    write_file(tmp_path / "batch_id=007" / "a.json", json.dumps(records, indent=2))
    write_file(tmp_path / "batch_id=008" / "b.json", "[", "]")
    json_dataset = replace(PRODUCTS, files=FileLayout("json", batch_folders=True))
    df = scan_files(spark, str(tmp_path), json_dataset)
    assert listed(df, "product_id", "effective_date", "batch_id") == [
        ("P1", day(1), "007"),
        (None, None, "007"),
    ]


def test_land_files_quotes_all_fields_and_overwrites_on_rerun(warehouse, drop_folder):
    for _ in range(2):
        ingest.land_files(warehouse, SALES, drop_folder, "B1")
    file_audit_df = warehouse.serve("audit", f"{SALES.name}_files")
    assert sorted(listed(file_audit_df, "file_name", "rows_copied")) == [
        ("a b.csv", 2),
        ("empty.csv", 0),
    ]
    assert warehouse.spark.table(warehouse.name_of("landing", SALES.name)).count() == 2
    assert listed(warehouse.audit.runs.read(), "rows_written") == [(2,), (2,)]
    landed_file = next(
        Path(warehouse.root).glob("landing/*/*/batch_id=B1/source_file=a b.csv/*.csv")
    )
    header, first_line, _second_line = landed_file.read_text().splitlines()
    assert header.endswith('"currency","source_system","field_9"')
    assert first_line.endswith(
        '"S1","2026-03-01"," C1 ","","x","1,200.505","JPY","ERP","by, hand"'
    )

    standardize_batches(warehouse, SALES)
    scanned_df = scan_files(warehouse.spark, drop_folder, SALES)
    bronze_df = warehouse.serve("bronze", SALES.name)
    assert collect_multiset(bronze_df, *SALES_COLUMNS) == collect_multiset(
        scanned_df, *SALES_COLUMNS
    )


def test_land_files_names_extra_column_from_header(warehouse, tmp_path):
    write_file(
        tmp_path / "drop" / "a.csv",
        f"{SALES_HEADER},Promo_Code",
        "S1,,,,,,,,SPRING,more",
    )
    ingest.land_files(warehouse, SALES, str(tmp_path / "drop"), "B1")
    landed_df = warehouse.landing(SALES.name).read()
    assert listed(landed_df, "promo_code", "field_10") == [("SPRING", "more")]


def run_incremental_extract(warehouse, batch_id, days, **options):
    source_df = make_feed_df(
        warehouse.spark, CUSTOMERS, *[customer(f"C{day_no}", day_no) for day_no in days]
    )
    return ingest.extract_incremental(
        warehouse, CUSTOMERS, source_df, "last_modified", batch_id, **options
    )


def read_landed_customers(warehouse):
    return sorted(
        listed(warehouse.landing(CUSTOMERS.name).read(), "customer_id", "batch_id")
    )


def test_incremental_extract_reads_only_rows_after_watermark(warehouse):
    assert run_incremental_extract(warehouse, "B1", [1, 2, None]).details[
        "new_mark"
    ] == make_timestamp(2)
    assert run_incremental_extract(warehouse, "B1", [1, 2, None]).rows_written == 0
    assert run_incremental_extract(warehouse, "B2", [1]).details[
        "new_mark"
    ] == make_timestamp(2)
    run_incremental_extract(warehouse, "B3", [0, 1, 2, 3])
    assert read_landed_customers(warehouse) == [
        ("C1", "B1"),
        ("C2", "B1"),
        ("C3", "B3"),
    ]


def test_added_column_is_null_for_older_batches_in_landing_and_silver(spark, warehouse):
    run_incremental_extract(warehouse, "B1", [1])
    row_before = warehouse.landing(CUSTOMERS.name).read().first().asDict()
    evolved_dataset = replace(CUSTOMERS, schema=f"tier string, {CUSTOMERS.schema}")
    assert listed(
        warehouse.landed_rows(evolved_dataset, Batches.named("B1")), "tier"
    ) == [(None,)]
    source_df = make_feed_df(spark, CUSTOMERS, customer("C2", 2)).selectExpr(
        "*", "'gold' AS tier"
    )
    ingest.extract_incremental(
        warehouse, evolved_dataset, source_df, "last_modified", "B2"
    )
    row_after = (
        warehouse.landed_rows(evolved_dataset, Batches.named("B1")).first().asDict()
    )
    assert row_after == row_before | {"tier": None}
    standardize_batches(warehouse, evolved_dataset)
    silver_df = warehouse.serve("silver", CUSTOMERS.name)
    assert sorted(listed(silver_df, "customer_id", "tier")) == [
        ("C1", None),
        ("C2", "gold"),
    ]


def test_lookback_captures_late_arriving_rows(warehouse):
    run_incremental_extract(warehouse, "B1", [5])
    run_incremental_extract(warehouse, "B2", [3, 4, 5], lookback=timedelta(days=2))
    assert read_landed_customers(warehouse) == [
        ("C4", "B2"),
        ("C5", "B1"),
        ("C5", "B2"),
    ]


def test_failure_before_watermark_commit_does_not_lose_or_duplicate_rows(
    warehouse, monkeypatch
):
    def raise_job_failure(*_):
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(warehouse.audit.watermarks, "append_records", raise_job_failure)
        run_incremental_extract(warehouse, "B1", [1])
    run_incremental_extract(warehouse, "B2", [1, 2])
    assert read_landed_customers(warehouse) == [("C1", "B2"), ("C2", "B2")]


def test_jdbc_read_is_partitioned_only_with_bounds():
    assert jdbc_partition_options("id", None, None, 4) == {}
    assert jdbc_partition_options("id", 1, 90, 4) == {
        "partitionColumn": "id",
        "lowerBound": "1",
        "upperBound": "90",
        "numPartitions": "4",
    }


def test_fetch_retries_and_landing_stops_at_first_empty_page(
    spark, warehouse, tmp_path
):
    failure_marker = tmp_path / "failed"

    def fake_fetch_page(page, size):
        if page == 2 and not failure_marker.exists():
            failure_marker.touch()
            raise TimeoutError
        records = [
            {"product_id": f"P{page}.{n}"} for n in range(size if page != 4 else 0)
        ]
        return 200, json.dumps({"data": records})

    responses_df = fetch_pages(
        spark,
        fake_fetch_page,
        1,
        max_pages=6,
        page_size=2,
        connections=3,
        pause_seconds=0,
    )
    assert listed(responses_df.filter("page_no = 2"), "attempt", "http_status") == [
        (1, None),
        (2, 200),
    ]
    for _ in range(2):
        ingest.land_pages(warehouse, PRODUCTS, responses_df, "B1")
    landed_rows = listed(
        warehouse.landing(PRODUCTS.name).read(), "page_no", "record_no", "product_id"
    )
    assert sorted(landed_rows) == [
        (p, n + 1, f"P{p}.{n}") for p in (1, 2, 3) for n in (0, 1)
    ]


def test_truncated_pulls_are_logged_with_reason(spark, warehouse):
    full_page = '{"data": [{}, {}]}'
    empty_page = '{"data": []}'
    pulls = {
        1: {1: full_page, 2: empty_page},
        2: {1: full_page, 2: full_page, 3: full_page},
        3: {1: "<html>", 2: full_page},
        4: {2: empty_page},
    }
    rows = [
        (pull_id, page, 1, 200, body)
        for pull_id in pulls
        for page, body in pulls[pull_id].items()
    ]
    schema = "pull_id long, page_no int, attempt int, http_status int, body string"
    run = ingest.land_pages(
        warehouse, PRODUCTS, make_df(spark, schema, *rows), "B1", max_pages=2
    )
    assert (run.status, run.rows_written) == ("PARTIAL", 6)
    logged_checks = listed(
        warehouse.audit.checks.read().orderBy("check_id"), "actual_value", "row_count"
    )
    assert logged_checks == [("PAGE_LIMIT", 2), ("FAILED_PAGE", 2), ("MISSING_PAGE", 0)]


def test_non_object_json_elements_keep_their_record_numbers(spark):
    schema = "pull_id long, page_no int, attempt int, http_status int, body string"
    body = '{"data": [null, 5, {"id": 7}, {"id": "x"}]}'
    records_df = parse_page_records(
        make_df(spark, schema, (1, 1, 1, 200, body)), "id int"
    )
    assert listed(records_df, "record_no", "id") == [
        (1, None),
        (2, None),
        (3, 7),
        (4, None),
    ]


def test_archive_rerun_preserves_other_loads_in_hourly_partition(spark, warehouse):
    for load_id in ("L1", "L2", "L2"):
        df = make_feed_df(spark, SALES, make_sale(load_id, 1))
        table = ingest.archive_by_hour(warehouse, SALES.name, df, "landed_at", load_id)
    assert sorted(listed(table.read(), "sales_id", "dt", "hour")) == [
        ("L1", "20260320", 12),
        ("L2", "20260320", 12),
    ]
