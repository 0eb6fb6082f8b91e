"""Verify that every reader of a drop folder loads all matching files and all their data rows."""

from collections import Counter

import pytest

from starloom.plans.ingest import land_files
from starloom.plans.silver import standardize_files
from starloom.queries.inputs import SALES
from starloom.sources.files import scan_files
from starloom.specs import Dataset, FileLayout
from starloom.streaming.silver import stream_files_to_silver
from tests.support import SALES_HEADER, collect_multiset, listed, write_file

NAMES = ["top.csv", "_late.csv", ".x.csv", "s 10:30.csv", "~a%3A+[1]*.csv"]

# Each file has one sale. A tab-only line counts as data, and a blank first line as the header.
EXPECTED = Counter(
    [(name, "S1") for name in [*NAMES, "blank.csv"]] + [("blank.csv", "\t")]
)


@pytest.fixture
def folder(tmp_path):
    drop_dir = tmp_path / "drop"
    for name in [
        *NAMES,
        "year=2025/old.csv",
        "batch_id=B9/old.csv",
        "_SUCCESS",
        "_late.csv.tmp",
    ]:
        write_file(drop_dir / name, SALES_HEADER, "S1,,C1,P1")
    write_file(drop_dir / "blank.csv", "", "S1,,C1,P1", "\t", "  ", "")
    return drop_dir


def test_scan_files_reads_all_matching_files(spark, folder):
    assert (
        collect_multiset(
            scan_files(spark, str(folder), SALES), "source_file", "sales_id"
        )
        == EXPECTED
    )


def test_land_files_reads_all_matching_files(warehouse, folder):
    land_files(warehouse, SALES, str(folder), "B1")
    assert (
        collect_multiset(
            warehouse.landing(SALES.name).read(), "source_file", "sales_id"
        )
        == EXPECTED
    )


def test_standardize_files_reads_all_matching_files(warehouse, folder):
    batches_df = standardize_files(warehouse, SALES, str(folder)).batches
    assert dict(listed(batches_df, "batch_id", "rows_read")) == Counter(
        name for name, _ in EXPECTED
    )
    assert (
        collect_multiset(warehouse.serve("bronze", SALES.name), "batch_id", "sales_id")
        == EXPECTED
    )


def test_stream_reads_all_matching_files_and_resumes_after_restart(warehouse, folder):
    stream_files_to_silver(warehouse, SALES, str(folder)).awaitTermination()
    assert (
        collect_multiset(warehouse.serve("bronze", SALES.name), "batch_id", "sales_id")
        == EXPECTED
    )
    write_file(folder / "_later.csv", SALES_HEADER, "S2,,C1,P1")
    stream_files_to_silver(warehouse, SALES, str(folder)).awaitTermination()
    assert listed(warehouse.serve("bronze", SALES.name), "batch_id") == [
        ("_later.csv",)
    ]


def test_scan_raises_on_unreadable_matching_file(spark, folder):
    write_file(folder / "half.csv._COPYING_", SALES_HEADER)
    with pytest.raises(OSError, match="half.csv"):
        scan_files(spark, str(folder), SALES, "half*")


def test_scan_without_pattern_skips_marker_files_and_reads_multiline_values(
    spark, tmp_path
):
    write_file(tmp_path / "_SUCCESS", "note", "not data")
    write_file(tmp_path / "part", "note", '"two', 'lines"')
    dataset = Dataset(
        "notes", "note string", files=FileLayout(options={"multiLine": True})
    )
    assert listed(scan_files(spark, str(tmp_path), dataset), "note") == [
        ("two\nlines",)
    ]
