"""Landing from declared sources. Files stand in for the service, and a frame for the database."""

import io
import json
from dataclasses import replace
from urllib.error import HTTPError

import pytest

from starloom import Warehouse
from starloom.plans.ingest import IncompletePullError
from starloom.plans.jobs import run_job
from starloom.plans.sourcing import ingest_datasets
from starloom.queries.inputs import CUSTOMERS, PRODUCTS, SALES
from starloom.sources.paged import make_url_fetcher
from starloom.specs import ConfigError, DatabaseSource, Model, ServiceSource
from tests.support import SALES_HEADER, customer, make_feed_df, listed, write_file

DATABASE = DatabaseSource("jdbc:example", "customers", "last_modified", "number")


@pytest.fixture
def sourced(spark, tmp_path, monkeypatch):
    write_file(tmp_path / "drop" / "a.csv", SALES_HEADER, "S1,2026-03-01,C1,P1")
    for page, ids in enumerate([["P1", "P2"], ["P3"], []], 1):
        body = json.dumps({"items": [{"product_id": name} for name in ids]})
        write_file(tmp_path / "pages" / f"{page}-of-2", body)
    customers = make_feed_df(spark, CUSTOMERS, customer("C1", 1), customer("C2", 2))
    monkeypatch.setattr("starloom.plans.sourcing.read_database", lambda *_: customers)
    url = (tmp_path / "pages").as_uri() + "/{page}-of-{size}"
    service = ServiceSource(url, {}, "items", page_size=2, max_pages=6, pause_seconds=0)
    datasets = [
        replace(SALES, drop_folder=str(tmp_path / "drop")),
        replace(CUSTOMERS, database=DATABASE),
        replace(PRODUCTS, service=service),
    ]
    return Warehouse(
        spark, str(tmp_path / "warehouse"), Model({d.name: d for d in datasets})
    )


def test_each_dataset_lands_from_its_own_source(sourced):
    runs = ingest_datasets(sourced, "B1")
    assert [(run.pipeline_name, run.rows_written) for run in runs] == [
        ("file_ingestion", 1),
        ("incremental_ingestion", 2),
        ("paged_ingestion", 3),
    ]
    [again] = run_job(sourced, "ingest", CUSTOMERS.name, load_id="B2")
    assert again.rows_written == 0


def test_a_source_that_fails_is_logged_lands_nothing_and_stops_no_other(
    sourced, tmp_path, monkeypatch
):
    def refuse(*_):
        raise ConnectionError("no answer")

    monkeypatch.setattr("starloom.plans.sourcing.read_database", refuse)
    # This page is cut off on purpose.
    write_file(tmp_path / "pages" / "2-of-2", '{"items": [')
    with pytest.raises(ConnectionError):
        ingest_datasets(sourced, "B1")
    errors = dict(listed(sourced.audit.runs.read(), "pipeline_name", "error_message"))
    assert errors["file_ingestion"] is None
    assert errors["incremental_ingestion"] == "ConnectionError: no answer"
    assert errors["paged_ingestion"].startswith(IncompletePullError.__name__)
    assert not sourced.landing(PRODUCTS.name).exists()


def test_a_dataset_without_a_source_cannot_be_ingested(warehouse):
    assert ingest_datasets(warehouse, "B1") == []
    with pytest.raises(ConfigError, match="declares no source"):
        run_job(warehouse, "ingest", SALES.name)


def test_a_refused_request_gives_its_status_and_headers_follow_no_redirect(monkeypatch):
    requests = []

    def refuse(request, timeout):
        requests.append(
            (request.full_url, request.unredirected_hdrs, request.headers, timeout)
        )
        raise HTTPError(request.full_url, 429, "", {}, io.BytesIO(b"slow down"))

    monkeypatch.setattr("starloom.sources.paged.urlopen", refuse)
    # The token is made up for the test.
    headers = {"Authorization": "Bearer example"}
    fetch = make_url_fetcher("https://example.com/?p={page}&n={size}", headers, 9)
    assert fetch(3, 50) == (429, "slow down")
    assert requests == [("https://example.com/?p=3&n=50", headers, {}, 9)]
