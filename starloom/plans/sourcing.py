"""Ingest datasets from their configured sources and run the nightly pipeline."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import functions as F

from starloom.batches import Batches, batch_sizes
from starloom.plans import ingest
from starloom.plans.audit import Run
from starloom.plans.refresh import create_tables, refresh_gold
from starloom.plans.silver import standardize_datasets
from starloom.plans.warehouse import Warehouse
from starloom.session import run_concurrently
from starloom.sources.database import read_database
from starloom.sources.paged import fetch_pages, make_url_fetcher
from starloom.specs import ConfigError, Dataset

# An ingestion function, called as ``(warehouse, dataset, batch_id=...)``.
Ingest = Callable[..., Run]


def ingest_dataset(warehouse: Warehouse, dataset: Dataset, batch_id: str) -> Run:
    """Ingest the dataset from its drop folder, database table or API as `batch_id`."""
    if dataset.drop_folder:
        return ingest.land_files(warehouse, dataset, dataset.drop_folder, batch_id)
    if dataset.database:
        return _ingest_database(warehouse, dataset, batch_id)
    if dataset.service:
        return _ingest_api(warehouse, dataset, batch_id)
    raise ConfigError(f"dataset '{dataset.name}' declares no source")


def ingest_datasets(
    warehouse: Warehouse,
    batch_id: str,
    custom_ingestors: Mapping[str, Ingest] | None = None,
) -> list[Run]:
    """Concurrently ingest all datasets that declare a source or appear in `custom_ingestors`.

    A failed ingestion does not stop the others; its error is raised after all have finished.
    """
    datasets = warehouse.model.datasets
    ingestors = {
        name: ingest_dataset for name, dataset in datasets.items() if dataset.sources
    }
    ingestors |= custom_ingestors or {}
    ingest_tasks = [
        partial(ingestor, warehouse, datasets[name], batch_id=batch_id)
        for name, ingestor in ingestors.items()
    ]
    return run_concurrently(warehouse.spark, ingest_tasks)


def run_nightly_pipeline(
    warehouse: Warehouse,
    batch_id: str,
    custom_ingestors: Mapping[str, Ingest] | None = None,
) -> list[Run]:
    """Ingest every source as `batch_id`, then load the data through Silver into the star schema.

    To restart, call this again with the same arguments.
    """
    runs = ingest_datasets(warehouse, batch_id, custom_ingestors)
    batch_ids, landed = {batch_id}, {}
    for name, dataset in warehouse.model.datasets.items():
        if dataset.files.batch_per_file and warehouse.landing(name).exists():
            rows = warehouse.landed_rows(dataset, Batches.named(batch_id))
            landed[name] = rows.withColumn("batch_id", F.col("source_file"))
            batch_ids |= batch_sizes(landed[name]).keys()
    create_tables(warehouse)
    remaining_datasets = {
        name: None for name in warehouse.model.datasets if name not in landed
    }
    load_tasks = [
        partial(standardize_datasets, warehouse, landed),
        partial(
            standardize_datasets, warehouse, remaining_datasets, Batches.named(batch_id)
        ),
    ]
    runs += [
        run
        for task_runs in run_concurrently(warehouse.spark, load_tasks)
        for run in task_runs
    ]
    return runs + refresh_gold(warehouse, batch_id, Batches.named(*sorted(batch_ids)))


def _ingest_database(warehouse: Warehouse, dataset: Dataset, batch_id: str) -> Run:
    source = dataset.database
    read_source = partial(read_database, warehouse.spark, source)
    lookback = timedelta(hours=source.lookback_hours)
    return ingest.extract_incremental(
        warehouse, dataset, read_source, source.time_column, batch_id, lookback
    )


def _ingest_api(warehouse: Warehouse, dataset: Dataset, batch_id: str) -> Run:
    source = dataset.service
    fetch_responses = partial(
        fetch_pages,
        warehouse.spark,
        make_url_fetcher(source.url, source.headers, source.timeout_seconds),
        pull_id=int(warehouse.clock().timestamp()),
        max_pages=source.max_pages,
        page_size=source.page_size,
        attempts=source.attempts,
        connections=source.connections,
        pause_seconds=source.pause_seconds,
        records_field=source.records_field,
    )
    return ingest.land_pages(
        warehouse,
        dataset,
        fetch_responses,
        batch_id,
        source.max_pages,
        source.records_field,
        whole=True,
    )
