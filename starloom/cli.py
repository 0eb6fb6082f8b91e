"""Run warehouse jobs from a shell or a scheduler.

Each run is printed as one line of JSON. The exit status is 0 for success, 2 for an invalid
model or command, and 3 if the data was loaded but failed an error-severity quality check.
"""

from __future__ import annotations

import json
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql.types import StructType

from starloom.batches import ALL_BATCHES, Batches
from starloom.config import load_model, model_warnings
from starloom.plans import (
    alerts,
    backfill,
    catalog,
    ingest,
    refresh,
    rollback,
    silver,
    sourcing,
)
from starloom.plans.audit import Run
from starloom.plans.jobs import JOB_SECTIONS, default_load_id, run_job
from starloom.plans.warehouse import Warehouse
from starloom.session import build_session
from starloom.sources.headers import read_folder_lines, detect_header_drift
from starloom.specs import ConfigError, Dataset, require
from starloom.streaming.gold import stream_fact_from_silver
from starloom.streaming.silver import stream_files_to_silver

EXIT_BAD_CONFIG = 2
EXIT_DQ_FAILED = 3

# Use the Hive metastore so that tables persist after the command exits.
_PERSISTENT_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}

_PRINTED_FIELDS = (
    "pipeline_name",
    "target_object",
    "batch_id",
    "status",
    "rows_read",
    "rows_written",
    "rows_rejected",
    "details",
)

_Command = Callable[[Warehouse, Namespace], list[Run] | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        model = load_model(options.model, os.environ)
        for warning in model_warnings(model):
            print(f"warning: {warning}", file=sys.stderr)
        if options.command is None:
            return 0
        require(options.warehouse, "this command needs --warehouse")
        labels = {"catalog": options.catalog, "environment": options.environment}
        spark = build_session(settings=_PERSISTENT_CATALOG_CONF)
        warehouse = Warehouse(
            spark, options.warehouse, model, prefix=options.prefix, **labels
        )
        runs = options.command(warehouse, options) or []
    except ConfigError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_BAD_CONFIG
    for run in runs:
        print(
            json.dumps(
                {name: getattr(run, name) for name in _PRINTED_FIELDS}, default=str
            )
        )
    return EXIT_DQ_FAILED if any(run.status == "DQ_FAILED" for run in runs) else 0


def _create_tables(warehouse: Warehouse, _options: Namespace) -> None:
    """Create the model's tables and the log tables if they do not exist."""
    refresh.create_tables(warehouse)


def _land_files(warehouse: Warehouse, options: Namespace) -> list[Run]:
    """Copy CSV files from a drop folder to the landing layer."""
    dataset = _get_dataset(warehouse, options)
    batch_id = _get_load_id(warehouse, options)
    return [
        ingest.land_files(warehouse, dataset, options.folder, batch_id, options.pattern)
    ]


def _ingest(warehouse: Warehouse, options: Namespace) -> list[Run]:
    """Ingest one batch into the landing layer for each dataset that declares a source."""
    return sourcing.ingest_datasets(warehouse, _get_load_id(warehouse, options))


def _run_nightly(warehouse: Warehouse, options: Namespace) -> list[Run]:
    """Ingest every declared source and process the batch through Silver to Gold."""
    return sourcing.run_nightly_pipeline(warehouse, _get_load_id(warehouse, options))


def _check_headers(warehouse: Warehouse, options: Namespace) -> None:
    """List the CSV files in a folder whose header differs from the declared schema."""
    dataset = _get_dataset(warehouse, options)
    lines = read_folder_lines(warehouse.spark, options.folder, dataset.files)
    expected_columns = StructType.fromDDL(dataset.schema).names
    drifted = detect_header_drift(
        lines, expected_columns, dataset.files.options.get("sep", ",")
    )
    for file in drifted.toLocalIterator():
        print(json.dumps(file.asDict()))


def _standardize_files(warehouse: Warehouse, options: Namespace) -> list[Run]:
    """Load a folder's files into Silver, as a single batch or one batch per file."""
    dataset = _get_dataset(warehouse, options)
    folder = options.folder
    return [
        silver.standardize_files(
            warehouse, dataset, folder, options.pattern, options.id
        )
    ]


def _watch_folder(warehouse: Warehouse, options: Namespace) -> None:
    """Stream new files from a folder into Silver as they arrive."""
    dataset = _get_dataset(warehouse, options)
    interval = options.interval
    stream_files_to_silver(
        warehouse, dataset, options.folder, interval=interval
    ).awaitTermination()


def _stream_to_fact(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert each batch into a fact table as soon as it reaches Silver."""
    facts = warehouse.model.facts
    require(options.fact in facts, f"'{options.fact}' is not among the model's facts")
    stream_fact_from_silver(
        warehouse, facts[options.fact], options.interval
    ).awaitTermination()


def _job(warehouse: Warehouse, options: Namespace) -> list[Run]:
    """Run one job on one table."""
    reads_batches = options.kind in ("standardize", "dimension", "fact")
    batches = _get_batches(options) if reads_batches else ALL_BATCHES
    return run_job(warehouse, options.kind, options.table, batches, options.id)


def _refresh(warehouse: Warehouse, options: Namespace) -> list[Run]:
    """Refresh all Gold tables from the selected Silver batches."""
    return refresh.refresh_gold(
        warehouse, _get_load_id(warehouse, options), _get_batches(options)
    )


def _run(warehouse: Warehouse, options: Namespace) -> list[Run]:
    """Process landed batches through Bronze and Silver to Gold."""
    return refresh.run_warehouse(
        warehouse, _get_load_id(warehouse, options), _get_batches(options)
    )


def _backfill(warehouse: Warehouse, options: Namespace) -> list[Run]:
    """Backfill Gold with unprocessed Silver batches."""
    return backfill.backfill_gold(warehouse, options.through)


def _rollback(warehouse: Warehouse, options: Namespace) -> list[Run]:
    """Roll back one batch from Silver and, with --facts, from the affected fact tables."""
    dataset = _get_dataset(warehouse, options)
    if options.facts:
        return rollback.roll_back_facts_and_silver(warehouse, dataset, options.batch_id)
    return [silver.roll_back_batch(warehouse, dataset, options.batch_id)]


def _monitor(warehouse: Warehouse, _options: Namespace) -> None:
    """Check the run and data quality logs and record any alerts."""
    alerts.monitor(warehouse)


def _run_sql(warehouse: Warehouse, options: Namespace) -> None:
    """Show the first rows of a query over the masked tables, named <layer>_<table>."""
    warehouse.register_views(options.role)
    warehouse.spark.sql(options.statement).show(options.rows, truncate=False)


def _create_views(warehouse: Warehouse, options: Namespace) -> None:
    """Create masked views of the tables, named <view_prefix><layer>.<table>."""
    for view in catalog.create_masked_views(
        warehouse, options.view_prefix, options.role
    ):
        print(view)


def _list_retired_folders(warehouse: Warehouse, _options: Namespace) -> None:
    """List the folders that are no longer referenced by any table."""
    for path in warehouse.retired_folders():
        print(path)


def _get_dataset(warehouse: Warehouse, options: Namespace) -> Dataset:
    datasets = warehouse.model.datasets
    require(
        options.dataset in datasets,
        f"'{options.dataset}' is not among the model's datasets",
    )
    return datasets[options.dataset]


def _get_batches(options: Namespace) -> Batches:
    batches = Batches(
        options.batch and tuple(options.batch), options.after, options.through
    )
    require(
        options.all or batches != ALL_BATCHES,
        "say which batches to read, or give --all",
    )
    return batches


def _get_load_id(warehouse: Warehouse, options: Namespace) -> str:
    return options.id or default_load_id(warehouse)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--model", required=True, help="a .toml, .json or .yaml model file"
    )
    parser.add_argument("--warehouse", help="the folder that holds the tables")
    parser.add_argument(
        "--prefix", help="leads each schema's name; default: made from the folder"
    )
    parser.add_argument("--catalog", help="the business unit to log runs under")
    parser.add_argument("--environment", help="the environment to log runs under")
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("validate", help="Check the model.").set_defaults(command=None)

    def add_command(
        name: str, command: _Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    (
        dataset_args,
        folder_args,
        pattern_args,
        id_args,
        batch_args,
        interval_args,
        role_args,
    ) = (ArgumentParser(add_help=False) for _ in range(7))
    dataset_args.add_argument("dataset")
    folder_args.add_argument("folder")
    pattern_args.add_argument(
        "--pattern", help="a file name or glob; default: the dataset's"
    )
    id_args.add_argument("--id", help="the batch or load id to write under")
    batch_args.add_argument(
        "--batch", action="append", help="a batch to read; may be repeated"
    )
    batch_args.add_argument("--after", help="read only the batches after this one")
    batch_args.add_argument("--through", help="read only the batches up to this one")
    batch_args.add_argument("--all", action="store_true", help="read every batch")
    interval_args.add_argument(
        "--interval", help="such as '1 minute'; default: take what is there and end"
    )
    role_args.add_argument(
        "--role", action="append", default=[], help="a role that the reader holds"
    )

    add_command("create", _create_tables)
    add_command("ingest", _ingest, id_args)
    add_command("night", _run_nightly, id_args)
    add_command("land", _land_files, dataset_args, folder_args, pattern_args, id_args)
    add_command("headers", _check_headers, dataset_args, folder_args)
    add_command(
        "standardize-files",
        _standardize_files,
        dataset_args,
        folder_args,
        pattern_args,
        id_args,
    )
    add_command("watch", _watch_folder, dataset_args, folder_args, interval_args)
    add_command("follow", _stream_to_fact, interval_args).add_argument("fact")
    job_parser = add_command("job", _job, batch_args, id_args)
    job_parser.add_argument("kind", choices=JOB_SECTIONS)
    job_parser.add_argument("table")
    add_command("refresh", _refresh, batch_args, id_args)
    add_command("run", _run, batch_args, id_args)
    add_command("backfill", _backfill).add_argument(
        "--through", help="the last batch to apply"
    )
    rollback_parser = add_command("rollback", _rollback, dataset_args)
    rollback_parser.add_argument("batch_id")
    rollback_parser.add_argument(
        "--facts", action="store_true", help="restore the facts too"
    )
    add_command("monitor", _monitor)
    add_command("views", _create_views, role_args).add_argument("view_prefix")
    sql_parser = add_command("sql", _run_sql, role_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--rows", type=int, default=20)
    add_command("retired", _list_retired_folders)
    return parser
