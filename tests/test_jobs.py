"""Tests for running jobs by name from Python and the CLI."""

import json

import pytest

from starloom.cli import EXIT_BAD_CONFIG, EXIT_DQ_FAILED, main
from starloom.plans.jobs import run_job
from starloom.queries.shared_sql import ONE_LOAD_CTES
from starloom.queries.warehouse import run_configured_job
from starloom.specs import ConfigError
from tests.comparison import connect_duckdb
from tests.support import listed, write_file

MODEL = """
[datasets.shops]
schema = "shop int, owner string, opened date"
masks = [{ column = "owner", function = "name", exempt_roles = ["hr"] }]

[datasets.visits]
schema = "visit string, shop int, day date"

[dimensions.dim_shop]
source = "shops"
natural_key = "shop"
surrogate_key = "shop_key"
tracked = ["owner"]
effective_column = "opened"
masks = [{ column = "owner", function = "name", exempt_roles = ["hr"] }]

[facts.fact_visits]
source = "visits"
id_column = "visit"
date_column = "day"
hash_columns = ["visit", "day"]
links = [{ name = "shop", dimension = "dim_shop", column = "shop" }]
"""


@pytest.fixture
def command(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("starloom.cli.build_session", lambda settings: spark)
    write_file(tmp_path / "model.toml", MODEL)

    def run_cli(*args):
        path_args = [
            "--model",
            tmp_path / "model.toml",
            "--warehouse",
            tmp_path / "warehouse",
        ]
        exit_code = main([str(arg) for arg in (*path_args, *args)])
        return exit_code, capsys.readouterr().out

    return run_cli


def parse_statuses(output):
    return [json.loads(line)["status"] for line in output.splitlines()]


def test_cli_builds_star_schema_from_model_end_to_end(command, tmp_path):
    # The owner's name is synthetic.
    write_file(tmp_path / "shops" / "a.csv", "shop,owner,opened", "7,Robin,2026-01-01")
    write_file(
        tmp_path / "visits" / "B1", "visit,shop,day", "V1,7,2026-03-01", ",7,2026-03-01"
    )
    assert command("create") == (0, "")
    exit_code, output = command("standardize-files", "visits", tmp_path / "visits")
    assert (exit_code, parse_statuses(output)) == (EXIT_DQ_FAILED, ["DQ_FAILED"])
    exit_code, output = command("refresh", "--batch", "B1")
    assert parse_statuses(output) == ["SKIPPED", "OK", "PARTIAL_RESOLUTION"]

    command("land", "shops", tmp_path / "shops", "--id", "B2")
    command("job", "standardize", "shops", "--batch", "B2")
    assert parse_statuses(
        command("job", "dimension", "dim_shop", "--after", "B1")[1]
    ) == ["INITIAL_LOAD"]
    assert parse_statuses(command("job", "repair", "fact_visits")[1]) == ["OK"]

    report_sql = (
        "SELECT owner FROM gold_fact_visits JOIN gold_dim_shop USING (shop_key)"
    )
    assert "R***n" in command("sql", report_sql)[1]
    assert "Robin" in command("sql", report_sql, "--role", "hr")[1]
    assert parse_statuses(command("rollback", "visits", "B1")[1]) == ["OK"]
    assert "silver/visits/" in command("retired")[1]


def test_headers_command_reports_schema_drift(command, tmp_path):
    headers = {
        "same": '\ufeff"VISIT", shop,day',
        "wider": "visit,shop,day,x",
        "other": "day,shop",
    }
    for name, header in headers.items():
        write_file(tmp_path / "visits" / name, header, "V1,7,2026-03-01")
    _, output = command("headers", "visits", tmp_path / "visits")
    assert sorted(tuple(json.loads(line).values()) for line in output.splitlines()) == [
        ("other", "visit", "", "day", False),
        ("wider", "", "x", "", True),
    ]


def test_cli_validates_model_and_rejects_invalid_commands(command, tmp_path):
    assert command("validate") == (0, "")
    assert command("refresh")[0] == EXIT_BAD_CONFIG
    assert command("rollback", "nothing", "B1")[0] == EXIT_BAD_CONFIG
    write_file(tmp_path / "model.toml", "[datasets.broken")
    assert command("validate")[0] == EXIT_BAD_CONFIG


@pytest.mark.parametrize(
    ("kind", "table"), [("polish", "fact_sales"), ("fact", "dim_customer")]
)
def test_unknown_job_raises_config_error(warehouse, kind, table):
    with pytest.raises(ConfigError):
        run_job(warehouse, kind, table)


def test_configured_jobs_log_expected_row_counts(spark, odd_dir):
    runs_df = run_configured_job(spark, str(odd_dir)).filter(
        "pipeline_name <> 'late_resolution'"
    )
    reference_tables = {
        "silver.sales_transactions": "clean_sales",
        "silver.customer_master": "clean_customer",
        "silver.product_master": "clean_product",
        "gold.dim_date": "range(2557)",
        "gold.dim_customer": "customer_versions",
        "gold.dim_product": "product_versions",
        "gold.fact_sales": "latest_sales",
    }
    counts_sql = " UNION ALL ".join(
        f"SELECT '{k}', count(*) FROM {v}" for k, v in reference_tables.items()
    )
    expected = connect_duckdb(odd_dir).sql(f"{ONE_LOAD_CTES} {counts_sql}").fetchall()
    assert dict(listed(runs_df.groupBy("target_object").sum("rows_written"))) == dict(
        expected
    )
