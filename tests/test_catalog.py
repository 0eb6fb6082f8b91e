"""Test that published rows are immediately visible to catalog readers. All names are fictitious."""

from uuid import uuid4

import pytest

from starloom import Warehouse
from starloom.models import SALES_MODEL
from starloom.plans.catalog import create_masked_views
from starloom.plans.silver import roll_back_batch
from starloom.queries.inputs import CUSTOMERS
from starloom.specs import ConfigError
from tests.support import collect_multiset, list_data_files, make_df, listed

SCHEMA = "customer_name string, batch_id string"


@pytest.fixture
def prefix():
    return f"test_{uuid4().hex}_"


def test_tables_and_masked_views_reflect_reruns_and_rollbacks(spark, warehouse, prefix):
    reader_session = spark.newSession()
    table = warehouse.table("silver", CUSTOMERS.name)
    view = f"{prefix}silver.{CUSTOMERS.name}"
    special_char_id = "it's a\\b/c=${env:HOME}%41"
    table.write_batches(
        make_df(spark, SCHEMA, ("Kim", "007"), ("Kim", "B2"), ("Kim", special_char_id))
    )
    create_masked_views(warehouse, prefix)
    assert collect_multiset(reader_session.table(view), "customer_name") == {
        ("K*m",): 3
    }

    table.write_batches(make_df(spark, f"{SCHEMA}, tier int", ("Robin", "007", 1)))
    table.stage(make_df(spark, SCHEMA, ("never published", "B3")))
    roll_back_batch(warehouse, CUSTOMERS, "B2")
    assert sorted(listed(reader_session.table(view))) == [
        ("K*m", special_char_id),
        ("R***n", "007"),
    ]
    unmasked_rows = listed(spark.newSession().table(table.name))
    assert sorted(unmasked_rows) == [
        ("Kim", None, special_char_id),
        ("Robin", 1, "007"),
    ]
    assert set(reader_session.table(view).inputFiles()) == list_data_files(table)
    assert listed(reader_session.table(f"{prefix}audit.run_log"), "pipeline_name") == [
        ("rollback",)
    ]


def test_views_are_unmasked_for_exempt_role(spark, tmp_path, prefix):
    warehouse = Warehouse(spark, str(tmp_path / "a team's 100% folder"), SALES_MODEL)
    warehouse.table("bronze", CUSTOMERS.name).overwrite(
        make_df(spark, SCHEMA, ("Kim", "B1"))
    )
    view, *_ = create_masked_views(warehouse, prefix, ["pii_reader"])
    assert listed(spark.table(view)) == [("Kim", "B1")]


def test_views_support_empty_tables_and_typed_or_null_partitions(
    spark, warehouse, prefix
):
    partition_schema = "fact_batch_id string, date_month int, needs_resolution boolean"
    schema = f"transaction_hash string, {partition_schema}"
    df = make_df(spark, schema, ("a", "L1", 202603, False), ("b", "L1", None, True))
    warehouse.gold("fact_sales").upsert(df)
    warehouse.gold("dim_date").create(spark.range(1).schema)
    calendar_view, fact_view, *_ = create_masked_views(warehouse, prefix)
    assert spark.table(calendar_view).count() == 0
    assert collect_multiset(spark.table(fact_view)) == collect_multiset(df)
    assert spark.table(fact_view).dtypes == df.dtypes


def test_rejects_mismatched_table_name_and_location(spark, tmp_path, prefix):
    def get_dim_date(folder, db_prefix):
        return Warehouse(
            spark, str(tmp_path / folder), SALES_MODEL, prefix=db_prefix
        ).gold("dim_date")

    get_dim_date("first", prefix).overwrite(spark.range(1))
    with pytest.raises(ConfigError, match="is not the table at"):
        get_dim_date("second", prefix).overwrite(spark.range(2))
    with pytest.raises(ConfigError, match="this catalog has no"):
        get_dim_date("first", f"other_{prefix}").read()
    assert spark.table(f"{prefix}gold.dim_date").count() == 1
