"""Tests for column masking, pseudonymization and row-level security. All names are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from starloom import Warehouse
from starloom.operators.security import apply_masks, pseudonymize
from starloom.plans.silver import standardize_batches
from starloom.queries.inputs import CUSTOMERS
from starloom.queries.security import filter_sales_by_role
from starloom.queries.shared_sql import REPORT_CTES
from starloom.specs import ColumnSpec, ConfigError, Dataset, Mask, Model
from tests.comparison import connect_duckdb
from tests.support import customer, make_feed_df, make_df, listed


def test_bronze_silver_and_error_tables_are_masked_unless_role_is_exempt(
    spark, warehouse
):
    landed_df = make_feed_df(
        spark, CUSTOMERS, customer("C1", 1, name="Kim"), customer(None, 1, name="Kim")
    )
    standardize_batches(warehouse, CUSTOMERS, landed=landed_df)
    tables = [(layer, CUSTOMERS.name) for layer in ("bronze", "silver")]
    for table in [*tables, ("silver", CUSTOMERS.error_table_name)]:
        for roles, expected in [
            ([], "K*m"),
            (["analyst"], "K*m"),
            (["x", "data_engineer"], "Kim"),
        ]:
            assert set(listed(warehouse.serve(*table, roles), "customer_name")) == {
                (expected,)
            }
    warehouse.register_views(["analyst"])
    assert listed(spark.table("silver_customer_master"), "customer_name") == [("K*m",)]


def test_renamed_column_is_masked_in_bronze(spark, tmp_path):
    columns = (ColumnSpec("NAME1", rename="name"),)
    masks = (Mask("name", "partial"),)
    dataset = Dataset("people", "NAME1 string", columns, masks=masks)
    warehouse = Warehouse(spark, str(tmp_path), Model({dataset.name: dataset}))
    landed_df = make_df(spark, "NAME1 string, batch_id string", ("Kim", "B1"))
    standardize_batches(warehouse, dataset, landed=landed_df)
    assert listed(warehouse.serve("bronze", dataset.name), "NAME1") == [("Ki***",)]


def test_sql_function_can_be_used_as_mask(spark):
    df = make_df(spark, "name string", ("Kim",))
    assert listed(apply_masks(df, [Mask("name", "mask")])) == [("Xxx",)]


@pytest.mark.parametrize(
    ("mask", "error"),
    [
        (Mask("surname", "name"), ConfigError),
        (Mask("name", "no_such_mask"), AnalysisException),
    ],
)
def test_mask_with_unknown_column_or_function_raises(spark, mask, error):
    with pytest.raises(error):
        apply_masks(make_df(spark, "name string", ("Kim",)), [mask])


def test_pseudonymize_uses_salt_and_drops_plaintext_columns(spark):
    df = make_df(spark, "id int, name string", (7, "Kim"), (7, "Lee"), (None, "Sam"))
    salt_a_df, salt_b_df = (
        pseudonymize(df, {"id": "token"}, salt, ["name"]) for salt in "ab"
    )
    assert salt_a_df.columns == ["token"]
    tokens = listed(salt_a_df)
    assert tokens[0] == tokens[1] != listed(salt_b_df)[0]
    assert tokens[2] == (None,)
    with pytest.raises(ConfigError):
        pseudonymize(df, {"id": "token"}, "")


def test_role_filter_returns_no_rows_without_grants_and_all_rows_with_full_access(
    spark, odd_dir
):
    assert filter_sales_by_role(spark, odd_dir, roles=[]).count() == 0
    total_count = len(
        connect_duckdb(odd_dir).sql(f"WITH {REPORT_CTES} FROM latest_sales")
    )
    assert (
        filter_sales_by_role(spark, odd_dir, ["auditor", "sales_east"]).count()
        == total_count
    )
