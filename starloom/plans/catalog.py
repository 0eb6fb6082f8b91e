"""Masked views of a warehouse for dashboards and other SQL-only consumers.

The underlying tables are already in Spark's catalog, but unmasked. Deny readers access to those
schemas and grant access to these views instead, which reflect every load automatically.
"""

from __future__ import annotations

from collections.abc import Collection

from starloom.functions.text import quoted
from starloom.operators.security import mask_expressions
from starloom.plans.warehouse import Warehouse
from starloom.specs import require
from starloom.storage.tables import create_schema, quote_table_name


def create_masked_views(
    warehouse: Warehouse, prefix: str, roles: Collection[str] = ()
) -> list[str]:
    """Create a ``<prefix><layer>.<table>`` view for each table and log, and return the view names.

    The views are masked for a reader with `roles`. Columns added to a table later stay hidden
    until this is called again, so they cannot be exposed before they have a mask.
    """
    spark, views = warehouse.spark, []
    warehouse.audit.create()
    masks = {key: warehouse.masks(*key) for key in warehouse.existing_tables()}
    masks |= {("audit", name): () for name in warehouse.audit.logs}
    table_schemas = {schema.lower() for schema in warehouse.schemas.values()}
    for (layer, name), table_masks in masks.items():
        schema, source = prefix + layer, quote_table_name(
            warehouse.name_of(layer, name)
        )
        require(
            schema.lower() not in table_schemas,
            f"the schema {schema} holds unmasked tables",
        )
        create_schema(spark, schema, f"{warehouse.root}/views/{schema}")
        column_names = spark.table(source).columns
        columns = {column: quoted(column) for column in column_names}
        columns |= mask_expressions(column_names, table_masks, roles)
        select_list = ", ".join(
            f"{expr} AS {quoted(column)}" for column, expr in columns.items()
        )
        views.append(f"{schema}.{name}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_table_name(views[-1])} AS SELECT {select_list} FROM {source}"
        )
    return views
