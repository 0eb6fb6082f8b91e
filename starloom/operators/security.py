"""Column masking, pseudonymization and row-level security.

These apply to query results only. The underlying files must be protected by the storage
system's own access controls.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.hashing import salted_digest
from starloom.functions.masks import mask_sql
from starloom.functions.text import quoted
from starloom.operators.skew import skew_join
from starloom.specs import DimensionLink, Mask, require

# Grant wildcard that matches any value in its column.
ANY_VALUE = "*"


def apply_masks(
    rows: DataFrame, masks: Sequence[Mask], roles: Collection[str] = ()
) -> DataFrame:
    """Apply column masks to `rows`, skipping masks that exempt any of `roles`."""
    expressions = mask_expressions(rows.columns, masks, roles)
    return rows.withColumns(
        {name: F.expr(value) for name, value in expressions.items()}
    )


def mask_expressions(
    columns: Collection[str], masks: Sequence[Mask], roles: Collection[str]
) -> dict[str, str]:
    """Return a SQL expression for each of the `columns` that must be masked for `roles`.

    Raises if a mask references a missing column, so a renamed column is never accidentally
    exposed in clear text. Also raises if an applicable mask uses an unknown function.
    """
    for mask in masks:
        require(
            mask.column in columns, f"cannot mask the missing column '{mask.column}'"
        )
    applicable_masks = (
        mask for mask in masks if set(roles).isdisjoint(mask.exempt_roles)
    )
    return {
        mask.column: mask_sql(mask.column, mask.function) for mask in applicable_masks
    }


def pseudonymize(
    rows: DataFrame,
    token_columns: Mapping[str, str],
    salt: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Replace each ID column in `token_columns` with its salted hash, under the mapped name.

    Exports that use the same salt can still be joined. `drop` lists columns to remove entirely.
    """
    require(salt, "pseudonyms need a salt, or anyone could recompute them")
    digests = {name: salted_digest(F.col(quoted(name)), salt) for name in token_columns}
    return rows.withColumns(digests).withColumnsRenamed(dict(token_columns)).drop(*drop)


def filter_by_role(
    facts: DataFrame,
    dimension: DataFrame,
    link: DimensionLink,
    grants: DataFrame,
    roles: Collection[str],
) -> DataFrame:
    """Return facts whose dimension version is granted to any of `roles`, without duplicating rows.

    `grants` has `role_name` and a subset of the dimension's attributes. A grant matches a version
    if each attribute is equal or granted as ``*``; a null in a grant never matches. Each version
    is expanded into the few grant patterns that match it, so the check can use an equi-join.
    """
    attributes = [name for name in grants.columns if name != "role_name"]
    role_grants = (
        grants.filter(F.col("role_name").isin(list(roles)))
        .select(*attributes)
        .distinct()
    )
    match_options = [(F.col(name), F.lit(ANY_VALUE).alias(name)) for name in attributes]
    grant_patterns = F.array(*[F.struct(*values) for values in product(*match_options)])
    versions = dimension.select(
        F.col(link.dimension.surrogate_key).alias(link.key_column),
        F.inline(grant_patterns),
    )
    authorized_keys = skew_join(versions, role_grants, attributes, "left_semi").select(
        link.key_column
    )
    return skew_join(facts, authorized_keys, [link.key_column], "left_semi")
