"""Text transforms that a dataset may declare for its columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# `trim` removes U+0020 only; tabs and wide spaces are preserved.
TRANSFORMS = {"trim": F.trim, "upper": F.upper, "lower": F.lower}


def transform_text(value: Column, transforms: Iterable[str]) -> Column:
    """Apply the named transforms in order."""
    for name in transforms:
        value = TRANSFORMS[name](value)
    return value


def quoted(name: str) -> str:
    """Quote a column name with backticks, so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape `value` as a SQL string literal, preventing Spark's variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose conditions are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
