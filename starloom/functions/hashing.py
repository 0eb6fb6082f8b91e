"""SHA-256 hashes that identify versions, transactions and bridge entries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import quoted

# Separators used in hash inputs. Persisted keys depend on them, so they must never change.
ATTRIBUTE_SEPARATOR = "||"
KEY_SEPARATOR = "|"

_DIGEST_BYTES = 32


def concat_columns(
    columns: Iterable[str], separator: str, strict: bool = False, escaped: bool = False
) -> Column:
    """Concatenate the values of `columns` into one string.

    By default, null is encoded as an empty string and separators inside values are ambiguous.
    `strict` mode prefixes each value with its length, which resolves both ambiguities.
    `escaped` mode resolves only the second, and matches the default output for ordinary values.
    """
    exprs = [f"CAST({quoted(name)} AS STRING)" for name in columns]
    if strict:
        exprs = [f"concat(length({expr}), ':', {expr})" for expr in exprs]
    elif escaped:
        exprs = [
            rf"replace(replace({expr}, '\\', '\\\\'), '|', '\\|')" for expr in exprs
        ]
    return F.concat_ws(separator, *[F.expr(f"coalesce({expr}, '')") for expr in exprs])


def digest(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of UTF-8 text, preserving nulls."""
    return F.sha2(text, 256)


def digest_bytes(column: str) -> Column:
    """Encode a `digest` column as binary, preserving sort order and halving its shuffle size.

    Non-digest strings are stored in full after a padding prefix, so distinct values never collide.
    """
    text = F.col(column)
    padded = F.concat(F.lit(bytes(_DIGEST_BYTES + 1)), text.cast("binary"))
    return F.when(text.rlike(r"^[0-9a-f]{64}\z"), F.unhex(text)).otherwise(padded)


def digest_text(column: str) -> Column:
    """Decode a `digest_bytes` column back to the original string."""
    encoded = F.col(column)
    unpadded = F.substr(encoded, F.lit(_DIGEST_BYTES + 2)).cast("string")
    return F.when(
        F.length(encoded) == _DIGEST_BYTES, F.lower(F.hex(encoded))
    ).otherwise(unpadded)


def attribute_hash(columns: Iterable[str], strict: bool = False) -> Column:
    """Hash a version's tracked columns, so change detection needs only one comparison."""
    return digest(concat_columns(columns, ATTRIBUTE_SEPARATOR, strict))


def business_key(
    columns: Iterable[str], strict: bool = False, escaped: bool = False
) -> Column:
    """Build a transaction's business key. Its `digest` is the transaction hash."""
    return concat_columns(columns, KEY_SEPARATOR, strict, escaped)


def resolution_hash() -> Column:
    """Compute a bridge entry's key. A null natural key is omitted along with its separator."""
    return digest(
        F.concat_ws(KEY_SEPARATOR, "transaction_hash", "dimension_name", "natural_key")
    )


def salted_digest(value: Column, salt: str) -> Column:
    """Pseudonymize `value` with a deterministic salted hash, preserving nulls."""
    return digest(F.concat(F.lit(salt), value.cast("string")))
