"""Bloom filter pruning that keeps irrelevant rows out of a shuffle.

Duplicate transactions and reversed entries are usually rare, but soon become too many to
broadcast. Their keys go into a Bloom filter instead, stored as a table of 64-bit words with a
fixed maximum size. It can give false positives but no false negatives. Candidate rows then go
through the exact join or aggregate, so a saturated filter costs time but never changes a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import quoted

# A key hash selects one of four million words and three bit positions in it (six hash bits each).
_WORD_BITS = 22
_PLACE_BITS = 18

# A broadcast row costs several times as much as a word, so pack multiple words into each row.
_LINE_WORDS = 8

_MOST_KNOWN_WORDS = 2**20

_WORD = f"shiftright(_fingerprint, {_PLACE_BITS})"
_LINE = f"{_WORD} div {_LINE_WORDS}"
_SLOT = f"int({_WORD} % {_LINE_WORDS})"
_PLACES = " | ".join(
    f"shiftleft(1L, int(shiftright(_fingerprint, {bit_offset}) & 63))"
    for bit_offset in range(0, _PLACE_BITS, 6)
)
_WORDS = ", ".join(
    f"bit_or(IF({_SLOT} = {slot}, {_PLACES}, 0L))" for slot in range(_LINE_WORDS)
)
_IS_CAUGHT = f"(({_PLACES}) & ~coalesce(_words[{_SLOT}], 0L)) = 0"


def has_compatible_key_hashes(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> bool:
    """Return whether equal keys in the two DataFrames are guaranteed to have equal hashes."""
    key_types, other_types = (
        [dtype for _, dtype in df.select(*on).dtypes] for df in (rows, other)
    )
    return key_types == other_types and not any(
        "collate" in dtype for dtype in key_types
    )


def hash_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a short hash of each row's key, for building a Bloom filter."""
    return rows.selectExpr(_fingerprint(on))


def split_by_key_hashes(
    rows: DataFrame, on: Sequence[str], key_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `key_hashes` and definite non-matches.

    Neither output is shuffled, but each recomputes `rows`.
    """
    bloom = key_hashes.groupBy(F.expr(f"{_LINE} AS _line")).agg(
        F.expr(f"array({_WORDS}) AS _words")
    )
    probe = rows.selectExpr("*", _fingerprint(on))
    probe = probe.join(F.broadcast(bloom), F.expr(f"_line = {_LINE}"), "left")
    temp_cols = ("_fingerprint", "_line", "_words")
    return probe.filter(_IS_CAUGHT).drop(*temp_cols), probe.filter(
        f"NOT {_IS_CAUGHT}"
    ).drop(*temp_cols)


def split_duplicate_candidates(
    rows: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates and rows whose key is definitely unique."""
    hash_counts = hash_keys(rows, on).groupBy("_fingerprint").count()
    return split_by_key_hashes(rows, on, hash_counts.filter("count > 1"))


def filter_possible_matches(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all `rows` whose key occurs in `other`, possibly with false positives."""
    return (
        split_by_key_hashes(rows, on, hash_keys(other, on))[0]
        if has_compatible_key_hashes(rows, other, on)
        else rows
    )


def nullify_known_values(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Set `column` to null where its value definitely occurs in the same column of `known`.

    Uses an exact bitmap with one bit per small non-negative integer, such as a surrogate key, so
    there are no false positives. Other values are left unchanged, even if they occur in `known`.
    """
    if not {dict(df.dtypes)[column] for df in (rows, known)} <= {"int", "bigint"}:
        return rows
    value = f"bigint({quoted(column)})"
    word_index = f"shiftright({value}, 6)"
    bit_mask = f"shiftleft(1L, int({value} & 63))"
    bitmap = (
        known.filter(f"{word_index} BETWEEN 0 AND {_MOST_KNOWN_WORDS - 1}")
        .groupBy(F.expr(f"{word_index} AS _word"))
        .agg(F.expr(f"bit_or({bit_mask}) AS _places"))
    )
    null_if_known = F.expr(f"IF(({bit_mask} & _places) <> 0, NULL, {quoted(column)})")
    joined = rows.join(F.broadcast(bitmap), F.expr(f"_word = {word_index}"), "left")
    return joined.withColumn(column, null_if_known).drop("_word", "_places")


def split_by_key_hashes_sql(
    rows: str, on: Sequence[str], other: str
) -> tuple[str, str]:
    """Split the query `rows` by the keys of the query `other`: `split_by_key_hashes` for views."""
    probe_sql = f"""
        SELECT /*+ BROADCAST(sieve) */ * FROM (SELECT *, {_fingerprint(on)} FROM ({rows}))
        LEFT JOIN (
            SELECT {_LINE} AS _line, array({_WORDS}) AS _words
            FROM (SELECT {_fingerprint(on)} FROM ({other})) GROUP BY {_LINE}) AS sieve
        ON _line = {_LINE}"""
    return f"{probe_sql} WHERE {_IS_CAUGHT}", f"{probe_sql} WHERE NOT {_IS_CAUGHT}"


def _fingerprint(on: Sequence[str]) -> str:
    hash_mask = 2 ** (_WORD_BITS + _PLACE_BITS) - 1
    return f"xxhash64({', '.join(map(quoted, on))}) & {hash_mask} AS _fingerprint"
