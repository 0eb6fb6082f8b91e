"""Trigram index over documents, and translation of regular expressions into index queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is
case-insensitive, and a query may return false positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import select_texts
from starloom.llm.spans import let

# A query is an OR of ANDs: a text matches if it contains every trigram of any one alternative.
Query = frozenset[frozenset[str]]
MATCH_ALL: Query = frozenset({frozenset()})

# Beyond this many alternatives, accept a less selective query instead of expanding it further.
_MAX_ALTERNATIVES = 12

# Syntax that Java and Python interpret differently: nested or intersected character classes,
# `\v`, octal escapes, comments and Unicode case folding.
_JAVA_SPECIFIC_SYNTAX = re.compile(
    r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-zA-Z-]*[xuU]"
)

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def trigram_query(pattern: str) -> Query:
    """Build the query for the Java regex `pattern`, or `MATCH_ALL` if none can be derived."""
    if _JAVA_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _required_trigrams(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _and_queries(left: Query, right: Query) -> Query:
    if len(left) * len(right) > _MAX_ALTERNATIVES:
        return right if left == MATCH_ALL else left
    return frozenset(left_alt | right_alt for left_alt in left for right_alt in right)


def _or_queries(alternatives: Iterable[frozenset[str]]) -> Query:
    query = frozenset(alternatives)
    return query if all(query) else MATCH_ALL


def _query_from_literals(literals: set[str]) -> Query:
    return _or_queries(
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_ALTERNATIVES
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _expand_literals(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all strings matching the regex `nodes`, lowercased; None if too many or unsupported."""
    literals: set[str] | None = {""}
    for opcode, value in nodes:
        if opcode is syntax.LITERAL and value < 128:
            options = [{chr(value).lower()}]
        elif opcode is syntax.IN:
            options = [_expand_literals([member]) for member in value]
        elif opcode is syntax.BRANCH:
            options = [_expand_literals(branch) for branch in value[1]]
        elif opcode is syntax.SUBPATTERN:
            options = [_expand_literals(value[3])]
        elif opcode in _REPEATS and value[1] <= 3:
            options = [
                _expand_literals([*value[2]] * count)
                for count in range(value[0], value[1] + 1)
            ]
        else:
            return None
        literals = _cross_concat(
            literals, None if None in options else set().union(*options)
        )
    return literals


def _required_trigrams(nodes: Iterable[tuple]) -> Query:
    """AND the trigrams of each run of expandable nodes with those the other nodes require."""
    query, run_literals = MATCH_ALL, {""}
    for opcode, value in nodes:
        literals = _expand_literals([(opcode, value)])
        if extended := _cross_concat(run_literals, literals):
            run_literals = extended
            continue
        query = _and_queries(query, _query_from_literals(run_literals))
        run_literals = literals or {""}
        if literals:
            continue
        if opcode is syntax.SUBPATTERN:
            query = _and_queries(query, _required_trigrams(value[3]))
        elif opcode is syntax.BRANCH:
            query = _and_queries(
                query,
                _or_queries(
                    alt for branch in value[1] for alt in _required_trigrams(branch)
                ),
            )
        elif opcode in _REPEATS and value[0] > 0:
            query = _and_queries(
                query, _required_trigrams([*value[2]] * min(value[0], 3))
            )
    return _and_queries(query, _query_from_literals(run_literals))


def trigrams_in(queries: Iterable[Query]) -> list[str]:
    """Return the distinct trigrams referenced by `queries`, sorted."""
    return sorted({trigram for query in queries for alt in query for trigram in alt})


def document_key() -> Column:
    """Return the document key used in postings. Hash collisions only cause false positives."""
    return F.xxhash64("doc_id", "text")


def trigram_index(docs: DataFrame, only: Collection[str] = ()) -> DataFrame:
    """Build the (``trigram``, ``doc_key``) postings for `docs`, restricted to `only` if given.

    An index reused across many scans should include all trigrams and be stored sorted by trigram.
    """

    def extract_trigrams(text: Column) -> Column:
        if only:
            return F.filter(
                F.lit(sorted(only)), lambda trigram: F.contains(text, trigram)
            )
        return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))

    keyed_docs = select_texts(docs).select(document_key().alias("doc_key"), "text")
    return keyed_docs.select(
        F.explode(let(F.lower("text"), extract_trigrams)).alias("trigram"), "doc_key"
    )


def run_queries(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``doc_key`` matching any of `queries`, with the ``names`` of those it matches.

    Postings are intersected per document, so frequent trigrams do not cause skew.
    """

    def matches_query(query: Query) -> Column:
        alternatives = F.lit(sorted(map(sorted, query)))
        return F.exists(
            alternatives, lambda required: F.size(F.array_except(required, "held")) == 0
        )

    matched_names = [
        F.when(matches_query(query), name) for name, query in queries.items()
    ]
    return (
        index.filter(F.col("trigram").isin(trigrams_in(queries.values())))
        .groupBy("doc_key")
        .agg(F.collect_set("trigram").alias("held"))
        .select("doc_key", F.array_compact(F.array(*matched_names)).alias("names"))
        .filter(F.size("names") > 0)
    )
