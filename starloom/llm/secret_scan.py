"""Detects credentials with built-in Spark functions, running each rule only where it can match."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import trigrams
from starloom.llm.frames import select_texts
from starloom.llm.spans import find_matches
from starloom.operators.skew import join_summary


@dataclass(frozen=True)
class SecretRule:
    """Rule matching the Java regex `pattern` where `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Credential assignments and the published formats of common keys and tokens.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[a-z]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def _find_rule_spans(rule: SecretRule) -> Column:
    matches = find_matches(F.col("text"), rule.pattern)
    if rule.min_length:
        groups = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
        matches = F.array_compact(
            F.zip_with(
                matches,
                groups,
                lambda match, group: F.when(F.length(group) >= rule.min_length, match),
            )
        )
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and its ``spans`` (start, end, kind), ordered by start, for every row.

    Each rule's regex is compiled to a trigram query and runs only on the candidate documents the
    index returns. A rule with no required trigram runs on all documents. `index` is a precomputed
    `trigram_index` of `docs`; if omitted, only the postings that the rules need are built.
    Texts are shuffled only if there are too many candidates to broadcast.

    Each rule's matches are leftmost and non-overlapping. Texts are never truncated; null and
    empty texts have no spans. Duplicate rows and rows with a null id are included, other columns
    are ignored, and empty input gives an empty result.
    """
    queries = {rule.kind: trigrams.trigram_query(rule.pattern) for rule in rules}
    if len(queries) < len(rules):
        raise ValueError("every rule needs a kind of its own")
    index_queries = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    texts = select_texts(docs)
    if index_queries:
        if index is None:
            index = trigrams.trigram_index(
                docs, only=trigrams.trigrams_in(index_queries.values())
            )
        keyed = texts.withColumn("doc_key", trigrams.document_key())
        texts = join_summary(
            keyed, trigrams.run_queries(index, index_queries), ["doc_key"], "left"
        )

    def apply_rule(rule: SecretRule) -> Column:
        if rule.kind not in index_queries:
            return _find_rule_spans(rule)
        return F.when(
            F.array_contains("names", rule.kind), _find_rule_spans(rule)
        ).otherwise(F.array())

    return texts.select(
        "doc_id", F.sort_array(F.concat(*map(apply_rule, rules))).alias("spans")
    )
