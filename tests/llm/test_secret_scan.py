"""All credentials in this file are synthetic test data."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.queries import read_table, secret_spans
from starloom.llm.secret_scan import SECRET_RULES, SecretRule, scan_secrets
from starloom.llm.trigrams import MATCH_ALL, run_queries, trigram_index, trigram_query
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_documents, make_edge_case_rows
from tests.support import collect_multiset, listed, get_physical_plan

ACCESS_KEY = "AKIA" + "X" * 16

PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", r"\b"]),
    lambda subpattern: st.one_of(
        st.tuples(subpattern, subpattern).map("".join),
        st.tuples(subpattern, subpattern).map(
            lambda branches: "({}|{})".format(*branches)
        ),
        st.tuples(subpattern, st.sampled_from(["?", "*", "+", "{2}", "{1,4}"])).map(
            lambda repeat: "(?:{}){}".format(*repeat)
        ),
    ),
    max_leaves=8,
)


def collect_spans(spans_df):
    return [list(map(tuple, spans)) for _, spans in sorted(listed(spans_df))]


@pytest.mark.parametrize(
    ("pattern", "alternatives"),
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        (
            "(cat|dog)s?.*fish",
            ["cat fis ish", "cat ats fis ish", "dog fis ish", "dog ogs fis ish"],
        ),
        ("(?:ab){3,}", ["aba bab"]),
        ("[0-9a-f]{24,}", [""]),
        ("abc|d", [""]),
        (r"\p{L}abc", [""]),
        ("[x[y]abc]", [""]),
    ],
)
def test_builds_trigram_query_from_regex(pattern, alternatives):
    assert trigram_query(pattern) == {
        frozenset(clause.split()) for clause in alternatives
    }


@settings(max_examples=400, deadline=None, database=None)
@given(PATTERNS, st.lists(st.sampled_from(["a", "B", "c", "abc", "cab"]), max_size=5))
def test_trigram_query_has_no_false_negatives(pattern, parts):
    text = "".join(parts)
    is_candidate = any(
        all(t in text.lower() for t in clause) for clause in trigram_query(pattern)
    )
    assert is_candidate or not re.search(pattern, text)


def test_only_rules_without_required_trigrams_need_full_scan(spark):
    queries = {rule.kind: trigram_query(rule.pattern) for rule in SECRET_RULES}
    assert queries.pop("hex") == MATCH_ALL and MATCH_ALL not in queries.values()
    docs_df = documents(spark, ["plain", "tok and ken", "a TOKEN", "kia then aki"])
    names = listed(run_queries(trigram_index(docs_df), queries), "names")
    assert sorted(names) == [(["access"],), (["assign"],)]


def test_spans_match_full_scan_on_random_text(spark):
    rng = random.Random(2)
    parts = [
        *"=: \"'𠮷İ\n",
        "token",
        "PassWord",
        "api_key",
        "ApiKey",
        "abc123",
        "AKIA",
        ACCESS_KEY,
    ]
    texts = [
        "".join(rng.choices([*parts, "f" * 20], k=rng.randint(0, 16)))
        for _ in range(1500)
    ]
    texts += ["token=token :abcdefg", "x " * 200_000 + ACCESS_KEY, "0" * 300_000]
    expected = [brute_force.spans(text, brute_force.SECRET_PATTERNS) for text in texts]
    assert {kind for spans in expected for *_, kind in spans} == set(
        brute_force.SECRET_PATTERNS
    )
    docs_df = documents(spark, texts)
    assert collect_spans(scan_secrets(docs_df)) == expected
    assert (
        collect_spans(scan_secrets(docs_df, index=trigram_index(docs_df))) == expected
    )


def test_detects_additional_secret_types(spark):
    texts = {
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "jwt": ".".join(["eyJ" + "x" * 9] * 3),
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nxxxx\n",
        "url_password": "://me:hunter2@",
    }
    actual = collect_spans(scan_secrets(documents(spark, texts.values())))
    assert actual == [[(0, len(text), kind)] for kind, text in texts.items()]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, ACCESS_KEY)
    for rules in (SECRET_RULES, [SecretRule("capitals", "[A-Z]+")]):
        counts = collect_multiset(
            scan_secrets(docs_df, rules).selectExpr("doc_id", "size(spans)")
        )
        assert counts == Counter(
            (doc_id, int(text == "x")) for doc_id, text in make_edge_case_rows("x")
        )
    assert scan_secrets(docs_df.limit(0)).count() == 0


def test_corpus_report_matches_brute_force_without_python_udfs(spark, data_root):
    data_dir = data_root / "sf0.001"
    kinds = list(brute_force.SECRET_PATTERNS)
    report_df = secret_spans(spark, data_dir)
    expected = []
    for doc_id, text in listed(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        spans = brute_force.spans(text, brute_force.SECRET_PATTERNS)
        spans.sort(key=lambda span: (span[0], kinds.index(span[2])))
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [sum(span[2] == kind for span in spans) for kind in kinds]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert sorted(listed(report_df)) == sorted(expected)
    assert "Python" not in get_physical_plan(report_df)
