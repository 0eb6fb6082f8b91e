"""All personal data in this file is synthetic; the account numbers are published test values."""

import random
from collections import Counter
from hashlib import sha256

from starloom.llm.pii import find_pii, redact_pii
from starloom.llm.queries import personal_data_spans, read_table
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_documents, make_edge_case_rows
from tests.support import collect_multiset, listed, get_physical_plan

CARD = "4111 1111 1111 1111"


def find_pii_spans(spark, texts):
    return [spans for _, spans in sorted(listed(find_pii(documents(spark, texts))))]


def base_spans(spans):
    return [tuple(span)[:3] for span in spans if span.kind in brute_force.PII_PATTERNS]


def test_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(1)
    parts = [
        *"a@.-_ +()09\n𠮷é",
        "x@y.z",
        "1.2.3.4",
        "256",
        "0001",
        CARD,
        "+49 30 1234567",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "99999999999.1.1.1", f"{CARD} 1"]
    expected = [brute_force.spans(text, brute_force.PII_PATTERNS) for text in texts]
    assert {kind for spans in expected for *_, kind in spans} == set(
        brute_force.PII_PATTERNS
    )
    assert list(map(base_spans, find_pii_spans(spark, texts))) == expected


def test_validates_checksums_and_adjusts_scores_for_context(spark):
    cases = {
        "DE89 3704 0044 0532 0130 00": [("iban", 0.75)],
        "DE88 3704 0044 0532 0130 00": [],
        "IBAN GB82WEST12345698765432.": [("iban", 1.0)],
        f"my card is {CARD}": [("card", 1.0)],
        f"{CARD} is your order": [("card", 0.5)],
        "4111 1111 1111 1112": [],
        f"{CARD} 12/29": [("adjoining_card", 0.5)],
        "+1 (212) 555-0123 4111111111111111": [
            ("adjoining_phone", 0.5),
            ("adjoining_card", 0.5),
        ],
        "routing 011000015": [("routing", 0.5)],
        "routing 011000016": [],
        "just 011000015": [],
        "SSN 219-09-9999": [("ssn", 0.75)],
        "SSN 666-09-9999": [],
        "invoice 219-09-9999": [],
        "call (212) 555-0123": [("local_phone", 0.625)],
        f"call {'x' * 50} 212-555-0123": [],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in find_pii_spans(spark, cases)
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def test_handles_long_character_runs_and_many_spans(spark):
    repeated_emails = "é a@b.c" * 20_000
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        repeated_emails,
    ]
    digit_spans, letter_spans, dotted_spans, repeated_spans = map(
        base_spans, find_pii_spans(spark, texts)
    )
    assert (digit_spans, letter_spans, dotted_spans) == (
        [],
        [],
        [(0, 200_003, "email")],
    )
    assert repeated_spans == brute_force.spans(
        repeated_emails, brute_force.PII_PATTERNS
    )
    assert listed(redact_pii(documents(spark, [repeated_emails])), "text") == [
        ("é [EMAIL]" * 20_000,)
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f"𠮷 a@b.c, {CARD}!": "𠮷 [EMAIL], [CARD]!",
        "root@10.0.0.1 x": "[EMAIL] x",
        "+49 30 1234567.a@b.c": "[PHONE]",
        "nothing here": "nothing here",
    }
    redacted = sorted(listed(redact_pii(documents(spark, cases))))
    assert [text for _, text in redacted] == list(cases.values())


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "a@b.c")
    counts = collect_multiset(find_pii(docs_df).selectExpr("doc_id", "size(spans)"))
    assert counts == Counter(
        (doc_id, int(text == "x")) for doc_id, text in make_edge_case_rows("x")
    )
    assert collect_multiset(redact_pii(docs_df)) == collect_multiset(
        make_edge_case_documents(spark, "[EMAIL]")
    )
    assert (
        find_pii(docs_df.limit(0)).count() == redact_pii(docs_df.limit(0)).count() == 0
    )


def test_corpus_report_matches_brute_force_without_python_udfs(spark, data_root):
    data_dir = data_root / "sf0.001"
    kinds = list(brute_force.PII_PATTERNS)
    report_df = personal_data_spans(spark, data_dir)
    expected = []
    for doc_id, text in listed(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        spans = brute_force.spans(text, brute_force.PII_PATTERNS)
        spans_by_kind = [
            [f"{k}:{start}:{end}" for start, end, k in spans if k == kind]
            for kind in kinds
        ]
        serialized = ",".join(span for group in spans_by_kind for span in group)
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind),
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(listed(report_df)) == sorted(expected)
    assert "Python" not in get_physical_plan(report_df)
