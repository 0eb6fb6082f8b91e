"""Detects and redacts PII with built-in Spark functions, in one scan and without a shuffle.

A regular expression finds candidate spans, a validator filters them, and nearby context words
adjust their scores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import select_texts, text_or_empty
from starloom.llm.spans import find_matches, replace_spans

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.25


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(F.split(digits, "").cast("array<int>"), term_fn)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value)


def is_card_number(match: Column) -> Column:
    """Check that `match` has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    digits = _extract_digits(match)
    return F.length(digits).between(13, 19) & (
        _digit_sum(F.reverse(digits), luhn_term) % 10 == 0
    )


def is_iban(match: Column) -> Column:
    """Check that `match` has 15 to 34 letters and digits and a valid mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def is_routing_number(match: Column) -> Column:
    """Check that `match` passes the 3-7-1 checksum for US bank routing numbers."""
    return _digit_sum(match, lambda digit, i: digit * F.lit([3, 7, 1])[i % 3]) % 10 == 0


def is_ip_address(match: Column) -> Column:
    """Check that every octet of `match` is at most 255."""
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_phone_number(match: Column) -> Column:
    """Check that `match` has 9 to 15 digits."""
    return F.length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that `match` is outside the SSN ranges that are never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A match of the Java regex `pattern` that passes `validate` gets the base `score`. A nearby
    `supporting` word raises it by `CONTEXT_WEIGHT`, and an `opposing` word lowers it. `hint` is
    a cheap prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    score: float
    validate: Callable[[Column], Column] | None = None
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()
    hint: str = "[0-9]"


_CARD_WORDS = ("card", "credit", "debit", "visa", "mastercard", "cvv")
_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "call", "fax")
_SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")
_CARD_SHAPE = r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})"

# Lookbehinds and possessive quantifiers keep matching time linear and stack depth constant.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.875,
        supporting=("email", "mail", "mailto", "contact"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.75,
        validate=is_ip_address,
        supporting=("ip", "address", "host", "client", "server"),
        opposing=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        score=0.75,
        validate=is_card_number,
        supporting=_CARD_WORDS,
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.75,
        validate=is_phone_number,
        supporting=_PHONE_WORDS,
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}| [A-Z0-9]{0,2}[0-9])?\b",
        score=0.75,
        validate=is_iban,
        supporting=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.5,
        validate=is_social_security_number,
        supporting=("ssn", "social security"),
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        score=0.25,
        validate=is_routing_number,
        supporting=("routing", "aba", "bank"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(])(?<![0-9][ .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
        score=0.375,
        supporting=_PHONE_WORDS,
        opposing=_SERIAL_WORDS,
    ),
    # Next to another number, such as an expiry date, the patterns above consume both and fail.
    Recognizer(
        "adjoining_card",
        rf"(?<![0-9])(?=[0-9])(?:(?<=[0-9][ -]){_CARD_SHAPE}\b|{_CARD_SHAPE}(?=[ -][0-9]))",
        score=0.5,
        validate=is_card_number,
        supporting=_CARD_WORDS,
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "adjoining_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?=[ ().-]+[0-9])",
        score=0.5,
        supporting=_PHONE_WORDS,
        opposing=_SERIAL_WORDS,
    ),
)


def _scored_spans(text: Column, recognizer: Recognizer) -> Column:
    def has_context(match: Column, words: Sequence[str]) -> Column:
        if not words:
            return F.lit(0)
        quoted = "|".join(rf"\Q{word}\E" for word in words)
        return match["around"].rlike(rf"(?iU)\b(?:{quoted})\b").cast("int")

    def score_match(match: Column) -> Column:
        context = has_context(match, recognizer.supporting) - has_context(
            match, recognizer.opposing
        )
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            F.least(context * CONTEXT_WEIGHT + recognizer.score, F.lit(1.0)).alias(
                "score"
            ),
        )

    matches = find_matches(text, recognizer.pattern, CONTEXT_CHARACTERS)
    if recognizer.validate:
        matches = F.filter(matches, lambda match: recognizer.validate(match["text"]))
    return F.transform(matches, score_match)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the (start, end, kind, score) spans scoring at least `min_score`, ordered by start.

    Spans of the same kind never overlap; spans of different kinds may. A match that fails
    validation is dropped entirely.
    """
    groups = []
    for hint in dict.fromkeys(recognizer.hint for recognizer in recognizers):
        spans = [_scored_spans(text, r) for r in recognizers if r.hint == hint]
        groups.append(F.when(text.rlike(hint), F.concat(*spans)).otherwise(F.array()))
    return F.sort_array(
        F.filter(F.concat(*groups), lambda span: span["score"] >= min_score)
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and its `pii_spans` as ``spans`` for every row.

    Duplicate rows and rows with a null id are included. Texts are never truncated; null and empty
    texts have no spans. Other columns are ignored, and empty input gives an empty result.
    """
    spans = pii_spans(F.col("text"), recognizers, min_score)
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows and other columns
    are preserved, and texts without PII, including nulls, are unchanged.
    """
    redacted = replace_spans(
        F.col("text"),
        pii_spans(text_or_empty(), recognizers, min_score),
        lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
    )
    return docs.withColumn("text", redacted)
