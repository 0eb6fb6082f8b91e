"""Helpers for building synthetic test documents."""

import random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score spans key row doc node digest rate level_0 offset length shard".split()
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(seed, num_words):
    """Generate a list of synthetic words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def documents(spark, texts):
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, *enumerate(texts))


def make_edge_case_rows(text):
    """Return duplicate and null-id rows for `text`, plus rows with null, empty and blank text."""
    return [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, " \n "),
        (None, None),
    ]


def add_conflicting_columns(rows):
    """Add columns whose names conflict with those used by the operators."""
    return rows.selectExpr(
        "*", *[f"'mine' AS {name}" for name in CONFLICTING_COLUMN_NAMES], "1 AS `a.b`"
    )


def make_edge_case_documents(spark, text):
    """Create a DataFrame from `make_edge_case_rows`, with conflicting columns added."""
    return add_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, *make_edge_case_rows(text))
    )
