"""Samples a corpus to match target token shares across several margins at once.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), fits one sampling rate per
cell, such as a combination of source, language and topic. Only per-cell token totals are shuffled,
and everything uses Spark built-ins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.frames import get_partition_count, materialize, text_or_empty
from starloom.llm.spans import let
from starloom.operators.skew import join_summary

_CELLS_PER_TASK = 1_000_000

# Keywords used to infer the topic when a corpus has no topic column.
TOPIC_CUES = {
    "legal": ("license", "copyright", "rights reserved", "terms of service"),
    "software": ("password", "source code", "function(", "#include"),
    "science": ("theorem", "hypothesis", "experiment"),
    "commerce": ("add to cart", "free shipping", "discount"),
}


def classify_topic(
    text: Column, topic_keywords: Mapping[str, Sequence[str]] = TOPIC_CUES
) -> Column:
    """Return the first topic with a keyword in `text`, or ``general`` if none matches.

    Keywords must be lowercase; the case of `text` is ignored.
    """

    def find_first_topic(lowercase_text: Column) -> Column:
        matches = [
            F.when(
                F.exists(
                    F.lit(list(keywords)),
                    lambda keyword: F.contains(lowercase_text, keyword),
                ),
                topic,
            )
            for topic, keywords in topic_keywords.items()
        ]
        return F.coalesce(*matches, F.lit("general"))

    return let(F.lower(text), find_first_topic)


def estimate_token_count() -> Column:
    """Estimate tokens without a tokenizer, as the word count plus one end-of-document token."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long") + 1


@dataclass(frozen=True)
class MarginalTarget:
    """Target token shares for the values of a column or an expression.

    Values in `shares` get the specified share. Other values, including null, split the remainder
    in proportion to their token counts raised to `exponent`: 1 preserves their proportions, and 0
    makes them uniform. The shares of the values present in the data are normalized to sum to 1.
    """

    value: str | Column
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(share < 0 for share in self.shares.values()):
            raise ValueError("shares cannot be negative")


def _level_columns(margins: Sequence[MarginalTarget]) -> dict[str, Column]:
    """Return each margin's value, wrapped in an array to make it a null-safe join key."""
    values = [
        F.col(margin.value) if isinstance(margin.value, str) else margin.value
        for margin in margins
    ]
    return {
        f"level_{index}": F.array(value.cast("string"))
        for index, value in enumerate(values)
    }


def _with_total(
    cells: DataFrame, level: str, amount: Column, n_partitions: int
) -> DataFrame:
    """Add a ``total`` column with the sum of `amount` over all cells with the same `level` value.

    The totals are never broadcast. Building even a tiny broadcast table allocates a full page of
    driver memory, and the raking iterations would build hundreds.
    """
    if n_partitions == 1:
        return cells.withColumn("total", F.sum(amount).over(Window.partitionBy(level)))
    totals_df = cells.groupBy(level).agg(F.sum(amount).alias("total"))
    return cells.join(totals_df.hint("shuffle_hash"), level)


def _with_target(
    cells: DataFrame,
    level: str,
    margin: MarginalTarget,
    token_budget: float,
    n_partitions: int,
) -> DataFrame:
    """Add the target token count for each cell's value on this margin."""
    fixed_share = F.lit(None).cast("double")
    if margin.shares:
        shares = [float(share) for share in margin.shares.values()]
        fixed_share = F.map_from_arrays(F.lit(list(margin.shares)), F.lit(shares))[
            F.col(level)[0]
        ]
    weight = F.when(fixed_share.isNull(), F.pow("total", margin.exponent))
    totals_df = cells.groupBy(level).agg(F.sum("tokens").alias("total"))
    fixed_sum, weight_sum = (
        total or 0.0
        for total in totals_df.agg(F.sum(fixed_share), F.sum(weight)).first()
    )
    remainder = max(0.0, 1 - fixed_sum) if weight_sum else 0.0
    share = F.coalesce(fixed_share, weight * (remainder / (weight_sum or 1))) / (
        fixed_sum + remainder or 1
    )
    with_totals_df = _with_total(cells, level, F.col("tokens"), n_partitions)
    return with_totals_df.withColumn(f"target_{level}", share * token_budget).drop(
        "total"
    )


def _sampling_probability() -> Column:
    return F.least("rate", F.lit(1.0))


def _rake_margin(cells: DataFrame, level: str, n_partitions: int) -> DataFrame:
    """Scale the sampling rates so that this margin meets its targets."""
    expected_df = _with_total(
        cells, level, F.col("tokens") * _sampling_probability(), n_partitions
    )
    factor = F.coalesce(F.try_divide(f"target_{level}", "total"), F.lit(0.0))
    return expected_df.withColumn("rate", F.col("rate") * factor).drop("total")


def calibrate(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    keep_share: float,
    tokens: Column | None = None,
    tolerance: float = 1e-3,
    max_iterations: int = 25,
) -> DataFrame:
    """Compute the sampling ``probability`` and ``tokens`` per cell (``level_0``, ``level_1``, ...).

    In expectation, sampling with these probabilities keeps `keep_share` of all `tokens` (by default
    `estimate_token_count`) and meets every marginal target. Iteration stops when no probability
    changes by more than `tolerance`. Documents are never oversampled, so a value with fewer tokens
    than its target is kept in full. If margins conflict, the last one takes precedence. Null and
    negative token counts are treated as 0, and cells without tokens are omitted.
    """
    if not margins or not 0 < keep_share <= 1:
        raise ValueError(
            "give at least one margin, and a keep_share above 0 and at most 1"
        )
    levels = _level_columns(margins)
    token_count = F.greatest(
        estimate_token_count() if tokens is None else tokens, F.lit(0)
    )
    cells = docs.groupBy(*[value.alias(name) for name, value in levels.items()])
    cells = materialize(
        cells.agg(F.sum(token_count).alias("tokens"))
        .filter("tokens > 0")
        .hint("rebalance")
    )
    n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    n_partitions = get_partition_count(n_cells, _CELLS_PER_TASK)
    cells = cells.coalesce(n_partitions).withColumn("rate", F.lit(float(keep_share)))
    for level, margin in zip(levels, margins, strict=True):
        cells = _with_target(
            cells, level, margin, keep_share * (total_tokens or 0), n_partitions
        )
    cells = materialize(cells.coalesce(n_partitions))
    for _ in range(max_iterations):
        cells = cells.coalesce(n_partitions).withColumn(
            "before", _sampling_probability()
        )
        for level in levels:
            cells = _rake_margin(cells, level, n_partitions)
        cells = materialize(cells.coalesce(n_partitions))
        if cells.filter(
            F.abs(_sampling_probability() - F.col("before")) > tolerance
        ).isEmpty():
            break
    return cells.select(*levels, "tokens", _sampling_probability().alias("probability"))


def draw_sample(
    docs: DataFrame, margins: Sequence[MarginalTarget], cells: DataFrame, seed: int = 0
) -> DataFrame:
    """Return every row of `docs` as a ``doc`` struct with its ``probability`` and ``selected`` flag.

    `cells` is the output of `calibrate`; documents with no matching cell have probability 0.
    Sampling hashes `seed` and ``doc_id``, so it is deterministic across reruns and task retries,
    and rows with the same id and cell are selected or rejected together. Rows with a null id are
    hashed by content.
    """
    levels = _level_columns(margins)
    sampling_key = F.coalesce(F.col("doc_id").cast("string"), F.to_json(F.struct("*")))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), sampling_key), 11) / float(
        2**53
    )
    rows = docs.select(
        F.struct("*").alias("doc"),
        uniform.alias("uniform"),
        *[value.alias(name) for name, value in levels.items()],
    )
    probability = F.coalesce("probability", F.lit(0.0))
    return join_summary(rows, cells, list(levels), "left").select(
        "doc",
        probability.alias("probability"),
        (F.col("uniform") < probability).alias("selected"),
    )


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    keep_share: float,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Run `calibrate` and `draw_sample`, and return the selected rows of `docs` with all columns.

    Null is a distinct value on every margin, null or empty text counts as one token, and
    empty input produces an empty result.
    """
    cells = calibrate(docs, margins, keep_share, tokens)
    return draw_sample(docs, margins, cells, seed).filter("selected").select("doc.*")
