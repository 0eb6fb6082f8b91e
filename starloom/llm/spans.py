"""Column expressions for locating and replacing regex matches by offset.

A span is a struct with zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive).
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so long arrays are scanned in blocks of this many items.
_SCAN_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan over integers. `combine` must be associative with identity 0."""

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), merge))
        scans = F.zip_with(
            blocks, F.slice(scan(totals, F.lit(0)), 1, F.size(blocks)), scan
        )
        return F.flatten(
            F.transform(scans, lambda block_scan: F.slice(block_scan, 2, _SCAN_BLOCK))
        )

    def merge(left: Column, right: Column) -> Column:
        return combine(left, right)

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    return let(let(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of a Java regex.

    `pattern` must never match the empty string. Each match is a span with its ``text`` and with
    ``around``: up to `context` characters from each side, bounded by the adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            prefix_scan(offset_deltas, operator.add),
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("text"),
                F.concat_ws(
                    " ",
                    F.right(gaps[i], F.lit(context)),
                    F.left(gaps[i + 1], F.lit(context)),
                ).alias("around"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(F.size(matches) == 0, F.array()).otherwise(
            let(F.split(text, pattern, -1), lambda gaps: build_spans(matches, gaps))
        ),
    )


def replace_spans(
    text: Column, spans: Column, label: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `label(span)`.

    `spans` must be sorted by start offset. Overlapping spans are merged and use the first's label.
    """

    def rebuild_text(matches: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        segments = F.transform(
            matches,
            lambda span, i: F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), label(span)),
            ),
        )
        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(segments, ""), suffix)

    def apply_replacements(matches: Column) -> Column:
        max_ends_expr = F.array_prepend(prefix_scan(matches["end"], F.greatest), 0)
        return F.when(F.size(matches) == 0, text).otherwise(
            let(
                F.split(text, ""),
                lambda chars: let(
                    max_ends_expr,
                    lambda max_ends: rebuild_text(matches, chars, max_ends),
                ),
            )
        )

    return let(spans, apply_replacements)
