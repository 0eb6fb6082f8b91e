"""PII masking expressions. All preserve nulls and measure length in Unicode code points.

Masks are defined as SQL strings, so DataFrames and catalog views share the same logic.
"""

from __future__ import annotations

from starloom.functions.text import quoted

_MASKS = {
    # N********t. Names of one or two characters have no middle to mask, so they stay readable.
    "name": "concat(left({0}, 1), repeat('*', length({0}) - 2), right({0}, 1))",
    # ***@example.com
    "email": "concat('***@', split_part({0}, '@', 2))",
    # C1***
    "partial": "concat(left({0}, 2), '***')",
    "sha256": "sha2({0}, 256)",
}


def mask_sql(column: str, function: str) -> str:
    """Build SQL that masks `column` with `function`, a built-in mask or any SQL function name."""
    string_expr = f"CAST({quoted(column)} AS STRING)"
    if function in _MASKS:
        return _MASKS[function].format(string_expr)
    return f"{'.'.join(map(quoted, function.split('.')))}({string_expr})"
