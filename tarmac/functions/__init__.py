"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column``, so the expressions stay
inside whole-stage code generation and never leave the JVM.
"""

from tarmac.functions.columns import (
    canonical_pair,
    finite_or_zero,
    hour_bucket,
    is_header_line,
    parse_delay,
    parse_int_text,
    parse_number,
    strip_line_breaks,
    truncated_units,
)

__all__ = [
    "canonical_pair",
    "finite_or_zero",
    "hour_bucket",
    "is_header_line",
    "parse_delay",
    "parse_int_text",
    "parse_number",
    "strip_line_breaks",
    "truncated_units",
]
