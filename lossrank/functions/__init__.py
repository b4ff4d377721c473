"""Column expressions: parsing, coercion and small helpers, all JVM-side."""

from lossrank.functions.columns import col_of, grade_expr, nan_to_null
from lossrank.functions.dates import parse_timestamp
from lossrank.functions.numbers import (
    MISSING_TOKENS,
    parse_bigint_text,
    parse_boolean_text,
    parse_double_text,
)

__all__ = [
    "MISSING_TOKENS",
    "col_of",
    "grade_expr",
    "nan_to_null",
    "parse_bigint_text",
    "parse_boolean_text",
    "parse_double_text",
    "parse_timestamp",
]
