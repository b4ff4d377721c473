"""Text-to-value coercion for raw CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field texts read as missing, as in the pandas CSV reader's default list.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "None", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_TRUE = ("True", "TRUE", "true")
BOOLEAN_FALSE = ("False", "FALSE", "false")


def null_missing_tokens(text: Column) -> Column:
    """NULL for a missing-value token, else the text unchanged."""
    return F.when(text.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(text)


def parse_double_text(text: Column) -> Column:
    """A plain, optionally signed decimal number with optional exponent, else NULL.

    Thousands separators, trailing letters ('12d'), 'NaN' and surrounding
    blanks are rejected; the cast alone would accept some of them.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_bigint_text(text: Column) -> Column:
    """An optionally signed integer that fits 64 bits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_boolean_text(text: Column) -> Column:
    """True / TRUE / true and False / FALSE / false; anything else is NULL."""
    return (F.when(text.isin(*BOOLEAN_TRUE), F.lit(True))
            .when(text.isin(*BOOLEAN_FALSE), F.lit(False)))


def infer_types(rows: DataFrame, texts: list[Column]) -> list[tuple[str, int]]:
    """Per text column its type and the number of its values, from one aggregate over all rows.

    The type is ``bigint``, ``double`` or ``boolean`` if every value reads as one, tried
    in this order; otherwise, or without values, ``string``.
    """
    named = rows.select(*[text.alias(f"t{i}") for i, text in enumerate(texts)])
    aggregates = []
    for i in range(len(texts)):
        v = F.col(f"t{i}")
        aggregates.append(F.struct(F.count(v), F.count_if(v.rlike(INTEGER_PATTERN)), F.count_if(v.rlike(DECIMAL_PATTERN)),
                                   F.count_if(v.isin(*BOOLEAN_TRUE, *BOOLEAN_FALSE))).alias(f"t{i}"))
    found = []
    for n, *fitting in named.agg(*aggregates).first() if texts else []:
        kinds = [kind for kind, fits in zip(("bigint", "double", "boolean"), fitting) if n and fits == n]
        found.append((kinds[0] if kinds else "string", n))
    return found


def parse_as(kind: str, text: Column) -> Column:
    """Text as a value of an inferred type."""
    parsers = {"bigint": parse_bigint_text, "double": parse_double_text, "boolean": parse_boolean_text}
    return parsers[kind](text) if kind in parsers else text
