"""CSV loan exports held as raw text lines: split, unquote, type and quarantine.

Each row of the input is one line of one export file (``file_name``,
``line_no``, ``line``); line 1 of a file is its header.  Parsing is a handful of
JVM expressions per line, so it runs in whole-stage code generation and
scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrank.functions.dates import parse_timestamp
from lossrank.functions.numbers import (
    infer_types,
    null_missing_tokens,
    parse_bigint_text,
    parse_boolean_text,
    parse_double_text,
)

# A comma and the field after it, read from the left: quoted runs may hold commas, and a
# quote that is never closed runs to the end of the line.
FIELD = r',((?:"[^"]*+"?+|[^",]++)*+)'

# Types of the export columns; any column not named here is text.
BIGINT_COLUMNS = ("ListingNumber", "Term", "LoanOriginalAmount", "LoanCurrentDaysDelinquent")
DOUBLE_COLUMNS = ("BorrowerAPR", "CreditScoreRangeLower", "DebtToIncomeRatio", "StatedMonthlyIncome",
                  "PlatformPrincipalBorrowed", "LP_NetPrincipalLoss", "EstimatedLoss")
BOOLEAN_COLUMNS = ("IsBorrowerHomeowner",)


def unquote(field: Column) -> Column:
    """A field wrapped in double quotes loses them, and "" inside becomes ".

    A field whose quote is never closed, as in a truncated line, loses the opening one.
    """
    is_open = F.length(F.regexp_replace(field, '[^"]', "")) % 2 == 1
    body = F.when(is_open, F.substring(field, F.lit(2), F.length(field))) \
        .when(field.endswith('"'), F.substring(field, F.lit(2), F.length(field) - 2))
    return F.when(field.startswith('"') & body.isNotNull(), F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)


def header_names(lines: DataFrame) -> list[str]:
    """Column names from the header line (line 1) of the first file."""
    first = lines.where(F.col("line_no") == 1).orderBy("file_name").select("line").first()
    if first is None:
        raise ValueError("no header line found")
    import csv

    return next(csv.reader([first["line"]]))


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not line 1) with ``fields``: split, unquoted, missing tokens as NULL."""
    data = lines.where(F.col("line_no") != 1)
    parts = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD), 1)
    return data.withColumn("fields", F.transform(parts, lambda f: null_missing_tokens(unquote(f))))


def well_formed(split: DataFrame, width: int) -> DataFrame:
    return split.where(F.size("fields") == width)


def malformed(split: DataFrame, width: int) -> DataFrame:
    return split.where(F.size("fields") != width)


def typed_value(name: str, text: Column) -> Column:
    if name in BIGINT_COLUMNS:
        return parse_bigint_text(text)
    if name in DOUBLE_COLUMNS:
        return parse_double_text(text)
    if name in BOOLEAN_COLUMNS:
        return parse_boolean_text(text)
    return text


def typed_rows(lines: DataFrame, names: list[str]) -> DataFrame:
    """Well-formed data lines as a typed table with every export column plus ``listing_ts``."""
    rows = well_formed(split_lines(lines), len(names))
    cols = [typed_value(n, F.col("fields")[i]).alias(n) for i, n in enumerate(names)]
    out = rows.select("file_name", "line_no", *cols)
    if "ListingCreationDate" in names:
        out = out.withColumn("listing_ts", parse_timestamp(F.col("ListingCreationDate")))
    return out


def inferred_types(lines: DataFrame, names: list[str]) -> DataFrame:
    """(position, column_name, inferred_type, non_null) from every well-formed data line."""
    rows = well_formed(split_lines(lines), len(names))
    found = infer_types(rows, [F.col("fields")[i] for i in range(len(names))])
    return lines.sparkSession.createDataFrame([(i + 1, name, kind, n) for i, (name, (kind, n)) in enumerate(zip(names, found))],
                                              "position int, column_name string, inferred_type string, non_null bigint")
