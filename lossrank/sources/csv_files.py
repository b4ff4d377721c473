"""CSV files with a header, as analysts receive them: any table, or the loan book.

A file has no types.  Those of the loan book's own columns are known; any other
column gets the type that all its values in all files agree on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.functions.columns import col_of
from lossrank.functions.numbers import infer_types, null_missing_tokens, parse_as, parse_bigint_text

# Types of the loan book's columns.
COLUMN_TYPES = {
    "bigint": ("ListingNumber", "LoanNumber", "LoanOriginalAmount"),
    "int": ("Term", "ListingCategory", "LoanCurrentDaysDelinquent", "Investors"),
    "boolean": ("IsBorrowerHomeowner",),
    "double": ("BorrowerAPR", "BorrowerRate", "EstimatedLoss", "PlatformScore", "EmploymentStatusDuration",
               "CreditScoreRangeLower", "CreditScoreRangeUpper", "InquiriesLast6Months", "RevolvingCreditBalance",
               "DebtToIncomeRatio", "StatedMonthlyIncome", "MonthlyLoanPayment", "PlatformPrincipalBorrowed",
               "PlatformPrincipalOutstanding", "CurrentDelinquencies", "AmountDelinquent", "LP_CustomerPayments",
               "LP_CustomerPrincipalPayments", "LP_ServiceFees", "LP_CollectionFees", "LP_GrossPrincipalLoss",
               "LP_NetPrincipalLoss"),
}
_TYPE_OF = {name: kind for kind, names in COLUMN_TYPES.items() for name in names} | dict.fromkeys(
    ("ListingKey", "ListingCreationDate", "CreditGrade", "LoanStatus", "ClosedDate", "PlatformRating", "BorrowerState",
     "Occupation", "EmploymentStatus", "FirstRecordedCreditLine", "IncomeRange", "LoanKey", "LoanOriginationDate", "MemberKey"), "string")


def _typed(name: str, text: Column) -> Column:
    kind = _TYPE_OF[name]
    if kind in ("int", "bigint"):
        # Exports write integers of columns with gaps as decimals ('36.0').
        return parse_bigint_text(F.regexp_replace(text, r"\.0+$", "")).try_cast(kind)
    return parse_as(kind, text)


def _read_text(spark: SparkSession, path: str, encoding: str, line_breaks: bool) -> tuple[DataFrame, dict[str, Column]]:
    """The files as text, and each column with missing-value tokens as NULL."""
    text = spark.read.csv(path, header=True, encoding=encoding, quote='"', escape='"', multiLine=line_breaks,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return text, {c: null_missing_tokens(col_of(c)) for c in text.columns}


def read_csv_table(spark: SparkSession, path: str, encoding: str = "UTF-8", line_breaks: bool = True,
                   known: Callable[[str, Column], Column | None] = lambda name, text: None) -> DataFrame:
    """The table in the CSV files under ``path``, which share one header, with inferred types.

    Fields that are a missing-value token become NULL, quoted or not; all other
    text stays as it is, with its outer blanks, backslashes and line breaks.
    ``known`` may give a column's value; the others are typed by all their values:
    whole numbers, decimals or booleans, else text.
    Where quoted text may hold line breaks, a file is read by one task.  Without
    ``line_breaks`` every line is a row, and large files are split among tasks.
    """
    rows, texts = _read_text(spark, path, encoding, line_breaks)
    values = {name: known(name, text) for name, text in texts.items()}
    unknown = [name for name, value in values.items() if value is None]
    for name, (kind, _) in zip(unknown, infer_types(rows, [texts[name] for name in unknown])):
        values[name] = parse_as(kind, texts[name])
    return rows.select(*[value.alias(name) for name, value in values.items()])


def read_csv_listings(spark: SparkSession, path: str, encoding: str = "UTF-8", line_breaks: bool = True) -> DataFrame:
    """The loan book in CSV files, as ``read_csv_table`` reads them.

    Its own columns have their fixed types; what else an export holds becomes a
    numeric or a text feature by its values.
    """
    return read_csv_table(spark, path, encoding, line_breaks, lambda name, text: _typed(name, text) if name in _TYPE_OF else None)
