"""Jobs over raw CSV loan exports held as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.session import fresh_dir
from lossrank.sources.csv_lines import (
    header_names,
    inferred_types,
    malformed,
    split_lines,
    typed_rows,
    well_formed,
)
from lossrank.sources.listings import read_table

INGEST_COLUMNS = ("file_name", "line_no", "ListingKey", "ListingNumber", "listing_ts", "LoanStatus", "Term",
                  "BorrowerAPR", "Occupation", "IsBorrowerHomeowner", "LoanOriginalAmount",
                  "PlatformPrincipalBorrowed", "LP_NetPrincipalLoss", "LoanCurrentDaysDelinquent")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_csv_lines")


def loan_csv_ingest(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT,
                    out_dir: str | None = None) -> DataFrame:
    """Typed loan table from CSV export lines; malformed lines go to a quarantine table.

    Writes ``<out_dir>/loans`` (all export columns, typed, plus listing_ts) and
    ``<out_dir>/quarantine`` (file_name, line_no, raw line) and returns the
    typed table as written.
    """
    out_dir = (out_dir or fresh_dir(spark, "loan_csv_ingest")).rstrip("/")
    lines = _lines(spark, folder)
    names = header_names(lines)
    typed_rows(lines, names).write.mode("overwrite").parquet(out_dir + "/loans")
    malformed(split_lines(lines), len(names)).select("file_name", "line_no", "line") \
        .write.mode("overwrite").parquet(out_dir + "/quarantine")
    loans = spark.read.parquet(out_dir + "/loans")
    return loans.select(*INGEST_COLUMNS)


def loan_csv_scan(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Each export column's type inferred from all well-formed data lines, with its non-null count."""
    lines = _lines(spark, folder)
    return inferred_types(lines, header_names(lines))


def loan_csv_sample(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT, n: int = 5000) -> DataFrame:
    """The first n well-formed data lines in (file_name, line_no) order, for a quick profile.

    A top-n merge, so only n lines per task are ever sorted and moved.
    """
    lines = _lines(spark, folder)
    names = header_names(lines)
    rows = well_formed(split_lines(lines), len(names))
    first = rows.orderBy("file_name", "line_no").limit(n)
    w = Window.orderBy("file_name", "line_no")
    return first.select(F.row_number().over(w).cast("int").alias("sample_pos"), "file_name", "line_no",
                        F.col("fields")[names.index("ListingKey")].alias("ListingKey"),
                        F.col("fields")[names.index("LoanStatus")].alias("LoanStatus"))


def coerce_numeric_fields(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Exposure and loss text of each well-formed line as plain decimal numbers, else NULL."""
    from lossrank.functions.numbers import parse_double_text

    lines = _lines(spark, folder)
    names = header_names(lines)
    rows = well_formed(split_lines(lines), len(names))
    picked = ("LoanOriginalAmount", "PlatformPrincipalBorrowed", "LP_NetPrincipalLoss")
    return rows.select("file_name", "line_no",
                       *[parse_double_text(F.col("fields")[names.index(c)]).alias(c) for c in picked])
