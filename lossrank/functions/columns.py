"""Helpers for referring to columns whose names may hold dots or blanks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(name: str) -> Column:
    """Column by exact name; backticks stop dots being read as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(column: Column) -> Column:
    """Double column with NaN turned into NULL (NaN sorts highest in Spark)."""
    return F.nanvl(column.cast("double"), F.lit(None).cast("double"))


def grade_expr(df: DataFrame, grade_cols: tuple[str, ...], missing: str = "NONE") -> Column:
    """First non-null grade among the grade columns present, else ``missing``."""
    present = [col_of(c) for c in grade_cols if c in df.columns]
    return F.coalesce(*present, F.lit(missing)) if present else F.lit(missing)
