"""Profiling aggregates over a whole table: one wide aggregate per question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossrank.functions.columns import col_of

# Name fragments that hint at outcome, balance and date columns, in report order.
PROFILE_KEYWORDS = ("status", "loss", "principal", "outstanding", "balance", "delinq", "charge",
                    "recovery", "closed", "date")
NUMBER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def non_null_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Non-null count of each column, from one aggregate."""
    if not columns:
        return {}
    row = df.agg(*[F.count(col_of(c)).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    return {c: int(row[f"c{i}"]) for i, c in enumerate(columns)}


def keyword_matches(columns: list[str], keywords=PROFILE_KEYWORDS) -> list[tuple[str, str]]:
    """(keyword, column) for each lower-cased column name containing the keyword."""
    return [(k, c) for k in keywords for c in columns if k in c.lower()]


def missing_rates(df: DataFrame) -> DataFrame:
    """(column_name, missing_rate) for every column; empty text is not missing."""
    cols = df.columns
    wide = df.agg(F.count("*").alias("_n"), *[F.count(col_of(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stacked = wide.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("filled")) for i, c in enumerate(cols)
    ])).alias("p"))
    return stacked.select(F.col("p.column_name").alias("column_name"),
                          F.when(F.col("_n") > 0, 1.0 - F.col("p.filled") / F.col("_n")).alias("missing_rate"))


def type_counts(schema: T.StructType) -> tuple[int, int]:
    """(integer or floating columns, all others); booleans and text are non-numeric."""
    n_num = sum(1 for f in schema.fields if isinstance(f.dataType, NUMBER_TYPES))
    return n_num, len(schema.fields) - n_num


def value_counts(df: DataFrame, column: str, top: int | None = None) -> DataFrame:
    """(value, n, rank) largest first, ties by value with NULL last; NULL is its own value."""
    from pyspark.sql import Window

    counts = df.groupBy(col_of(column).alias(column)).agg(F.count("*").alias("n"))
    order = [F.col("n").desc(), col_of(column).asc_nulls_last()]
    if top is not None:
        counts = counts.orderBy(*order).limit(top)
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
