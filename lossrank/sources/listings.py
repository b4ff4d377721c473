"""The loan book: one wide row per listing, read from Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``; filters and column pruning reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The loan book as stored, every column and every row, repeats included."""
    return read_table(spark, folder, "listings")
