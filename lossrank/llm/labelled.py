"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One document in so many is never learned from.
FOLDS = 5


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of all keys that is kept for measuring."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def sample_labels(labels: DataFrame, per_class: int) -> DataFrame:
    """``doc_id`` and ``quality`` of at most ``per_class`` learnable documents of each class, drawn by hash."""
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    drawn = [known.where(F.col("quality") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    return drawn[0].unionByName(drawn[1])
