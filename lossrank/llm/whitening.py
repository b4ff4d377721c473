"""Whitening of embeddings by shifted CholeskyQR.

Rows, centred exactly, are orthogonalised in a few passes.  Each pass adds up the
products of all pairs of columns over all rows, takes the Cholesky factor of that
small matrix and solves it into the rows; a tiny shift keeps the first factor safe
when columns nearly depend on each other.  The factors' product R stands for the
whole table: its singular vectors are the principal components, found without
ever squaring their condition into the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.llm.tables import read_table, staged
from lossrank.workers import ship_library, sum_over_tasks

COMPONENTS = 32
# Entries become whole numbers: so many steps per unit, counted from this value.
STEPS, ORIGIN = 64, 1_000_000
MAX_PASSES = 6


@dataclass
class Whitening:
    """Sums over all rows, and the directions (columns) with the variance along each."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / n without loss: the whole part is taken off in integers."""
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.variances))


def whole_vectors(embeddings: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``key`` and ``x``, the vector as whole numbers.

    Vectors that are null or hold null or non-finite entries are left out, and so
    are those of another length than most.
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    x = F.transform(column, lambda c: F.floor(STEPS * c.cast("double")) + ORIGIN)
    rows = staged(embeddings.where(finite & (F.size(column) > 0)).select(key, x.alias("x")), "whole-vectors")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (usual["size"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _gram(rows: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The summed products of all pairs of columns of the changed rows."""
    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        parts = [changed.T @ changed for batch in batches if batch.num_rows for changed in [change(_matrix(batch.column(0)))]]
        return sum(parts).ravel() if parts else np.zeros(0)

    total = sum_over_tasks(rows.select("x"), products)
    return total.reshape(int(len(total) ** 0.5), -1)


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The main directions of all rows ``x``; None without rows.

    Directions without variance cannot be whitened and are left out.
    """
    ship_library(rows.sparkSession)

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Count and sums, the latter in two halves that are exact as doubles."""
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + _matrix(batch.column(0)).sum(axis=0)
        return np.concatenate([[n], total >> 26, total & (1 << 26) - 1]) if n else np.zeros(0)

    found = sum_over_tasks(rows.select("x"), moments)
    if found is None:
        return None
    high, low = np.split(found[1:].astype(np.int64), 2)
    n, sums = int(found[0]), (high << 26) + low
    start = Whitening(n, sums, np.eye(len(sums)), np.ones(len(sums)), np.ones(len(sums)))
    factor = None
    for _ in range(MAX_PASSES):
        back = np.eye(len(sums)) if factor is None else np.linalg.pinv(factor, rcond=0.0)
        gram = _gram(rows, lambda x: start.centred(x) @ back)
        if factor is not None and np.abs(gram - np.eye(len(sums))).max() < 1e-13 * len(sums):
            break
        size, least = np.linalg.eigvalsh(gram)[[-1, 0]]
        if not size > 0:
            return None
        unit = np.finfo(float).eps / 2
        shift = 0.0 if least > 1e-8 * size and factor is not None else 11 * len(sums) * (len(sums) + 1) * unit * size
        step = np.linalg.cholesky(gram + shift * np.eye(len(sums))).T
        factor = step if factor is None else step @ factor
    _, singular, directions = np.linalg.svd(factor)
    used = np.flatnonzero(singular > 1e-11 * singular[0])[:components]
    directions = directions[used].T
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(used))])
    found = Whitening(n, sums, directions, singular[used] ** 2 / n, singular[used] ** 2 / np.sum(singular ** 2))
    # Centred rows add up to 0, so the products are the covariance.
    found.identity_error = float(np.abs(_gram(rows, found.apply) / n - np.eye(len(used))).max())
    return found


def whiten(rows: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """``key``, ``deviation`` (squared distance of n * x from the sums) and ``whitened``, one number per direction."""
    key_type = rows.schema[key].dataType.simpleString()

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                far = fitted.n * x - fitted.sums
                exact = pa.array(np.sum(far * far, axis=1), pa.int64(), mask=np.sum(far.astype(float) ** 2, axis=1) >= 2.0 ** 63)
                out = fitted.apply(x)
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * out.shape[1], pa.array(out.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), exact, lists], names=[key, "deviation", "whitened"])

    return rows.select(key, "x").mapInArrow(change, f"`{key}` {key_type}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along up to 32 main directions, scaled to unit variance.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors),
    ``deviation`` (null where it exceeds a long), ``whitened``, ``explained`` (share of
    the whole variance) and ``identity_error`` (largest difference between the
    covariance of the result and the identity).  Repeated rows count each time; a
    table whose vectors are all equal, or that has none, gives no rows.
    """
    rows = whole_vectors(read_table(spark, folder, "embeddings"))
    fitted = fit_whitening(rows)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    return whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(e)) for e in fitted.explained])[F.col("at")].alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"))
