"""Save and reload the PD model, its fill values, column roles and the LGD.

A saved model is never changed.  Every save writes its tables to a folder of its
own and then adds one line to the ``versions`` table; only then can it be loaded.
A save that is interrupted anywhere leaves the version before it in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.operators.model import PDModel
from lossrank.session import fresh_dir

VERSIONS = "version bigint, path string, lgd double, intercepts array<double>, calibrated boolean"


@dataclass
class StoredModel:
    model: PDModel
    lgd: float


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(VERSIONS).parquet(folder.rstrip("/") + "/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSIONS)


def save_model(spark: SparkSession, folder: str, model: PDModel, lgd: float, roles: list[tuple]) -> str:
    """Add a version with ``categories``, ``fill_values``, ``column_roles`` and the isotonic maps; returns its folder."""
    path = fresh_dir(spark, "model", parent=folder.rstrip("/"))
    model.categories.write.parquet(f"{path}/categories")
    numbers = [(i, c, "numeric", fill, weights) for i, (c, (fill, weights)) in enumerate(model.numbers.items())]
    texts = [(len(numbers) + i, c, "categorical", None, weights) for i, (c, weights) in enumerate(model.fills.items())]
    spark.createDataFrame(numbers + texts, "position int, column_name string, kind string, fill_value double, weights array<double>") \
        .coalesce(1).write.parquet(f"{path}/fill_values")
    spark.createDataFrame([(int(p), n, k) for p, n, k in roles], "position int, column_name string, kind string") \
        .coalesce(1).write.parquet(f"{path}/column_roles")
    for i, iso in enumerate(model.maps):
        iso.save(f"{path}/isotonic-{i}")
    last = _versions(spark, folder).agg(F.max("version")).first()[0] or 0
    spark.createDataFrame([(last + 1, path, float(lgd), model.intercepts, bool(model.maps))], VERSIONS) \
        .coalesce(1).write.mode("append").parquet(folder.rstrip("/") + "/versions")
    return path


def load_model(spark: SparkSession, folder: str) -> StoredModel:
    """The last version that ``save_model`` finished in this folder."""
    last = _versions(spark, folder).orderBy(F.desc("version"), F.desc("path")).first()
    if last is None:
        raise ValueError(f"no model is stored in {folder}")
    fills = spark.read.parquet(f"{last['path']}/fill_values").orderBy("position").collect()
    maps = [IsotonicRegressionModel.load(f"{last['path']}/isotonic-{i}") for i in range(len(last["intercepts"]))] if last["calibrated"] else []
    return StoredModel(PDModel(
        list(last["intercepts"]), {r["column_name"]: (r["fill_value"], r["weights"]) for r in fills if r["kind"] == "numeric"},
        {r["column_name"]: r["weights"] for r in fills if r["kind"] == "categorical"},
        spark.read.parquet(f"{last['path']}/categories"), maps), last["lgd"])
