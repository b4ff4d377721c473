"""The PD model: train-fitted fill values and category weights, scored by joins.

A model holds one or more logistic fits over the same features: the plain model
has one, the calibrated model one per fold.  Weights of categories form a table
that is joined with the rows to score, so neither fitting nor scoring brings
category text to the Spark driver.  Nothing is scaled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.functions.columns import col_of, nan_to_null
from lossrank.operators.features import FeatureSpec, encode_rows
from lossrank.operators.logistic import Fit, fit_logistic
from lossrank.session import stored


@dataclass
class PDModel:
    """One or more logistic fits, each with an optional isotonic map of its margin.

    ``numbers`` has, per numeric feature, its fill value and its weight in each
    fit; ``fills`` the weights that NULL gets, per text feature.  ``categories`` is
    a table of column ``name``, ``value``, ``index`` in the layout and ``weights``.
    """

    intercepts: list[float]
    numbers: dict[str, tuple[float, list[float]]]
    fills: dict[str, list[float]]
    categories: DataFrame
    maps: list[IsotonicRegressionModel] = field(default_factory=list)

    def coefficients(self) -> DataFrame:
        """``index`` in the layout (-1: intercept) and ``coefficient`` of the first fit."""
        first = [(-1, self.intercepts[0]), *[(i, weights[0]) for i, (_, weights) in enumerate(self.numbers.values())]]
        return self.categories.sparkSession.createDataFrame(first, "index int, coefficient double") \
            .unionByName(self.categories.select("index", F.col("weights")[0].alias("coefficient")))

    def with_margins(self, df: DataFrame) -> DataFrame:
        """Append ``_margins``: b + w.x of each fit.  NULL gets the fill value, an unseen category adds nothing."""
        rows, parts = df, []
        for i, (c, fill) in enumerate(self.fills.items()):
            known = self.categories.where(F.col("name") == c).select(F.col("value").alias(f"_value{i}"), F.col("weights").alias(f"_weights{i}"))
            rows = rows.join(known, col_of(c).cast("string") == F.col(f"_value{i}"), "left")
            parts.append(F.when(col_of(c).isNull(), F.array(*map(F.lit, fill))).otherwise(F.col(f"_weights{i}")))
        margins = []
        for f, intercept in enumerate(self.intercepts):
            margin = F.lit(intercept)
            for c, (fill, weights) in self.numbers.items():
                margin += F.coalesce(nan_to_null(col_of(c)), F.lit(fill)) * weights[f]
            for part in parts:
                margin += F.coalesce(part[f], F.lit(0.0))
            margins.append(margin)
        return rows.withColumn("_margins", F.array(*margins)).select(*[col_of(c) for c in df.columns], "_margins")

    def score(self, df: DataFrame) -> DataFrame:
        """Append ``pd_pred``, the probability of default; no outcome column is read."""
        rows = self.with_margins(df)
        if not self.maps:
            return rows.withColumn("pd_pred", probability(F.col("_margins")[0])).drop("_margins")
        for i, iso in enumerate(self.maps):
            rows = iso.setFeaturesCol("_margin").setPredictionCol(f"_rate{i}") \
                .transform(rows.withColumn("_margin", F.col("_margins")[i]))
        mean = sum(F.col(f"_rate{i}") for i in range(len(self.maps))) / len(self.maps)
        return rows.withColumn("pd_pred", mean).select(*[col_of(c) for c in df.columns], "pd_pred")


def probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def linear_model(spec: FeatureSpec, weights: list[np.ndarray]) -> PDModel:
    """A model from the weights of fits over the layout of ``spec``."""
    columns = np.column_stack(weights)
    at = {c: columns[1 + i].tolist() for i, c in enumerate(spec.numeric)}
    slots = np.ascontiguousarray(columns[1 + len(spec.numeric):])
    ends = np.arange(len(slots) + 1, dtype=np.int32) * len(weights)
    spark = spec.slots.sparkSession
    # An Arrow table is taken as it is, whatever the session's settings for pandas.
    table = spark.createDataFrame(pa.table({"index": np.arange(len(spec.numeric), spec.size, dtype=np.int32),
                                            "weights": pa.ListArray.from_arrays(ends, slots.ravel())})) if len(slots) else \
        spark.createDataFrame([], "index int, weights array<double>")
    return PDModel(columns[0].tolist(), {c: (spec.medians[c], w) for c, w in at.items()},
                   {c: columns[1 + spec.fill[c]].tolist() for c in spec.categorical},
                   stored(spec.slots.join(table, "index").select("name", "value", "index", "weights"), "category-weights"))


def fit_models(train: DataFrame, spec: FeatureSpec, fits: list[Fit]) -> PDModel:
    """Several logistic fits on the same train rows, in shared passes; ``fold`` is read where the rows have it."""
    rows = train if "fold" in train.columns else train.withColumn("fold", F.lit(-1))
    encoded = encode_rows(rows, spec, ["y_pd", "fold"])
    n = len(spec.numeric)
    texts = [(start - n, end - n) for start, end in spec.ranges(spec.categorical)]
    return linear_model(spec, fit_logistic(encoded, n, texts, fits))


def fit_pd(train: DataFrame, spec: FeatureSpec, cfg: RankConfig = DEFAULT) -> PDModel:
    """Fit the logistic PD model on train rows; one class only fails the job."""
    return fit_models(train.drop("fold"), spec, [Fit()])
