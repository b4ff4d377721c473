"""Isotonic calibration of the PD model over three stratified folds.

Per fold f: a logistic model is fitted on the other folds, and an isotonic map
from its margin to the default rate is fitted on fold f.  PD is the mean of the
three calibrated outputs; there is no final refit.  Preprocessing is learned once
on all train rows, and the fits share their passes over them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.operators.features import FeatureSpec
from lossrank.operators.logistic import Fit
from lossrank.operators.model import PDModel, fit_models


def fit_isotonic(df: DataFrame, score_col: str, label_col: str = "y_pd"):
    """Non-decreasing least-squares map from a score to the label; values between scores
    are interpolated and the ends are clamped.

    Equal scores are pooled before MLlib sees them, as one row with their mean label and count."""
    pooled = df.groupBy(F.col(score_col).alias(score_col)).agg(F.avg(F.col(label_col).cast("double")).alias("_label"),
                                                               F.count("*").cast("double").alias("_weight"))
    return IsotonicRegression(featuresCol=score_col, labelCol="_label", isotonic=True, weightCol="_weight").fit(pooled)


def fit_calibrated(train_folds: DataFrame, spec: FeatureSpec, cfg: RankConfig = DEFAULT) -> PDModel:
    """Fit the calibrated PD model on train rows carrying a ``fold`` column."""
    folds = range(cfg.calibration_folds)
    model = fit_models(train_folds, spec, [Fit(held_out=f) for f in folds])
    held = model.with_margins(train_folds).select("fold", "y_pd", F.get("_margins", F.col("fold")).alias("margin")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    model.maps = [fit_isotonic(held.where(F.col("fold") == f), "margin") for f in folds]
    held.unpersist()
    return model
