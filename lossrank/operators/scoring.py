"""LGD estimate, the grade-rate stand-in scorer and expected-loss scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.functions.columns import grade_expr

# Broadcast a per-grade table only below this many grades; otherwise let the
# planner shuffle-join it.
BROADCAST_GRADES = 100_000


def empirical_lgd(train: DataFrame, cfg: RankConfig = DEFAULT) -> tuple[int, float]:
    """(number of train defaults, their mean y_lgd), or the default LGD when there are none."""
    row = train.where(F.col("y_pd") == 1).agg(F.count("*").alias("n"), F.avg("y_lgd").alias("lgd")).first()
    n = int(row["n"])
    return n, (float(row["lgd"]) if n > 0 and row["lgd"] is not None else cfg.default_lgd)


def lgd_frame(train: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """One row: n_defaults and lgd, computed in a single aggregate."""
    return train.where(F.col("y_pd") == 1).agg(
        F.count("*").cast("bigint").alias("n_defaults"),
        F.coalesce(F.avg("y_lgd"), F.lit(cfg.default_lgd)).alias("lgd"))


def with_grade(df: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Append ``grade``: the newer rating, else the older grade, else 'NONE'."""
    return df.withColumn("grade", grade_expr(df, cfg.grade_cols))


def grade_default_rates(train: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Train default rate per grade: the stand-in PD."""
    return with_grade(train, cfg).groupBy("grade").agg(F.avg("y_pd").alias("pd_pred"))


def score_with_grade_rates(test: DataFrame, rates: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Append ``grade`` and ``pd_pred`` (0 for a grade absent from train)."""
    rates = rates.cache()
    n_grades = rates.count()
    side = F.broadcast(rates) if n_grades <= BROADCAST_GRADES else rates
    return with_grade(test, cfg).join(side, "grade", "left") \
        .withColumn("pd_pred", F.coalesce(F.col("pd_pred"), F.lit(0.0)))


def add_expected_loss(scored: DataFrame, lgd: float) -> DataFrame:
    """Constant ``lgd_pred`` and ``el_pred = pd_pred * lgd_pred * ead``."""
    return scored.withColumn("lgd_pred", F.lit(float(lgd))) \
        .withColumn("el_pred", F.col("pd_pred") * F.col("lgd_pred") * F.col("ead"))
