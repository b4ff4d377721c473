"""The whole expected-loss run and the jobs built on its model.

Read the loan book, label resolved loans, split by listing time (with the
stratified fallback), learn fills and vocabularies, fit the logistic PD model
(optionally calibrated), estimate LGD, score and evaluate the test side, save
the model and export the top-K accounts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.operators import metrics
from lossrank.operators.calibration import fit_calibrated
from lossrank.operators.features import FeatureSpec, feature_roles, learn_features
from lossrank.operators.labels import usable_rows, with_listing_ts
from lossrank.operators.model import PDModel, fit_pd
from lossrank.operators.scoring import add_expected_loss, empirical_lgd
from lossrank.operators.split import calibration_folds, guarded_split
from lossrank.session import fresh_dir, stored
from lossrank.sources.export import export_ranked_accounts
from lossrank.sources.model_store import save_model

RANKED_COLUMNS = ("rank", "ListingKey", "LoanStatus", "pd_pred", "lgd_pred", "ead", "el_pred",
                  "y_pd", "y_lgd", "y_el")


@dataclass
class Trained:
    """What a run learned from its train side."""

    split: DataFrame
    method: str
    spec: FeatureSpec
    model: PDModel
    n_defaults: int
    lgd: float

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


@dataclass
class RunResult:
    trained: Trained
    scored: DataFrame
    ranking: DataFrame
    metrics: dict
    out_dir: str | None


def split_run(listings: DataFrame, cfg: RankConfig = DEFAULT) -> tuple[DataFrame, str]:
    """Labelled usable loans with their ``split``, stored for all later steps, and how they were split."""
    usable = with_listing_ts(usable_rows(listings, cfg), cfg).persist(StorageLevel.MEMORY_AND_DISK)
    result = guarded_split(usable, cfg, has_date=cfg.date_col in listings.columns)
    split = stored(result.frame, "split-loans")
    usable.unpersist()
    return split, result.method


def train_run(listings: DataFrame, cfg: RankConfig = DEFAULT) -> Trained:
    """Label, split, learn features, fit the PD model and estimate LGD."""
    split, method = split_run(listings, cfg)
    train = split.where(F.col("split") == "train").drop("split")
    spec = learn_features(train, cfg)
    if cfg.calibrate:
        model = fit_calibrated(calibration_folds(train, cfg), spec, cfg)
    else:
        model = fit_pd(train, spec, cfg)
    n_def, lgd = empirical_lgd(train, cfg)
    return Trained(split, method, spec, model, n_def, lgd)


def score_side(trained: Trained, rows: DataFrame) -> DataFrame:
    """Rows with pd_pred, the constant lgd_pred and el_pred."""
    return add_expected_loss(trained.model.score(rows), trained.lgd)


def run_expected_loss(listings: DataFrame, cfg: RankConfig = DEFAULT, out_dir: str | None = None,
                      save: bool = True) -> RunResult:
    """The whole run; with ``save`` the model, metrics and top-K CSV go to ``out_dir``."""
    spark = listings.sparkSession
    trained = train_run(listings, cfg)
    scored = score_side(trained, trained.test.drop("split")).persist(StorageLevel.MEMORY_AND_DISK)
    values = metrics.evaluation_values(scored, cfg.k, cfg.key_col)
    key = cfg.key_col if cfg.key_col in scored.columns else None
    ranking = metrics.top_k(scored, cfg.k, key)
    ranking = ranking.select(*[c for c in RANKED_COLUMNS if c in ranking.columns]).cache()
    if save:
        out_dir = out_dir or fresh_dir(spark, "expected_loss_ranking")
        save_model(spark, out_dir, trained.model, trained.lgd, feature_roles(listings.schema, cfg))
        export_ranked_accounts(ranking, out_dir, cfg.k)
        row = tuple(values[c] for c in ("auc", "ap", "brier", "loss_at_k", "capture_at_k", "lift_at_k"))
        spark.createDataFrame([row], metrics.EVALUATION_SCHEMA).withColumn("method", F.lit(trained.method)) \
            .coalesce(1).write.mode("overwrite").parquet(out_dir.rstrip("/") + "/metrics")
    return RunResult(trained, scored, ranking, values, out_dir)
