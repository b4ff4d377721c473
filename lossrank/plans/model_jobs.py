"""Jobs around the PD model: feature roles, fills, layout, fits, scores, store."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.functions.columns import col_of
from lossrank.operators import metrics
from lossrank.operators.calibration import fit_calibrated, fit_isotonic as isotonic_fit
from lossrank.operators.features import (
    approx_medians,
    category_counts,
    category_slots,
    feature_roles,
    layout_table,
    learn_features,
    modes_from_counts,
)
from lossrank.operators.labels import exposure_column
from lossrank.operators.logistic import Fit
from lossrank.operators.medians import exact_medians
from lossrank.operators.model import fit_models, fit_pd
from lossrank.operators.ordering import row_ranks
from lossrank.operators.split import calibration_folds
from lossrank.plans.prepare import prepare
from lossrank.plans.ranking import RANKED_COLUMNS, run_expected_loss, score_side, train_run
from lossrank.session import fresh_dir
from lossrank.sources.listings import read_listings
from lossrank.sources.model_store import load_model

OPEN_STATUSES = ("Current", "FinalPaymentInProgress")
PAST_DUE_PATTERN = r"^Past Due \([^)]+\)$"


def _train(spark: SparkSession, folder: str, cfg: RankConfig) -> DataFrame:
    prep = prepare(read_listings(spark, folder), cfg)
    return prep.train.drop("split").persist(StorageLevel.MEMORY_AND_DISK)


def _roles(train: DataFrame, cfg: RankConfig, kind: str) -> list[str]:
    return [n for _, n, k in feature_roles(train.schema, cfg) if k == kind]


def feature_columns(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Loan-book columns that may be features, with their schema position and kind."""
    listings = read_listings(spark, folder)
    return spark.createDataFrame(feature_roles(listings.schema, cfg), "position int, column_name string, kind string")


def impute_median(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Exact train median per numeric feature (booleans as 0/1)."""
    train = _train(spark, folder, cfg)
    meds = exact_medians(train, _roles(train, cfg, "numeric"))
    return spark.createDataFrame(list(meds.items()), "column_name string, fill_value double")


def approx_feature_medians(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Approximate train medians from one percentile pass, for very large tables."""
    train = _train(spark, folder, cfg)
    meds = approx_medians(train, _roles(train, cfg, "numeric"))
    return spark.createDataFrame(list(meds.items()), "column_name string, fill_value double")


def impute_mode(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Most frequent train value per text feature; ties go to the smallest value."""
    train = _train(spark, folder, cfg)
    counts = category_counts(train, _roles(train, cfg, "categorical"))
    return modes_from_counts(counts).select(F.col("name").alias("column_name"), F.col("value").alias("fill_value"))


def one_hot_vocabulary(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Every distinct train value of each text feature with its 0-based slot in code-point order."""
    train = _train(spark, folder, cfg)
    counts = category_counts(train, _roles(train, cfg, "categorical"))
    return category_slots(counts).select(F.col("name").alias("column_name"), F.col("value").alias("category"), "slot")


def feature_layout(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """One row per slot of the feature vector: numeric features first, then one-hot slots."""
    return layout_table(_train(spark, folder, cfg), cfg)


def fit_pd_logistic(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Intercept (index -1) and one weight per feature slot of the logistic PD model."""
    train = _train(spark, folder, cfg)
    model = fit_pd(train, learn_features(train, cfg), cfg)
    return model.coefficients()


def _scored_test(spark: SparkSession, folder: str, cfg: RankConfig) -> DataFrame:
    prep = prepare(read_listings(spark, folder), cfg)
    train = prep.train.drop("split").persist(StorageLevel.MEMORY_AND_DISK)
    spec = learn_features(train, cfg)
    if cfg.calibrate:
        model = fit_calibrated(calibration_folds(train, cfg), spec, cfg)
    else:
        model = fit_pd(train, spec, cfg)
    return model.score(prep.test.drop("split"))


def score_pd(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """PD of each test loan from the fitted logistic model."""
    return _scored_test(spark, folder, cfg).select("ListingNumber", "ListingKey", "pd_pred")


def fit_pd_calibrated(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Calibrated PD of each test loan: mean of three fold-wise isotonic maps."""
    return _scored_test(spark, folder, cfg.with_(calibrate=True)).select("ListingNumber", "ListingKey", "pd_pred")


def leakage_auc_gap(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Test AUC without and with the snapshot delinquency fields, and their gap.

    Both fits share their passes over the train rows.
    """
    prep = prepare(read_listings(spark, folder), cfg)
    train = prep.train.drop("split").persist(StorageLevel.MEMORY_AND_DISK)
    spec = learn_features(train, cfg.with_(include_snapshot=True))
    model = fit_models(train, spec, [Fit(left_out=spec.ranges(cfg.snapshot_fields)), Fit()])
    scored = model.with_margins(prep.test).select("y_pd", "_margins").persist(StorageLevel.MEMORY_AND_DISK)
    base, snapshot = (metrics.quality_values(scored.select("y_pd", F.col("_margins")[i].alias("pd_pred")))[0] for i in (0, 1))
    for table in (scored, train, prep.usable):
        table.unpersist()
    gap = None if base is None else snapshot - base
    return spark.createDataFrame([(base, snapshot, gap)], "auc_base double, auc_snapshot double, gap double")


def fit_isotonic(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT,
                 score_col: str = "BorrowerRate") -> DataFrame:
    """Isotonic map from a score (the borrower rate) to the train default rate, per distinct score."""
    train = _train(spark, folder, cfg).where(col_of(score_col).isNotNull()) \
        .select(col_of(score_col).cast("double").alias("score"), "y_pd")
    model = isotonic_fit(train, "score")
    distinct = train.groupBy("score").agg(F.count("*").cast("bigint").alias("n"))
    return model.setFeaturesCol("score").setPredictionCol("fitted").transform(distinct) \
        .select("score", "fitted", "n")


def model_store(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Train, save model, fills, roles and LGD, reload them, and score the test side both ways."""
    out_dir = out_dir or fresh_dir(spark, "model_store")
    run = run_expected_loss(read_listings(spark, folder), cfg, out_dir=out_dir)
    stored = load_model(spark, out_dir)
    # The reloaded model scores the very rows that the fresh one has scored.
    both = stored.model.score(run.scored.withColumnRenamed("pd_pred", "fresh_pd_pred"))
    return both.select("ListingNumber", "ListingKey", F.col("fresh_pd_pred").alias("pd_pred"), "lgd_pred",
                       F.col("pd_pred").alias("reloaded_pd_pred"), F.lit(stored.lgd).alias("reloaded_lgd_pred"))


def _ranking(spark: SparkSession, folder: str, cfg: RankConfig, label: str) -> DataFrame:
    run = run_expected_loss(read_listings(spark, folder), cfg, out_dir=fresh_dir(spark, label))
    return run.ranking


def expected_loss_ranking(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Whole default run; returns the top-K ranking (model, metrics and CSV are saved)."""
    return _ranking(spark, folder, cfg, "expected_loss_ranking")


def expected_loss_ranking_calibrated(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Whole run with the isotonic-calibrated PD."""
    return _ranking(spark, folder, cfg.with_(calibrate=True), "expected_loss_ranking_calibrated")


def expected_loss_ranking_snapshot(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Whole run keeping the snapshot delinquency fields as features (shows leakage)."""
    return _ranking(spark, folder, cfg.with_(include_snapshot=True), "expected_loss_ranking_snapshot")


def open_loans(listings: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Loans still open: current, final payment in progress, or past due."""
    status = col_of(cfg.status_col)
    return listings.where(status.isin(*OPEN_STATUSES) | status.rlike(PAST_DUE_PATTERN))


def scored_open_loans(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT, model_dir: str | None = None) -> DataFrame:
    """All columns of the open loans with ``pd_pred`` and ``lgd_pred`` of a saved model.

    Without ``model_dir`` the default run is trained and saved first.
    """
    if model_dir is None:
        model_dir = fresh_dir(spark, "open_book_model")
        run_expected_loss(read_listings(spark, folder), cfg, out_dir=model_dir)
    saved = load_model(spark, model_dir)
    return saved.model.score(open_loans(read_listings(spark, folder), cfg)).withColumn("lgd_pred", F.lit(saved.lgd))


def score_open_book(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT,
                    model_dir: str | None = None) -> DataFrame:
    """Score open loans with a saved PD model and LGD and rank them by expected loss.

    Without ``model_dir`` the default run is trained and saved first.  Every
    open loan is ranked (exact global rank, no single-task window); loans with
    no exposure get no expected loss and rank last.
    """
    scored = scored_open_loans(spark, folder, cfg, model_dir)
    scored = scored.withColumn("ead", col_of(exposure_column(scored, cfg)).cast("double")) \
        .withColumn("el_pred", F.col("pd_pred") * F.col("lgd_pred") * F.col("ead"))
    keep = scored.select("ListingNumber", "ListingKey", "LoanStatus", "pd_pred", "lgd_pred", "ead", "el_pred")
    ranked = row_ranks(keep, None, [F.col("el_pred").desc_nulls_last(), F.col("ListingKey").asc()], rank_col="_r")
    return ranked.select((F.col("_r") + 1).cast("bigint").alias("rank"), *keep.columns)
