"""Scoring and evaluation jobs with the grade-rate stand-in PD.

The stand-in PD is the train default rate of a loan's grade.  It needs no
model fit, so these jobs give an exact, cheap end-to-end ranking and exercise
every metric; the model-based runs in ``ranking`` reuse the same metric code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.operators import metrics
from lossrank.operators.scoring import (
    add_expected_loss,
    empirical_lgd as lgd_value,
    grade_default_rates,
    lgd_frame,
    score_with_grade_rates,
    with_grade,
)
from lossrank.plans.prepare import Prepared, prepare
from lossrank.plans.reference_sql import SCORED, at_k_select, with_ctes
from lossrank.session import fresh_dir
from lossrank.sources.export import export_ranked_accounts, write_value
from lossrank.sources.listings import read_listings

SCORED_COLUMNS = ("ListingNumber", "ListingKey", "LoanStatus", "grade", "pd_pred", "lgd_pred", "ead",
                  "el_pred", "y_pd", "y_lgd", "y_el")
RANKED_COLUMNS = ("rank", "ListingKey", "LoanStatus", "pd_pred", "lgd_pred", "ead", "el_pred",
                  "y_pd", "y_lgd", "y_el")
# Columns the stand-in run reads from the loan book besides the label inputs.
STAND_IN_INPUTS = ["ListingNumber", "ListingKey", "PlatformRating", "CreditGrade", "BorrowerState"]


def _prepared(spark: SparkSession, folder: str, cfg: RankConfig) -> Prepared:
    return prepare(read_listings(spark, folder), cfg, columns=STAND_IN_INPUTS)


def scored_test(prep: Prepared, cfg: RankConfig = DEFAULT) -> tuple[DataFrame, float]:
    """Test rows scored with the stand-in PD, the train LGD and expected loss."""
    train = prep.train
    _, lgd = lgd_value(train, cfg)
    scored = score_with_grade_rates(prep.test, grade_default_rates(train, cfg), cfg)
    return add_expected_loss(scored, lgd), lgd


def empirical_lgd(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Portfolio LGD: mean clipped loss rate over training defaults (0.45 if none)."""
    return lgd_frame(_prepared(spark, folder, cfg).train, cfg)


def score_expected_loss(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Every test loan with stand-in PD, constant LGD and expected loss, labels kept."""
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return scored.select(*SCORED_COLUMNS)


def top_k_accounts(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """The K test loans with the highest expected loss, ranked 1..K."""
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return metrics.top_k(scored, cfg.k, cfg.key_col).select("rank", "ListingKey", "el_pred", "y_el")


def rating_rate_ranking(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT,
                        out_dir: str | None = None) -> DataFrame:
    """Minimum end-to-end run: label, split, stand-in score, rank, export the top K.

    Writes ``top_<k>_ranked_accounts.csv`` and the LGD value under ``out_dir``.
    """
    out_dir = out_dir or fresh_dir(spark, "rating_rate_ranking")
    scored, lgd = scored_test(_prepared(spark, folder, cfg), cfg)
    ranked = metrics.top_k(scored, cfg.k, cfg.key_col).select(*RANKED_COLUMNS).cache()
    export_ranked_accounts(ranked, out_dir, cfg.k)
    write_value(spark, out_dir, "lgd_value", lgd)
    return ranked


def ranked_accounts_export(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT,
                           out_dir: str | None = None) -> DataFrame:
    """Write the top-K CSV and read it back, numbering data lines."""
    from lossrank.sources.export import read_ranked_accounts

    out_dir = out_dir or fresh_dir(spark, "ranked_accounts_export")
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    ranked = metrics.top_k(scored, cfg.k, cfg.key_col)
    path = export_ranked_accounts(ranked, out_dir, cfg.k)
    back = read_ranked_accounts(spark, path)
    return back.select("row_no", *[c for c in RANKED_COLUMNS[1:] if c in back.columns])


def roc_auc(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return metrics.ranking_quality(scored).select("auc")


def average_precision(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return metrics.ranking_quality(scored).select("ap")


def brier_score(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return metrics.brier(scored)


def loss_at_k(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return metrics.at_k(scored, [cfg.k], cfg.key_col).select("k", "loss_at_k")


def capture_at_k(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return metrics.at_k(scored, [cfg.k], cfg.key_col).select("k", "capture_at_k")


def lift_at_k(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return metrics.at_k(scored, [cfg.k], cfg.key_col).select("k", "lift_at_k")


def evaluation_record(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return metrics.evaluation_record(scored.cache(), cfg.k, cfg.key_col)


def capture_curve(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT,
                  capacities: tuple[int, ...] = (200, 500, 1000)) -> DataFrame:
    """Loss, capture and lift at several team capacities."""
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return metrics.at_k(scored, list(capacities), cfg.key_col)


def decile_lift_table(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Test loans in ten equal bands by expected loss with realised loss per band."""
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return metrics.decile_table(scored.select(*SCORED_COLUMNS), cfg.key_col)


def calibration_by_grade(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Mean predicted PD against realised default rate per grade on the test set."""
    scored, _ = scored_test(_prepared(spark, folder, cfg), cfg)
    return scored.groupBy("grade").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.avg("pd_pred").alias("mean_pd"),
        F.avg("y_pd").cast("double").alias("default_rate"),
    ).withColumn("gap", F.col("default_rate") - F.col("mean_pd"))


def lgd_by_grade(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """LGD per grade over training defaults, beside the portfolio LGD the model uses."""
    train = _prepared(spark, folder, cfg).train
    _, portfolio = lgd_value(train, cfg)
    return with_grade(train.where(F.col("y_pd") == 1), cfg).groupBy("grade").agg(
        F.count("*").cast("bigint").alias("n_defaults"),
        F.avg("y_lgd").alias("lgd"),
    ).withColumn("portfolio_lgd", F.lit(portfolio))


# DuckDB statements of what the jobs above return (used by the tests).
EMPIRICAL_LGD_SQL = with_ctes(SCORED, "SELECT CAST(n_defaults AS BIGINT) AS n_defaults, lgd_pred AS lgd FROM lgd")
SCORE_EXPECTED_LOSS_SQL = with_ctes(SCORED, """
SELECT ListingNumber, ListingKey, LoanStatus, grade, pd_pred, lgd_pred, ead, el_pred, y_pd, y_lgd, y_el FROM scored""")
TOP_K_ACCOUNTS_SQL = with_ctes(SCORED, """
SELECT CAST(rnk AS INTEGER) AS rank, ListingKey, el_pred, y_el FROM ranked WHERE rnk <= 500""")
RATING_RATE_RANKING_SQL = with_ctes(SCORED, """
SELECT CAST(rnk AS INTEGER) AS rank, ListingKey, LoanStatus, pd_pred, lgd_pred, ead, el_pred, y_pd, y_lgd, y_el
FROM ranked WHERE rnk <= 500""")
RANKED_ACCOUNTS_EXPORT_SQL = with_ctes(SCORED, """
SELECT CAST(rnk AS INTEGER) AS row_no, ListingKey, LoanStatus, pd_pred, lgd_pred, ead, el_pred, y_pd, y_lgd, y_el
FROM ranked WHERE rnk <= 500""")
_CURVE = SCORED + """,
curve AS (SELECT pd_pred AS s, sum(y_pd) AS pos, sum(1 - y_pd) AS neg FROM scored GROUP BY 1),
cum AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM curve),
cls AS (SELECT sum(pos) AS P, sum(neg) AS N FROM curve)"""
ROC_AUC_SQL = with_ctes(_CURVE, """
SELECT CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(pos * (N - fp + 0.5 * neg)) FROM cum) / (P * N) END AS auc
FROM cls""")
AVERAGE_PRECISION_SQL = with_ctes(_CURVE, """
SELECT CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(pos / P * tp / (tp + fp)) FROM cum) END AS ap FROM cls""")
BRIER_SCORE_SQL = with_ctes(SCORED, "SELECT avg(power(pd_pred - y_pd, 2)) AS brier FROM scored")
LOSS_AT_K_SQL = with_ctes(SCORED, f"SELECT k, loss_at_k FROM ({at_k_select(500)})")
CAPTURE_AT_K_SQL = with_ctes(SCORED, f"SELECT k, capture_at_k FROM ({at_k_select(500)})")
LIFT_AT_K_SQL = with_ctes(SCORED, f"SELECT k, lift_at_k FROM ({at_k_select(500)})")
CAPTURE_CURVE_SQL = with_ctes(SCORED, " UNION ALL ".join(f"({at_k_select(k)})" for k in (200, 500, 1000)))
EVALUATION_RECORD_SQL = with_ctes(_CURVE, f"""
SELECT CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(pos * (N - fp + 0.5 * neg)) FROM cum) / (P * N) END AS auc,
       CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(pos / P * tp / (tp + fp)) FROM cum) END AS ap,
       (SELECT avg(power(pd_pred - y_pd, 2)) FROM scored) AS brier,
       a.loss_at_k, a.capture_at_k, a.lift_at_k
FROM cls CROSS JOIN ({at_k_select(500)}) a""")
DECILE_LIFT_TABLE_SQL = with_ctes(SCORED, """
SELECT CAST(ceil(10.0 * r.rnk / t.n) AS INTEGER) AS decile, count(*) AS n_rows, CAST(sum(y_pd) AS BIGINT) AS defaults,
       sum(y_el) AS realised, sum(el_pred) AS predicted,
       CASE WHEN max(t.total) > 0 THEN sum(y_el) / max(t.total) END AS capture
FROM ranked r CROSS JOIN totals t GROUP BY 1""")
CALIBRATION_BY_GRADE_SQL = with_ctes(SCORED, """
SELECT grade, count(*) AS n_rows, avg(pd_pred) AS mean_pd, avg(y_pd) AS default_rate,
       avg(y_pd) - avg(pd_pred) AS gap
FROM scored GROUP BY grade""")
LGD_BY_GRADE_SQL = with_ctes(SCORED, """
SELECT coalesce(PlatformRating, CreditGrade, 'NONE') AS grade, count(*) AS n_defaults, avg(y_lgd) AS lgd,
       (SELECT lgd_pred FROM lgd) AS portfolio_lgd
FROM train WHERE y_pd = 1 GROUP BY 1""")
