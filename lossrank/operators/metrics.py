"""Decision metrics (loss, capture and lift at K) and model-quality metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrank.functions.columns import col_of
from lossrank.operators.ordering import prefix_sums, row_ranks


def rank_order(key_col: str | None) -> list[Column]:
    """Highest expected loss first; equal scores by account key."""
    order = [F.col("el_pred").desc_nulls_last()]
    if key_col:
        order.append(col_of(key_col).asc_nulls_last())
    return order


def top_k(scored: DataFrame, k: int, key_col: str | None = "ListingKey") -> DataFrame:
    """The min(k, n) rows with the highest ``el_pred`` and their 1-based ``rank``.

    Planned as a top-k merge (TakeOrderedAndProject), so only k rows per task
    travel; the rank window then runs over at most k rows.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    if key_col and key_col not in scored.columns:
        key_col = None
    order = rank_order(key_col)
    if k == 0:
        return scored.limit(0).withColumn("rank", F.lit(0))
    best = scored.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def test_totals(scored: DataFrame) -> tuple[int, float]:
    """(n, total realised loss) of the scored rows, in one aggregate."""
    row = scored.agg(F.count("*").alias("n"), F.coalesce(F.sum("y_el"), F.lit(0.0)).alias("total")).first()
    return int(row["n"]), float(row["total"])


def at_k_values(scored: DataFrame, ks: list[int], key_col: str | None = "ListingKey") -> list[dict]:
    """Per k: k, loss_at_k, capture_at_k and lift_at_k.

    capture is None unless the total realised loss is positive; lift is None
    unless k' = min(k, n) > 0 and the total is positive.  Only the top max(k)
    rows and two totals are aggregated.
    """
    if any(k < 0 for k in ks):
        raise ValueError("k must not be negative")
    n, total = test_totals(scored)
    best = top_k(scored, max(ks) if ks else 0, key_col)
    sums = best.agg(*[F.coalesce(F.sum(F.when(F.col("rank") <= k, F.col("y_el"))), F.lit(0.0)).alias(f"l{i}")
                      for i, k in enumerate(ks)]).first() if ks else None
    out = []
    for i, k in enumerate(ks):
        kp = min(k, n)
        loss = float(sums[f"l{i}"])
        capture = loss / total if total > 0 else None
        lift = (loss / kp) / (total / n) if kp > 0 and total > 0 else None
        out.append({"k": k, "loss_at_k": loss, "capture_at_k": capture, "lift_at_k": lift})
    return out


def at_k(scored: DataFrame, ks: list[int], key_col: str | None = "ListingKey") -> DataFrame:
    """One row per k: k, loss_at_k, capture_at_k and lift_at_k."""
    rows = [(r["k"], r["loss_at_k"], r["capture_at_k"], r["lift_at_k"]) for r in at_k_values(scored, ks, key_col)]
    return scored.sparkSession.createDataFrame(
        rows, "k int, loss_at_k double, capture_at_k double, lift_at_k double")


def score_curve(scored: DataFrame, score_col: str = "pd_pred", label_col: str = "y_pd") -> DataFrame:
    """One row per distinct score, highest first, with class counts and running tp / fp."""
    grouped = scored.groupBy(F.col(score_col).alias("s")).agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).cast("double").alias("neg"))
    return prefix_sums(grouped, "s", ["pos", "neg"], descending=True)


def quality_values(scored: DataFrame, score_col: str = "pd_pred", label_col: str = "y_pd") -> tuple:
    """(auc, ap): ROC area with ties counting half, and step-wise average precision.

    Both come from one pass over the distinct scores; both are None when a
    class is missing.
    """
    counts = scored.agg(F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).alias("P"),
                        F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).alias("N")).first()
    P, N = float(counts["P"] or 0), float(counts["N"] or 0)
    if P == 0 or N == 0:
        return None, None
    curve = score_curve(scored, score_col, label_col)
    auc_term = F.col("pos") * (F.lit(N) - F.col("neg_cum") + 0.5 * F.col("neg"))
    ap_term = F.col("pos") / F.lit(P) * F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))
    row = curve.agg(F.sum(auc_term).alias("a"), F.sum(ap_term).alias("b")).first()
    return float(row["a"]) / (P * N), float(row["b"])


def ranking_quality(scored: DataFrame, score_col: str = "pd_pred", label_col: str = "y_pd") -> DataFrame:
    auc, ap = quality_values(scored, score_col, label_col)
    return scored.sparkSession.createDataFrame([(auc, ap)], "auc double, ap double")


def brier(scored: DataFrame, score_col: str = "pd_pred", label_col: str = "y_pd") -> DataFrame:
    """One row: mean squared error of the score against the 0/1 label (NULL when empty)."""
    return scored.agg(F.avg(F.pow(F.col(score_col) - F.col(label_col), 2)).cast("double").alias("brier"))


def evaluation_values(scored: DataFrame, k: int, key_col: str | None = "ListingKey") -> dict:
    auc, ap = quality_values(scored)
    b = brier(scored).first()["brier"]
    atk = at_k_values(scored, [k], key_col)[0]
    return {"auc": auc, "ap": ap, "brier": b, "loss_at_k": atk["loss_at_k"],
            "capture_at_k": atk["capture_at_k"], "lift_at_k": atk["lift_at_k"]}


EVALUATION_SCHEMA = ("auc double, ap double, brier double, loss_at_k double, "
                     "capture_at_k double, lift_at_k double")


def evaluation_record(scored: DataFrame, k: int, key_col: str | None = "ListingKey") -> DataFrame:
    """auc, ap, brier, loss_at_k, capture_at_k and lift_at_k in one row; undefined values are NULL."""
    v = evaluation_values(scored, k, key_col)
    row = (v["auc"], v["ap"], v["brier"], v["loss_at_k"], v["capture_at_k"], v["lift_at_k"])
    return scored.sparkSession.createDataFrame([row], EVALUATION_SCHEMA)


def decile_table(scored: DataFrame, key_col: str | None = "ListingKey") -> DataFrame:
    """Rows in ten equal bands by expected loss: counts, defaults, realised and predicted loss."""
    n = scored.count()
    if n == 0:
        return scored.sparkSession.createDataFrame(
            [], "decile int, n_rows bigint, defaults bigint, realised double, predicted double, capture double")
    order = rank_order(key_col if key_col in scored.columns else None)
    content = [c for c in scored.columns]
    ranked = row_ranks(scored.withColumn("_h", F.xxhash64(*[col_of(c) for c in content])), None,
                       [*order, F.col("_h").asc()], rank_col="_r")
    banded = ranked.withColumn("decile", F.ceil(F.lit(10.0) * (F.col("_r") + 1) / F.lit(n)).cast("int"))
    total = scored.agg(F.coalesce(F.sum("y_el"), F.lit(0.0)).alias("t")).first()["t"]
    capture = F.when(F.lit(total) > 0, F.col("realised") / F.lit(total)) if total and total > 0 \
        else F.lit(None).cast("double")
    return banded.groupBy("decile").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.sum("y_pd").cast("bigint").alias("defaults"),
        F.sum("y_el").cast("double").alias("realised"),
        F.sum("el_pred").cast("double").alias("predicted"),
    ).withColumn("capture", capture.cast("double"))
