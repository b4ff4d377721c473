"""Studies of the ranking: back-test by year, other strategies, segment LGD, drift, CSV input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.functions.columns import col_of
from lossrank.operators import metrics
from lossrank.operators.features import feature_roles, learn_features
from lossrank.operators.labels import usable_rows, with_listing_ts
from lossrank.operators.logistic import Fit
from lossrank.operators.model import fit_models, fit_pd, probability
from lossrank.operators.ordering import row_ranks
from lossrank.operators.scoring import add_expected_loss, empirical_lgd, with_grade
from lossrank.plans.model_jobs import open_loans
from lossrank.plans.prepare import prepare
from lossrank.plans.ranking import run_expected_loss, score_side, split_run, train_run
from lossrank.session import fresh_dir, stored
from lossrank.sources.csv_files import read_csv_listings
from lossrank.sources.listings import read_listings

CAPACITIES = (200, 500, 1000)
# What each strategy ranks accounts by, highest first.
STRATEGIES = {"expected_loss": "el_pred", "default_risk": "pd_pred", "exposure": "ead"}
# Features by what they tell; all others describe the loan itself.
FEATURE_GROUPS = {
    "pricing": ("CreditGrade", "PlatformRating", "PlatformScore", "BorrowerAPR", "BorrowerRate"),
    "bureau": ("CreditScoreRangeLower", "CreditScoreRangeUpper", "FirstRecordedCreditLine", "InquiriesLast6Months",
               "RevolvingCreditBalance", "DebtToIncomeRatio"),
    "borrower": ("BorrowerState", "Occupation", "EmploymentStatus", "EmploymentStatusDuration", "IsBorrowerHomeowner",
                 "IncomeRange", "StatedMonthlyIncome"),
}
# Distinct values of one column that one task adds up.
VALUES_PER_TASK = 200_000


def rank_csv_files(spark: SparkSession, path: str, encoding: str = "UTF-8", cfg: RankConfig = DEFAULT,
                   out_dir: str | None = None, line_breaks: bool = True) -> DataFrame:
    """The default ranking run on a loan book in CSV files; returns the top-K accounts.

    Large files are read faster without ``line_breaks``, if no quoted text holds any.
    The model, its LGD and ``top_<k>_ranked_accounts.csv`` are written to ``out_dir``.
    """
    run = run_expected_loss(read_csv_listings(spark, path, encoding, line_breaks), cfg,
                            out_dir=out_dir or fresh_dir(spark, "csv_file_ranking"))
    return metrics.top_k(run.scored, cfg.k, cfg.key_col).select(
        F.col("rank").cast("bigint").alias("rank"), "ListingNumber", "ListingKey", "LoanStatus", "pd_pred", "lgd_pred",
        "ead", "el_pred", "y_pd", "y_lgd", "y_el")


def yearly_backtest(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """For each listing year: a model and LGD from all earlier loans, and their metrics on that year's loans.

    A year with fewer than 100 earlier loans or 100 loans of its own, or with
    earlier loans of one outcome only, is left out.
    """
    usable = with_listing_ts(usable_rows(read_listings(spark, folder), cfg), cfg).where("listing_ts IS NOT NULL") \
        .withColumn("__year", F.year("listing_ts")).persist(StorageLevel.MEMORY_AND_DISK)
    # One row per calendar year.
    per_year = usable.groupBy("__year").agg(F.count("*").alias("n"), F.sum("y_pd").alias("bad")).orderBy("__year").collect()
    years, n, bad = [], 0, 0
    for row in per_year:
        if min(n, row["n"]) >= cfg.min_side_rows and 0 < bad < n:
            years.append((row["__year"], n, row["n"]))
        n, bad = n + row["n"], bad + row["bad"]

    def backtest(year: int, n_train: int, n_test: int) -> tuple:
        train = usable.where(F.col("__year") < year).drop("__year")
        model = fit_pd(train, learn_features(train, cfg), cfg)
        lgd = empirical_lgd(train, cfg)[1]
        scored = add_expected_loss(model.score(usable.where(F.col("__year") == year).drop("__year")), lgd) \
            .select("ListingKey", "pd_pred", "el_pred", "y_pd", "y_el").persist(StorageLevel.MEMORY_AND_DISK)
        found = metrics.evaluation_values(scored, cfg.k, cfg.key_col)
        scored.unpersist()
        return (year, n_train, n_test, lgd, *(found[c] for c in ("auc", "ap", "brier", "loss_at_k", "capture_at_k", "lift_at_k")))

    # The years' fits are independent Spark jobs and run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(lambda y: backtest(*y), years))
    usable.unpersist()
    return spark.createDataFrame(rows, "year int, n_train bigint, n_test bigint, lgd double, " + metrics.EVALUATION_SCHEMA)


def segment_lgds(train: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """``grade``, ``Term`` and the mean loss rate of the segment's train defaults."""
    return with_grade(train.where("y_pd = 1"), cfg).groupBy("grade", "Term").agg(F.avg("y_lgd").alias("lgd_segment"))


def segment_lgd(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Every test loan ranked with the portfolio's LGD and with that of its grade and term.

    Loss, capture and lift at K under both rankings are written to ``<out_dir>/comparison``.
    """
    trained = train_run(read_listings(spark, folder), cfg)
    scored = with_grade(score_side(trained, trained.test), cfg).withColumnRenamed("lgd_pred", "lgd_portfolio")
    rows = scored.join(segment_lgds(trained.train, cfg), ["grade", "Term"], "left") \
        .withColumn("lgd_segment", F.coalesce("lgd_segment", "lgd_portfolio")).select(
            "ListingNumber", "ListingKey", "grade", F.col("Term").cast("int").alias("Term"), "pd_pred", "ead", "lgd_portfolio",
            "lgd_segment", F.col("el_pred").alias("el_portfolio"),
            (F.col("pd_pred") * F.col("lgd_segment") * F.col("ead")).alias("el_segment"), "y_el")
    rows = stored(rows, "segment-scores")
    for kind in ("portfolio", "segment"):
        rows = row_ranks(rows, None, [F.col(f"el_{kind}").desc(), F.col("ListingKey").asc()], rank_col=f"rank_{kind}") \
            .withColumn(f"rank_{kind}", F.col(f"rank_{kind}") + 1)
    compared = [metrics.at_k(rows.withColumn("el_pred", F.col(f"el_{kind}")), [cfg.k], cfg.key_col).withColumn("lgd", F.lit(kind))
                for kind in ("portfolio", "segment")]
    compared[0].unionByName(compared[1]).coalesce(1).write.parquet(
        (out_dir or fresh_dir(spark, "segment_lgd")).rstrip("/") + "/comparison")
    return rows.drop("y_el")


def strategy_losses(scored: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Loss, capture and lift at each team capacity for every strategy and for a random pick.

    Ties go to the smaller key, then the smaller loss.  ``random`` is the expected
    value of a uniform pick.  Capture and lift are NULL without any realised loss.
    """
    n, total = metrics.test_totals(scored)
    rows = [("random", k, total * min(k, n) / n if n else 0.0) for k in capacities]
    for name, column in STRATEGIES.items():
        order = [F.col(column).desc_nulls_last(), F.col("ListingKey").asc(), F.col("y_el").asc()]
        best = scored.select(column, "ListingKey", "y_el").orderBy(*order).limit(max(capacities))
        best = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))  # at most max(capacities) rows
        sums = best.agg(*[F.coalesce(F.sum(F.when(F.col("rank") <= k, F.col("y_el"))), F.lit(0.0)) for k in capacities]).first()
        rows += [(name, k, float(loss)) for k, loss in zip(capacities, sums)]
    by_chance = {k: loss for name, k, loss in rows if name == "random"}
    return scored.sparkSession.createDataFrame(
        [(name, k, loss, loss / total if total > 0 else None, loss / by_chance[k] if total > 0 else None) for name, k, loss in rows],
        "strategy string, k int, loss_at_k double, capture_at_k double, lift_at_k double")


def ranking_vs_heuristics(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Loss captured at several capacities by expected loss, by default risk, by exposure and at random."""
    trained = train_run(read_listings(spark, folder), cfg)
    scored = score_side(trained, trained.test).select("ListingKey", "pd_pred", "ead", "el_pred", "y_el")
    return strategy_losses(scored.persist(StorageLevel.MEMORY_AND_DISK))


def feature_ablation(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Test metrics of the default run (``none``) and of runs whose PD model must do without a group of features.

    All models share the fill values and the passes over the train rows.
    """
    split, _ = split_run(read_listings(spark, folder), cfg)
    train, test = (split.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    spec, lgd = learn_features(train, cfg), empirical_lgd(train, cfg)[1]
    grouped = [c for columns in FEATURE_GROUPS.values() for c in columns]
    groups = {"none": [], **FEATURE_GROUPS, "loan": [c for c in [*spec.numeric, *spec.categorical] if c not in grouped]}
    model = fit_models(train, spec, [Fit(left_out=spec.ranges(columns)) for columns in groups.values()])
    scored = model.with_margins(test).select("ListingKey", "y_pd", "y_el", "ead", "_margins").persist(StorageLevel.MEMORY_AND_DISK)

    def metrics_without(at: int) -> dict:
        rows = scored.withColumn("pd_pred", probability(F.col("_margins")[at]))
        return metrics.evaluation_values(add_expected_loss(rows, lgd), cfg.k, cfg.key_col)

    # The groups' metrics are independent small Spark jobs and run side by side.
    with ThreadPoolExecutor(max_workers=len(groups)) as pool:
        found = list(pool.map(metrics_without, range(len(groups))))
    scored.unpersist()
    return spark.createDataFrame([(name, *(values[c] for c in ("auc", "ap", "brier", "loss_at_k", "capture_at_k", "lift_at_k")))
                                  for name, values in zip(groups, found)], "left_out string, " + metrics.EVALUATION_SCHEMA)


def column_drift(left: DataFrame, right: DataFrame, roles: list[tuple[int, str, str]]) -> DataFrame:
    """How differently two tables fill each column: ``null_left``, ``null_right`` and ``drift``.

    For numbers ``drift`` is the largest gap between the two cumulative
    distributions, for text half the summed gap between the values' shares.  It is
    NULL where one table has no value.
    """
    spark = left.sparkSession
    counts, filled, sizes = [], [], []
    for side, rows in enumerate((left, right)):
        row = rows.agg(F.count("*"), *[F.count(col_of(name)) for _, name, _ in roles]).first()
        sizes.append(row[0])
        filled.append(row[1:])
        counts.append(rows.select(F.explode(F.array(*[F.struct(
            F.lit(name).alias("name"), (col_of(name).cast("double") if kind == "numeric" else F.lit(None)).alias("number"),
            (F.lit(None) if kind == "numeric" else col_of(name)).cast("string").alias("text")) for _, name, kind in roles])).alias("v"))
            .select("v.*").where("number IS NOT NULL OR text IS NOT NULL").groupBy("name", "number", "text").agg(
                *[(F.count("*") if side == s else F.lit(0).cast("bigint")).alias(f"n{s}") for s in (0, 1)]))
    # One row per column.
    columns = spark.createDataFrame(
        [(name, kind, *(1 - f[i] / n if n else None for f, n in zip(filled, sizes)), filled[0][i], filled[1][i])
         for i, (_, name, kind) in enumerate(roles)],
        "name string, kind string, null_left double, null_right double, all0 bigint, all1 bigint")
    values = counts[0].unionByName(counts[1]).groupBy("name", "number", "text").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")) \
        .join(F.broadcast(columns.where("all0 > 0 AND all1 > 0").select("name", "all0", "all1")), "name")
    gap = F.abs(F.col("n0") / F.col("all0") - F.col("n1") / F.col("all1"))
    texts = values.where("text IS NOT NULL").groupBy("name").agg((F.sum(gap) / 2).alias("drift"))
    # Running sums in two steps, so that no task holds all values of a column.
    ranked = row_ranks(values.where("number IS NOT NULL").drop("text"), "name", [F.col("number").asc()], rank_col="rank") \
        .withColumn("part", F.floor(F.col("rank") / VALUES_PER_TASK))
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranked.groupBy("name", "part").agg(F.sum("n0").alias("s0"), F.sum("n1").alias("s1")).select(
        "name", "part", *[F.coalesce(F.sum(f"s{s}").over(earlier), F.lit(0)).alias(f"before{s}") for s in (0, 1)])
    inside = Window.partitionBy("name", "part").orderBy("rank")
    running = ranked.withColumns({f"sum{s}": F.sum(f"n{s}").over(inside) for s in (0, 1)}).join(parts, ["name", "part"]) \
        .withColumns({f"n{s}": F.col(f"sum{s}") + F.col(f"before{s}") for s in (0, 1)})
    numbers = running.groupBy("name").agg(F.max(gap).alias("drift"))
    return columns.drop("all0", "all1").join(texts.unionByName(numbers), "name", "left")


def feature_drift(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Per model feature, how open loans differ from the loans that the model learned from."""
    listings = read_listings(spark, folder)
    drift = column_drift(prepare(listings, cfg).train, open_loans(listings, cfg), feature_roles(listings.schema, cfg))
    return drift.select(F.col("name").alias("column_name"), "kind", F.col("null_left").alias("null_train"),
                        F.col("null_right").alias("null_open"), "drift")
