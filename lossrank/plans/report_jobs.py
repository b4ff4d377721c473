"""Profiles and audits of the loan book and portfolio reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.functions.columns import col_of, grade_expr
from lossrank.operators.labels import resolved_cohort, usable_rows, with_listing_ts
from lossrank.operators.profile import (
    keyword_matches,
    missing_rates,
    non_null_counts,
    type_counts,
    value_counts,
)
from lossrank.operators.split import time_cutoff
from lossrank.plans.reference_sql import LABELLED, SPLIT, with_ctes
from lossrank.session import fresh_dir
from lossrank.sources.listings import read_listings

# The three fields the labels need, in report order.
LABEL_FIELDS = ("PlatformPrincipalBorrowed", "LoanOriginalAmount", "LP_NetPrincipalLoss")
# Statuses a loan-book row may carry, besides 'Past Due (<bucket>)'.
KNOWN_STATUSES = ("Completed", "Chargedoff", "Defaulted", "Current", "FinalPaymentInProgress", "Cancelled")
PAST_DUE_PATTERN = r"^Past Due \([^)]+\)$"


def _shape(raw: DataFrame, n_raw: int, n_cohort: int, cfg: RankConfig) -> list[tuple[str, int, int]]:
    """(stage, rows, columns) of the raw book, the cohort and both sides, from one scan for the latter."""
    times = with_listing_ts(usable_rows(raw, cfg), cfg).select("listing_ts").persist(StorageLevel.MEMORY_AND_DISK)
    cut = time_cutoff(times, cfg)
    n_train = times.where(F.col("listing_ts") < cut.literal()).count()
    times.unpersist()
    width = len(raw.columns)
    return [("raw", n_raw, width), ("cohort", n_cohort, width), ("train", n_train, width + 5),
            ("test", cut.n_dated - n_train if cut.cutoff_micros is not None else 0, width + 5)]


def profile_shape(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Row and column counts of the raw book, the resolved cohort and the train and test sides."""
    raw = read_listings(spark, folder)
    n_raw, n_cohort = raw.agg(F.count("*"), F.count_if(col_of(cfg.status_col).isin(*cfg.resolved_statuses))).first()
    return spark.createDataFrame(_shape(raw, n_raw, n_cohort, cfg), "stage string, n_rows bigint, n_cols int")


def profile_columns(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Columns whose names hint at status, loss, principal, balance, delinquency or dates."""
    raw = read_listings(spark, folder)
    matches = keyword_matches(raw.columns)
    counts = non_null_counts(raw, sorted({c for _, c in matches}))
    return spark.createDataFrame([(k, c, counts[c]) for k, c in matches],
                                 "keyword string, column_name string, non_null bigint")


def status_value_counts(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT, top: int = 30) -> DataFrame:
    """Status frequencies in the raw book, largest first; missing status is its own value."""
    counts = value_counts(read_listings(spark, folder), cfg.status_col, top)
    return counts.select("rank", cfg.status_col, F.col("n").cast("bigint"))


def listing_date_audit(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Share of listing dates missing or unparseable, and the parsed range."""
    rows = with_listing_ts(read_listings(spark, folder), cfg)
    return rows.agg(F.count("*").alias("n_rows"),
                    F.avg(F.col("listing_ts").isNull().cast("double")).alias("missing_rate"),
                    F.min("listing_ts").alias("min_ts"), F.max("listing_ts").alias("max_ts"))


def column_missingness(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT, top: int = 10) -> DataFrame:
    """The columns with the highest share of missing values."""
    rates = missing_rates(read_listings(spark, folder))
    order = [F.col("missing_rate").desc(), F.col("column_name").asc()]
    best = rates.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "column_name", "missing_rate")


def column_type_audit(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Counts of numeric (integer, floating) and other columns."""
    n_num, n_other = type_counts(read_listings(spark, folder).schema)
    return spark.createDataFrame([(n_num, n_other)], "n_numeric int, n_non_numeric int")


def label_field_coverage(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Whether each label input column exists and how often it is filled."""
    raw = read_listings(spark, folder)
    present = [f for f in LABEL_FIELDS if f in raw.columns]
    counts = non_null_counts(raw, present)
    rows = [(f, f in raw.columns, counts.get(f, 0)) for f in LABEL_FIELDS]
    return spark.createDataFrame(rows, "field string, present boolean, non_null bigint")


def loan_data_profile(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """The whole profile as (section, item, value) rows: shape, keyword columns,
    status counts, date audit, worst missingness, type counts and label fields.

    One scan counts the values of every column per status, which answers all but
    the sizes of the train and test sides; those take a second, narrow scan.
    """
    raw = read_listings(spark, folder)
    columns, top_statuses, top_missing = raw.columns, 30, 10
    per_status = with_listing_ts(raw, cfg).groupBy(col_of(cfg.status_col).alias("status")).agg(
        F.count("*").alias("n"), F.count("listing_ts").alias("dated"), F.min("listing_ts").alias("min_ts"),
        F.max("listing_ts").alias("max_ts"), *[F.count(col_of(c)).alias(f"c{i}") for i, c in enumerate(columns)]).persist()
    total = per_status.agg(
        F.sum("n").alias("n"), F.sum("dated").alias("dated"), F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"),
        F.sum(F.when(F.col("status").isin(*cfg.resolved_statuses), F.col("n"))).alias("cohort"),
        *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(columns))]).first()
    statuses = per_status.orderBy(F.desc("n"), F.asc_nulls_last("status")).select("status", "n").limit(top_statuses).collect()
    per_status.unpersist()
    n, filled = total["n"] or 0, {c: total[f"c{i}"] or 0 for i, c in enumerate(columns)}
    share = lambda known: 1.0 - known / n if n else None
    parts = [("shape", stage, f"{rows} rows x {width} columns") for stage, rows, width in _shape(raw, n, total["cohort"] or 0, cfg)]
    parts += [("keyword:" + keyword, c, str(filled[c])) for keyword, c in keyword_matches(columns)]
    parts += [("status_counts", str(r["status"]), str(r["n"])) for r in statuses]
    parts += [("date_audit", "missing_rate", str((n - total["dated"]) / n if n else None)),
              ("date_audit", "min_ts", str(total["min_ts"])), ("date_audit", "max_ts", str(total["max_ts"]))]
    worst = sorted(columns, key=lambda c: (-(share(filled[c]) or 0), c))[:top_missing]
    parts += [("missingness", c, str(share(filled[c]))) for c in worst]
    parts += [("types", kind, str(count)) for kind, count in zip(("numeric", "non_numeric"), type_counts(raw.schema))]
    parts += [("label_fields", f, f"present={f in filled} non_null={filled.get(f, 0)}") for f in LABEL_FIELDS]
    return spark.createDataFrame(parts, "section string, item string, value string")


def default_rate_by_vintage(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Default rate, exposure and realised loss by listing quarter and grade."""
    rows = with_listing_ts(usable_rows(read_listings(spark, folder), cfg), cfg).where(F.col("listing_ts").isNotNull())
    vintage = F.concat(F.year("listing_ts").cast("string"), F.lit("Q"), F.quarter("listing_ts").cast("string"))
    return rows.groupBy(vintage.alias("vintage"), grade_expr(rows, cfg.grade_cols).alias("grade")).agg(
        F.count("*").cast("bigint").alias("loans"),
        F.sum("y_pd").cast("bigint").alias("defaults"),
        (F.sum("y_pd") / F.count("*")).cast("double").alias("default_rate"),
        F.sum("ead").alias("exposure"),
        F.sum("y_el").alias("realised"))


def loss_by_state(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Loans, defaults and realised loss per borrower state, with each state's share."""
    rows = usable_rows(read_listings(spark, folder), cfg)
    total = rows.agg(F.sum("y_el").alias("t")).first()["t"] or 0.0
    share = F.col("realised") / F.lit(total) if total > 0 else F.lit(None).cast("double")
    return rows.groupBy("BorrowerState").agg(
        F.count("*").cast("bigint").alias("loans"),
        F.sum("y_pd").cast("bigint").alias("defaults"),
        F.sum("y_el").alias("realised")).withColumn("share", share.cast("double"))


def duplicate_listing_audit(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Listing keys that occur more than once, how many copies and distinct versions.

    Repeated keys are found with a map-side-combined count; only their rows are
    then grouped by the whole row, so a hot key is still counted in parallel.
    """
    raw = read_listings(spark, folder)
    key = cfg.key_col
    repeated = raw.groupBy(key).count().where(F.col("count") > 1).select(key)
    rows = raw.join(repeated, key, "left_semi")
    others = [c for c in raw.columns if c != key]
    versions = rows.groupBy(key, *[col_of(c) for c in others]).agg(F.count("*").alias("c"))
    return versions.groupBy(key).agg(F.sum("c").cast("bigint").alias("copies"),
                                     F.count("*").cast("bigint").alias("distinct_rows")) \
        .withColumn("conflicting", F.col("distinct_rows") > 1)


def validation_reasons(listings: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Every row with ``reasons``: an array of (reason, raw_value) it fails on."""
    rows = with_listing_ts(listings, cfg)
    status = col_of(cfg.status_col)
    resolved = status.isin(*cfg.resolved_statuses)
    exposure = cfg.exposure_cols[0]
    checks = [
        ("status", status.isNull() | ~(status.isin(*KNOWN_STATUSES) | status.rlike(PAST_DUE_PATTERN)), status),
        ("exposure", resolved & col_of(exposure).isNull(), col_of(exposure).cast("string")),
        ("date", F.col("listing_ts").isNull(), col_of(cfg.date_col).cast("string")),
        ("loss", resolved & col_of(cfg.loss_col).isNull(), col_of(cfg.loss_col).cast("string")),
    ]
    items = [F.when(cond, F.struct(F.lit(name).alias("reason"), raw.alias("raw_value"))) for name, cond, raw in checks]
    return rows.withColumn("reasons", F.filter(F.array(*items), lambda x: x.isNotNull()))


def listing_validation(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT,
                       out_dir: str | None = None) -> DataFrame:
    """Quarantine rows the ranking cannot use, one row per (row, reason).

    Failing rows go to ``<out_dir>/quarantine`` with their reasons; rows with
    no reason go unchanged to ``<out_dir>/clean``.
    """
    out_dir = out_dir or fresh_dir(spark, "listing_validation")
    listings = read_listings(spark, folder)
    checked = validation_reasons(listings, cfg)
    checked.where(F.size("reasons") == 0).select(*listings.columns) \
        .write.mode("overwrite").parquet(out_dir.rstrip("/") + "/clean")
    quarantine = checked.where(F.size("reasons") > 0).select(*listings.columns, "reasons")
    quarantine.write.mode("overwrite").parquet(out_dir.rstrip("/") + "/quarantine")
    stored = spark.read.parquet(out_dir.rstrip("/") + "/quarantine")
    return stored.select("ListingNumber", "ListingKey", F.explode("reasons").alias("r")) \
        .select("ListingNumber", "ListingKey", "r.reason", "r.raw_value")


def exposure_fallback_audit(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Per resolved status: rows kept and dropped by the per-table exposure choice,
    and how many dropped rows have an original amount."""
    rows = resolved_cohort(read_listings(spark, folder), cfg)
    pref, amount = col_of(cfg.exposure_cols[0]), col_of("LoanOriginalAmount")
    dropped = pref.isNull()
    return rows.groupBy(cfg.status_col).agg(
        F.count("*").cast("bigint").alias("resolved"),
        F.count(pref).cast("bigint").alias("kept"),
        F.sum(dropped.cast("int")).cast("bigint").alias("dropped"),
        F.sum((dropped & amount.isNotNull()).cast("int")).cast("bigint").alias("dropped_with_amount"),
        F.coalesce(F.sum(F.when(dropped, amount)), F.lit(0)).cast("bigint").alias("dropped_amount"))


# DuckDB statements of what the jobs above return (used by the tests).
STATUS_VALUE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, LoanStatus ASC NULLS LAST) AS INTEGER) AS rank, LoanStatus, n
FROM (SELECT LoanStatus, count(*) AS n FROM listings GROUP BY LoanStatus)
QUALIFY rank <= 30"""
LISTING_DATE_AUDIT_SQL = with_ctes(LABELLED, """
SELECT count(*) AS n_rows, avg(CASE WHEN listing_ts IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate,
       min(listing_ts) AS min_ts, max(listing_ts) AS max_ts FROM base""")
DEFAULT_RATE_BY_VINTAGE_SQL = with_ctes(LABELLED, """
SELECT CAST(year(listing_ts) AS VARCHAR) || 'Q' || CAST(quarter(listing_ts) AS VARCHAR) AS vintage,
       coalesce(PlatformRating, CreditGrade, 'NONE') AS grade, count(*) AS loans, CAST(sum(y_pd) AS BIGINT) AS defaults,
       sum(y_pd) / count(*) AS default_rate, sum(ead) AS exposure, sum(y_el) AS realised
FROM usable WHERE listing_ts IS NOT NULL GROUP BY 1, 2""")
LOSS_BY_STATE_SQL = with_ctes(LABELLED, """
SELECT BorrowerState, count(*) AS loans, CAST(sum(y_pd) AS BIGINT) AS defaults, sum(y_el) AS realised,
       CASE WHEN (SELECT sum(y_el) FROM usable) > 0 THEN sum(y_el) / (SELECT sum(y_el) FROM usable) END AS share
FROM usable GROUP BY BorrowerState""")
DUPLICATE_LISTING_AUDIT_SQL = """
SELECT ListingKey, count(*) AS copies, count(DISTINCT listings) AS distinct_rows,
       count(DISTINCT listings) > 1 AS conflicting
FROM listings GROUP BY ListingKey HAVING count(*) > 1"""
EXPOSURE_FALLBACK_AUDIT_SQL = """
SELECT LoanStatus, count(*) AS resolved, count(PlatformPrincipalBorrowed) AS kept,
       CAST(sum(CASE WHEN PlatformPrincipalBorrowed IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS dropped,
       CAST(sum(CASE WHEN PlatformPrincipalBorrowed IS NULL AND LoanOriginalAmount IS NOT NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS dropped_with_amount,
       CAST(coalesce(sum(CASE WHEN PlatformPrincipalBorrowed IS NULL THEN LoanOriginalAmount END), 0) AS BIGINT)
         AS dropped_amount
FROM listings WHERE LoanStatus IN ('Completed', 'Chargedoff', 'Defaulted') GROUP BY LoanStatus"""
LISTING_VALIDATION_SQL = with_ctes(LABELLED, r"""
SELECT ListingNumber, ListingKey, 'status' AS reason, LoanStatus AS raw_value FROM base
WHERE LoanStatus IS NULL OR NOT (LoanStatus IN ('Completed', 'Chargedoff', 'Defaulted', 'Current',
      'FinalPaymentInProgress', 'Cancelled') OR regexp_full_match(LoanStatus, 'Past Due \([^)]+\)'))
UNION ALL
SELECT ListingNumber, ListingKey, 'exposure', CAST(PlatformPrincipalBorrowed AS VARCHAR) FROM resolved
WHERE PlatformPrincipalBorrowed IS NULL
UNION ALL
SELECT ListingNumber, ListingKey, 'date', ListingCreationDate FROM base WHERE listing_ts IS NULL
UNION ALL
SELECT ListingNumber, ListingKey, 'loss', CAST(LP_NetPrincipalLoss AS VARCHAR) FROM resolved
WHERE LP_NetPrincipalLoss IS NULL""")
PROFILE_SHAPE_SQL = with_ctes(SPLIT, """
SELECT 'raw' AS stage, (SELECT count(*) FROM listings) AS n_rows, 44 AS n_cols
UNION ALL SELECT 'cohort', (SELECT count(*) FROM resolved), 44
UNION ALL SELECT 'train', (SELECT count(*) FROM train), 49
UNION ALL SELECT 'test', (SELECT count(*) FROM test), 49""")
LABEL_FIELD_COVERAGE_SQL = """
SELECT 'PlatformPrincipalBorrowed' AS field, true AS present, count(PlatformPrincipalBorrowed) AS non_null FROM listings
UNION ALL SELECT 'LoanOriginalAmount', true, count(LoanOriginalAmount) FROM listings
UNION ALL SELECT 'LP_NetPrincipalLoss', true, count(LP_NetPrincipalLoss) FROM listings"""
