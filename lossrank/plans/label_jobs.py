"""Jobs over the loan book: cohort, labels, parsed dates and train/test splits.

Each job takes a session and the folder holding ``listings.parquet`` and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.functions.dates import parse_timestamp
from lossrank.operators import split as splits
from lossrank.operators.labels import labelled_cohort, resolved_cohort as cohort_rows
from lossrank.operators.labels import usable_rows as usable
from lossrank.operators.labels import with_listing_ts
from lossrank.plans.prepare import prepare
from lossrank.plans.reference_sql import LABELLED, SPLIT, with_ctes
from lossrank.sources.listings import read_listings


def resolved_cohort(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Loans with a final outcome (completed, charged off, defaulted), repeats kept."""
    return cohort_rows(read_listings(spark, folder), cfg).select("ListingKey", "ListingNumber", "LoanStatus")


def label_default(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """y_pd per resolved loan: 1 for charged off or defaulted, 0 for completed."""
    return labelled_cohort(read_listings(spark, folder), cfg).select("ListingNumber", "LoanStatus", "y_pd")


def label_exposure(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Exposure per resolved loan from the first exposure column the table has."""
    return labelled_cohort(read_listings(spark, folder), cfg).select("ListingNumber", "ead")


def label_lgd(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Loss-given-default label per resolved loan (missing exposures kept)."""
    return labelled_cohort(read_listings(spark, folder), cfg).select(
        "ListingNumber", "y_pd", "ead", "loss", "y_lgd")


def label_realized_loss(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Realised loss y_el per resolved loan that has an exposure."""
    return usable(read_listings(spark, folder), cfg).select("ListingNumber", "y_el")


def usable_rows(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Labelled resolved loans with an exposure: the input to splitting, fitting and scoring."""
    return usable(read_listings(spark, folder), cfg).select(
        "ListingNumber", "ListingKey", "y_pd", "ead", "loss", "y_lgd", "y_el")


def parse_listing_date(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Listing creation text parsed per row to a zone-less UTC timestamp."""
    df = read_listings(spark, folder)
    return df.select("ListingNumber", cfg.date_col, parse_timestamp(F.col(cfg.date_col)).alias("listing_ts"))


def _usable_dated(spark: SparkSession, folder: str, cfg: RankConfig) -> DataFrame:
    return with_listing_ts(usable(read_listings(spark, folder), cfg), cfg)


def time_cutoff(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """n_dated, the 0-based cutoff position and the exact cutoff listing time."""
    rows = _usable_dated(spark, folder, cfg)
    return splits.cutoff_frame(rows, splits.time_cutoff(rows, cfg))


def approx_time_cutoff(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """The cutoff from one approximate-percentile pass, for very large books."""
    rows = _usable_dated(spark, folder, cfg)
    return splits.cutoff_frame(rows, splits.approx_time_cutoff(rows, cfg))


def time_split(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Dated usable loans assigned to train (before the cutoff) or test."""
    prep = prepare(read_listings(spark, folder), cfg, columns=["ListingNumber"])
    return prep.split.select("ListingNumber", "listing_ts", "y_pd", "split")


def stratified_split(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """All usable loans split at random with the default share kept on both sides."""
    rows = usable(read_listings(spark, folder), cfg)
    return splits.stratified_split(rows, cfg).select("ListingNumber", "y_pd", "split")


def guarded_split(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Time split with the stratified fallback; ``method`` names the branch taken."""
    listings = read_listings(spark, folder)
    rows = with_listing_ts(usable(listings, cfg), cfg)
    result = splits.guarded_split(rows, cfg, has_date=cfg.date_col in listings.columns)
    return result.frame.select("ListingNumber", "y_pd", F.lit(result.method).alias("method"), "split")


def calibration_folds(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Three unshuffled stratified folds over the training loans."""
    prep = prepare(read_listings(spark, folder), cfg, columns=["ListingNumber", cfg.key_col])
    return splits.calibration_folds(prep.train, cfg).select("ListingNumber", "y_pd", "fold")


# DuckDB statements of what the jobs above return (used by the tests).
RESOLVED_COHORT_SQL = with_ctes(LABELLED, "SELECT ListingKey, ListingNumber, LoanStatus FROM resolved")
LABEL_DEFAULT_SQL = with_ctes(LABELLED, "SELECT ListingNumber, LoanStatus, y_pd FROM labelled")
LABEL_EXPOSURE_SQL = with_ctes(LABELLED, "SELECT ListingNumber, ead FROM labelled")
LABEL_LGD_SQL = with_ctes(LABELLED, "SELECT ListingNumber, y_pd, ead, loss, y_lgd FROM labelled")
LABEL_REALIZED_LOSS_SQL = with_ctes(LABELLED, "SELECT ListingNumber, y_el FROM usable")
USABLE_ROWS_SQL = with_ctes(LABELLED, "SELECT ListingNumber, ListingKey, y_pd, ead, loss, y_lgd, y_el FROM usable")
PARSE_LISTING_DATE_SQL = with_ctes(LABELLED, "SELECT ListingNumber, ListingCreationDate, listing_ts FROM base")
TIME_CUTOFF_SQL = with_ctes(SPLIT, "SELECT n_dated, position, cutoff FROM cut")
TIME_SPLIT_SQL = with_ctes(SPLIT, "SELECT ListingNumber, listing_ts, y_pd, split FROM split")
