"""Resolved cohort and outcome labels: default flag, exposure, LGD, realised loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.functions.columns import col_of, nan_to_null
from lossrank.functions.dates import parse_timestamp

LABEL_COLUMNS = ("y_pd", "ead", "loss", "y_lgd", "y_el")


def require_column(df: DataFrame, name: str, what: str) -> None:
    if name not in df.columns:
        raise ValueError(f"{what} column {name!r} not found")


def resolved_cohort(df: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Rows whose status is exactly one of the resolved statuses (case and blanks matter)."""
    require_column(df, cfg.status_col, "status")
    return df.where(col_of(cfg.status_col).isin(*cfg.resolved_statuses))


def exposure_column(df: DataFrame, cfg: RankConfig = DEFAULT) -> str:
    """The first exposure column that exists in the table (a per-table choice, not per row)."""
    for name in cfg.exposure_cols:
        if name in df.columns:
            return name
    raise ValueError(f"no exposure column found among {cfg.exposure_cols}")


def add_labels(df: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Append y_pd, ead, loss, y_lgd and y_el to resolved rows.

    y_lgd is loss / ead clipped to [0, 1] for defaults, 0 when the loss is
    missing or ead is 0 or missing, and 0 for repaid loans; y_el = y_pd *
    y_lgd * ead.  A missing status or loss column, or no exposure column,
    fails the job.
    """
    require_column(df, cfg.status_col, "status")
    require_column(df, cfg.loss_col, "loss")
    ead_source = exposure_column(df, cfg)
    y_pd = F.when(col_of(cfg.status_col).isin(*cfg.bad_statuses), F.lit(1)).otherwise(F.lit(0))
    ead = nan_to_null(col_of(ead_source))
    loss = nan_to_null(col_of(cfg.loss_col))
    ratio = F.coalesce(F.try_divide(F.col("loss"), F.col("ead")), F.lit(0.0))
    clipped = F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))
    return (df.withColumn("y_pd", y_pd.cast("int"))
              .withColumn("ead", ead)
              .withColumn("loss", loss)
              .withColumn("y_lgd", F.when(F.col("y_pd") == 1, clipped).otherwise(F.lit(0.0)))
              .withColumn("y_el", F.col("y_pd") * F.col("y_lgd") * F.col("ead")))


def labelled_cohort(df: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Resolved rows with their labels; rows with a missing exposure are kept."""
    return add_labels(resolved_cohort(df, cfg), cfg)


def usable_rows(df: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Labelled resolved rows with an exposure value; zero and negative exposures stay."""
    # Testing the source column as well lets the scan skip rows without exposure.
    source = exposure_column(df, cfg)
    return labelled_cohort(df.where(col_of(source).isNotNull()), cfg).where(F.col("ead").isNotNull())


def with_listing_ts(df: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Append ``listing_ts``, the parsed listing date (NULL when absent or unparseable)."""
    if cfg.date_col not in df.columns:
        return df.withColumn("listing_ts", F.lit(None).cast("timestamp_ntz"))
    return df.withColumn("listing_ts", parse_timestamp(col_of(cfg.date_col)))
