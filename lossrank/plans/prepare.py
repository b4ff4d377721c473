"""Shared preparation: labelled usable rows, the time cutoff and the two sides."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.operators.labels import usable_rows, with_listing_ts
from lossrank.operators.split import Cutoff, apply_time_split, time_cutoff


@dataclass
class Prepared:
    """Usable rows with ``listing_ts``, the cutoff, and the dated rows with ``split``."""

    usable: DataFrame
    cutoff: Cutoff
    split: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


def prepare(listings: DataFrame, cfg: RankConfig = DEFAULT, columns: list[str] | None = None,
            persist: bool = True) -> Prepared:
    """Label, keep usable rows, parse dates and cut at the exact time cutoff.

    ``columns`` narrows the loan book before labelling (the label inputs are
    always kept), so cached data holds only what the job reads.
    """
    if columns is not None:
        needed = [cfg.status_col, cfg.loss_col, cfg.date_col, *cfg.exposure_cols, *columns]
        keep = [c for c in listings.columns if c in set(needed)]
        listings = listings.select(*keep)
    usable = with_listing_ts(usable_rows(listings, cfg), cfg)
    if persist:
        usable = usable.persist(StorageLevel.MEMORY_AND_DISK)
    cut = time_cutoff(usable, cfg)
    if cut.cutoff_micros is None:
        raise ValueError("too few dated rows for a time split")
    return Prepared(usable, cut, apply_time_split(usable, cut))
