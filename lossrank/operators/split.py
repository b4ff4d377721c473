"""Train/test splits: exact time cutoff, time split, stratified fallback, folds."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.functions.columns import col_of
from lossrank.functions.dates import ntz_literal, ntz_to_micros
from lossrank.operators.ordering import kth_values, rank_bands


@dataclass(frozen=True)
class Cutoff:
    """The time cutoff: ``n_dated`` rows, the 0-based ``position`` and its listing time."""

    n_dated: int
    position: int
    cutoff_micros: int | None

    def literal(self):
        return ntz_literal(self.cutoff_micros)


def cutoff_position(n_dated: int, test_size: float) -> int:
    """max(1, min(floor(n * (1 - test_size)), n - 1)) with the product in double precision."""
    return max(1, min(int(math.floor(n_dated * (1 - test_size))), n_dated - 1))


def dated(usable: DataFrame) -> DataFrame:
    return usable.where(F.col("listing_ts").isNotNull())


def time_cutoff(usable: DataFrame, cfg: RankConfig = DEFAULT) -> Cutoff:
    """Exact cutoff: the listing time at the cutoff position among dated rows.

    Found by histogram refinement over epoch microseconds, so no task ever
    holds more than a bounded slice of the dates.
    """
    micros = dated(usable).select(F.lit("ts").alias("name"), ntz_to_micros(F.col("listing_ts")).alias("v"))
    micros = micros.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = micros.count()
        pos = cutoff_position(n, cfg.test_size)
        if n < 2:
            return Cutoff(n, pos, None)
        value = kth_values(micros, {"ts": [pos]}).get(("ts", pos))
    finally:
        micros.unpersist()
    return Cutoff(n, pos, None if value is None else int(value))


def approx_time_cutoff(usable: DataFrame, cfg: RankConfig = DEFAULT, accuracy: int = 20_000) -> Cutoff:
    """Cutoff from one approximate-percentile pass; rank error about n / accuracy.

    ``n_dated`` stays exact.  The percentile is aimed at the middle of the
    wanted row so that small tables come out exact.
    """
    micros = dated(usable).select(ntz_to_micros(F.col("listing_ts")).alias("m"))
    n = micros.count()
    pos = cutoff_position(n, cfg.test_size)
    if n < 2:
        return Cutoff(n, pos, None)
    p = min(1.0, (pos + 0.5) / n)
    value = micros.agg(F.percentile_approx("m", p, accuracy).alias("q")).first()["q"]
    return Cutoff(n, pos, None if value is None else int(value))


def cutoff_frame(usable: DataFrame, cut: Cutoff) -> DataFrame:
    """The cutoff as a one-row table: n_dated, position, cutoff."""
    spark = usable.sparkSession
    return spark.range(1).select(F.lit(cut.n_dated).cast("bigint").alias("n_dated"),
                                 F.lit(cut.position).cast("bigint").alias("position"),
                                 cut.literal().alias("cutoff"))


def apply_time_split(usable: DataFrame, cut: Cutoff) -> DataFrame:
    """Dated rows with ``split``: 'train' before the cutoff, 'test' at or after it."""
    side = F.when(F.col("listing_ts") < cut.literal(), F.lit("train")).otherwise(F.lit("test"))
    return dated(usable).withColumn("split", side)


def time_split(usable: DataFrame, cfg: RankConfig = DEFAULT) -> tuple[DataFrame, Cutoff]:
    cut = time_cutoff(usable, cfg)
    if cut.cutoff_micros is None:
        raise ValueError("too few dated rows for a time split")
    return apply_time_split(usable, cut), cut


def stratified_quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ceil(n * test_size) in total, split by largest remainder."""
    n = sum(class_counts.values())
    total = int(math.ceil(n * test_size))
    exact = {c: total * m / n for c, m in class_counts.items()}
    quotas = {c: int(math.floor(v)) for c, v in exact.items()}
    left = total - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def row_hash(df: DataFrame, seed: int, columns: list[str]) -> F.Column:
    """A repeatable hash of a row's content; identical rows hash alike."""
    return F.xxhash64(F.lit(seed), *[col_of(c) for c in columns])


def stratified_split(usable: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """All rows with ``split``: a seeded split keeping each class's share in test.

    Members of the test side are the rows of lowest content hash within each
    class, so the split repeats run to run and does not depend on partitioning.
    """
    counts = {r["y_pd"]: r["count"] for r in usable.groupBy("y_pd").count().collect()}
    if not counts:
        return usable.withColumn("split", F.lit(None).cast("string"))
    if any(m < 2 for m in counts.values()):
        raise ValueError("a class has a single row; a stratified split is impossible")
    quotas = stratified_quotas(counts, cfg.test_size)
    # 53 bits of the hash are exact as a double.
    draw = F.pmod(row_hash(usable, cfg.seed, usable.columns), F.lit(1 << 53))
    return rank_bands(usable, "y_pd", draw, [], {c: [q] for c, q in quotas.items()}, "_band") \
        .withColumn("split", F.when(F.col("_band") == 0, F.lit("test")).otherwise(F.lit("train"))).drop("_band")


@dataclass(frozen=True)
class SplitResult:
    frame: DataFrame
    method: str
    cutoff: Cutoff | None


def guarded_split(usable: DataFrame, cfg: RankConfig = DEFAULT, has_date: bool = True) -> SplitResult:
    """Time split unless dates are absent or too few or a side is too small.

    The fallback splits all rows, undated ones included; on the time path
    undated rows get a NULL split.
    """
    if has_date:
        cut = time_cutoff(usable, cfg)
        if cut.n_dated >= cfg.min_dated_rows and cut.cutoff_micros is not None:
            sides = {r["split"]: r["count"] for r in apply_time_split(usable, cut).groupBy("split").count().collect()}
            if sides.get("train", 0) >= cfg.min_side_rows and sides.get("test", 0) >= cfg.min_side_rows:
                side = F.when(F.col("listing_ts").isNull(), F.lit(None).cast("string")) \
                    .when(F.col("listing_ts") < cut.literal(), F.lit("train")).otherwise(F.lit("test"))
                return SplitResult(usable.withColumn("split", side), "time", cut)
    return SplitResult(stratified_split(usable, cfg), "stratified", None)


def fold_sizes(m: int, folds: int) -> list[int]:
    """Consecutive block sizes that differ by at most one, larger blocks first."""
    base, rem = divmod(m, folds)
    return [base + (1 if i < rem else 0) for i in range(folds)]


def calibration_folds(train: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Train rows with ``fold``: within each class, rows in (listing_ts, key) order
    are cut into consecutive blocks 0, 1, 2 (unshuffled stratified folds)."""
    counts = {r["y_pd"]: r["count"] for r in train.groupBy("y_pd").count().collect()}
    cuts = {c: list(accumulate(fold_sizes(m, cfg.calibration_folds)))[:-1] for c, m in counts.items()}
    key = [col_of(cfg.key_col).asc()] if cfg.key_col in train.columns else []
    return rank_bands(train, "y_pd", ntz_to_micros(F.col("listing_ts")), [*key, row_hash(train, cfg.seed, train.columns).asc()], cuts, "fold")
