"""Feature preparation learned on the train side: roles, fills, vocabularies, layout.

All statistics come from train rows and are reused unchanged when scoring.
Modes and vocabularies come from one grouped count per (column, value), aggregated
map-side, so no column's values are ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossrank.config import DEFAULT, RankConfig
from lossrank.functions.columns import col_of, nan_to_null
from lossrank.operators.medians import exact_medians
from lossrank.operators.ordering import row_ranks
from lossrank.session import stored

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType, T.BooleanType)


def feature_roles(schema: T.StructType, cfg: RankConfig = DEFAULT) -> list[tuple[int, str, str]]:
    """(1-based schema position, name, kind) for every column that may be a feature.

    Excluded by exact name: identifiers, leakage names and prefixes, status,
    listing date, label columns and, unless asked for, snapshot fields.
    kind is 'numeric' for integer, floating and boolean columns, else 'categorical'.
    """
    excluded = set(cfg.id_cols) | set(cfg.leakage_exact) | set(cfg.label_cols)
    excluded |= {cfg.status_col, cfg.date_col, "listing_ts", "split"}
    if not cfg.include_snapshot:
        excluded |= set(cfg.snapshot_fields)
    out = []
    for pos, f in enumerate(schema.fields, start=1):
        if f.name in excluded or f.name.startswith(cfg.leakage_prefixes):
            continue
        kind = "numeric" if isinstance(f.dataType, NUMERIC_TYPES) else "categorical"
        out.append((pos, f.name, kind))
    return out


@dataclass
class FeatureSpec:
    """Fill values and the vector layout learned from train rows.

    Numbers come first, then each text feature's categories.  The categories
    themselves stay in a stored table: ``slots`` has their column ``name``,
    ``value`` and ``index`` in the layout.
    """

    numeric: list[str]
    medians: dict[str, float]
    categorical: list[str]
    first: dict[str, int]  # index of a text feature's first category
    fill: dict[str, int]  # index of the category that stands in for NULL
    size: int
    slots: DataFrame

    def ranges(self, columns: Iterable[str]) -> tuple[tuple[int, int], ...]:
        """The parts of the layout that hold these columns."""
        ends = [*[self.first[c] for c in self.categorical[1:]], self.size]
        spans = {c: (i, i + 1) for i, c in enumerate(self.numeric)} | {c: (self.first[c], end) for c, end in zip(self.categorical, ends)}
        return tuple(spans[c] for c in columns if c in spans)

    def numbers(self) -> list[Column]:
        """The numeric features as doubles, gaps filled with the train medians."""
        return [F.coalesce(nan_to_null(col_of(c)), F.lit(self.medians[c])) for c in self.numeric]


def approx_medians(train: DataFrame, columns: list[str], accuracy: int = 20_000) -> dict[str, float]:
    """One approximate-percentile pass per column batch; rank error about m / accuracy."""
    if not columns:
        return {}
    row = train.agg(*[F.percentile_approx(col_of(c).cast("double"), 0.5, accuracy).alias(f"c{i}")
                      for i, c in enumerate(columns)]).first()
    return {c: float(row[f"c{i}"]) for i, c in enumerate(columns) if row[f"c{i}"] is not None}


def category_counts(train: DataFrame, columns: list[str]) -> DataFrame:
    """(name, value, n) for every non-null train value of each text column."""
    long_df = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), col_of(c).cast("string").alias("value")) for c in columns])).alias("p")) \
        .select("p.name", "p.value").where(F.col("value").isNotNull())
    return long_df.groupBy("name", "value").agg(F.count("*").alias("n"))


def modes_from_counts(counts: DataFrame) -> DataFrame:
    """(name, value): the most frequent value per column, ties to the smallest value."""
    top = counts.groupBy("name").agg(F.max("n").alias("top"))
    return counts.join(top, "name").where(F.col("n") == F.col("top")).groupBy("name") \
        .agg(F.min("value").alias("value"))


def category_slots(counts: DataFrame) -> DataFrame:
    """Every category with its 0-based place ``slot`` in code-point order within its column.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    return row_ranks(counts, "name", [F.col("value")], "slot").withColumn("slot", F.col("slot").cast("int"))


def layout_table(train: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """(index, column_name, category) per slot of the feature vector, without a driver-held vocabulary."""
    roles = feature_roles(train.schema, cfg)
    filled = train.agg(*[F.count(F.when(~F.isnan(col_of(n).cast("double")), 1)).alias(f"c{i}") if k == "numeric"
                         else F.count(col_of(n)).alias(f"c{i}") for i, (_, n, k) in enumerate(roles)]).first()
    used = [(n, k) for i, (_, n, k) in enumerate(roles) if filled[f"c{i}"]]
    numeric = [n for n, k in used if k == "numeric"]
    categorical = [n for n, k in used if k != "numeric"]
    spark = train.sparkSession
    fixed = spark.createDataFrame([(i, c, None) for i, c in enumerate(numeric)], "index int, column_name string, category string")
    if not categorical:
        return fixed
    counts = category_counts(train, categorical)
    sizes = {r["name"]: r["count"] for r in counts.groupBy("name").count().collect()}
    offsets, at = [], len(numeric)
    for c in categorical:
        offsets.append((c, at))
        at += sizes[c]
    slots = category_slots(counts).join(F.broadcast(spark.createDataFrame(offsets, "name string, first int")), "name")
    return fixed.unionByName(slots.select((F.col("first") + F.col("slot")).cast("int").alias("index"),
                                          F.col("name").alias("column_name"), F.col("value").alias("category")))


def learn_features(train: DataFrame, cfg: RankConfig = DEFAULT) -> FeatureSpec:
    """Fill values and layout from train rows, which the caller should persist.

    Columns without a train value are dropped.  Per text column only the number of
    its categories and the place of its fill value reach the Spark driver.
    """
    roles = feature_roles(train.schema, cfg)
    medians = exact_medians(train, [n for _, n, k in roles if k == "numeric"])
    numeric = [n for _, n, k in roles if k == "numeric" and n in medians]
    text = [n for _, n, k in roles if k == "categorical"]
    ranked = category_slots(category_counts(train, text)) if text else train.sparkSession.createDataFrame(
        [], "name string, value string, n bigint, slot int")
    # One row per text column; of equally frequent values the first one fills gaps.
    known = {r["name"]: r for r in ranked.groupBy("name").agg(
        F.count("*").alias("size"), F.max_by("slot", F.struct("n", -F.col("slot"))).alias("fill")).collect()}
    categorical, first, size = [c for c in text if c in known], {}, len(numeric)
    for c in categorical:
        first[c], size = size, size + known[c]["size"]
    start = F.coalesce(*[F.when(F.col("name") == c, at) for c, at in first.items()], F.lit(0))
    slots = stored(ranked.select("name", "value", (start + F.col("slot")).cast("int").alias("index")), "category-slots")
    return FeatureSpec(numeric, medians, categorical, first, {c: first[c] + known[c]["fill"] for c in categorical}, size, slots)


def encode_rows(df: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """Rows as ``numbers`` and category ``slots`` (counted from the first category; -1 if unseen in train), plus ``keep``.

    Every text column is joined with its own categories: a short list is
    broadcast by the planner, a long one is shuffled.
    """
    texts = {c: f"_text{i}" for i, c in enumerate(spec.categorical)}
    rows = df.select(F.array(*spec.numbers()).cast("array<double>").alias("numbers"), *[col_of(c) for c in keep],
                     *[col_of(c).cast("string").alias(text) for c, text in texts.items()])
    found = []
    for c, text in texts.items():
        at = text.replace("text", "slot")
        rows = rows.join(spec.slots.where(F.col("name") == c).select(F.col("value").alias(text), F.col("index").alias(at)), text, "left")
        found.append(F.coalesce(F.when(F.col(text).isNull(), spec.fill[c]).otherwise(F.col(at)) - len(spec.numeric), F.lit(-1)))
    return rows.select("numbers", F.array(*found).cast("array<int>").alias("slots"), *[col_of(c) for c in keep])
