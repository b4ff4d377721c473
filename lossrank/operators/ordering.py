"""Exact order statistics, prefix sums and row ranks without a global window.

A window with no ``partitionBy`` sends every row to one task.  The helpers here
keep the work distributed and only bring bounded summaries to the Spark driver:

* ``kth_values`` finds exact order statistics by histogram refinement: each
  pass counts the rows in at most ``buckets`` value ranges per target (a
  map-side partial aggregate), narrows the range to the bucket that holds the
  wanted rank, and stops when the bucket holds one distinct value or few
  enough rows to list them.  Driver traffic per pass is bounded by
  ``targets x buckets`` rows whatever the table size.
* ``prefix_sums`` computes running sums over a table whose ordering values are
  unique (for example one row per distinct score): rows go to order-preserving
  buckets cut at literal boundaries, each bucket is summed, bucket offsets are
  broadcast (their number is bounded), and a window partitioned by bucket adds
  the running sum inside the bucket.
* ``rank_bands`` cuts each class at given ranks.  It looks up the values at the cuts
  and compares all rows with them, so only rows tied with a cut are sorted.
* ``row_ranks`` gives every row its exact 0-based rank within a class by a
  sort order.  Rows are range-partitioned on the class, the order columns and a
  unique row id (so even a key that holds a third of the rows is split across
  tasks), sorted inside partitions and checkpointed, after which a row's rank is
  its position in the partition plus the count of earlier partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrank.session import checkpoint_dir

DEFAULT_BUCKETS = 2048
# A range with at most this many rows is listed value by value in a last pass.
FINISH_ROWS = 50_000


def kth_values(long_df: DataFrame, targets: dict[str, list[int]],
               name_col: str = "name", value_col: str = "v",
               buckets: int = DEFAULT_BUCKETS) -> dict[tuple[str, int], float]:
    """Exact values at 0-based ascending ranks, per group of a long table.

    ``long_df`` holds one row per value: a group name and a non-null double.
    ``targets`` maps a group name to the ranks wanted in it.  Ranks out of
    range are skipped.  The caller should persist ``long_df``'s source, since
    it is scanned once per refinement pass.
    """
    spark = long_df.sparkSession
    data = long_df.select(F.col(name_col).alias("name"), F.col(value_col).cast("double").alias("v")) \
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    inf = float("inf")
    finite = F.when(F.abs("v") < inf, F.col("v"))
    names = list(targets)
    if not names:
        return {}
    stats = {r["name"]: r for r in data.where(F.col("name").isin(names)).groupBy("name")
             .agg(F.count("*").alias("n"), F.min(finite).alias("lo"), F.max(finite).alias("hi"),
                  F.count_if(F.col("v") == -inf).alias("below"), F.count_if(F.col("v") == inf).alias("above")).collect()}
    found: dict[tuple[str, int], float] = {}
    active = []
    for name in names:
        st = stats.get(name)
        if st is None:
            continue
        for rank in sorted(set(targets[name])):
            # Infinities are counted apart, so that every range has a finite width.
            if 0 <= rank < st["below"]:
                found[(name, rank)] = -inf
            elif st["n"] - st["above"] <= rank < st["n"]:
                found[(name, rank)] = inf
            elif 0 <= rank < st["n"]:
                active.append({"id": len(active), "name": name, "rank": rank, "want": rank - st["below"],
                               "lo": st["lo"], "hi": st["hi"], "n": st["n"] - st["below"] - st["above"]})
    while active:
        pending = []
        for t in active:
            if t["lo"] == t["hi"]:
                found[(t["name"], t["rank"])] = t["lo"]
            else:
                pending.append(t)
        if not pending:
            break
        small = [t for t in pending if t["n"] <= FINISH_ROWS]
        large = [t for t in pending if t["n"] > FINISH_ROWS]
        if small:
            _finish(spark, data, small, found)
        active = _refine(spark, data, large, buckets) if large else []
    return found


def _ranges(spark: SparkSession, targets: list[dict]) -> DataFrame:
    rows = [(t["id"], t["name"], float(t["lo"]), float(t["hi"])) for t in targets]
    return spark.createDataFrame(rows, "tid int, name string, lo double, hi double")


def _in_range(data: DataFrame, ranges: DataFrame) -> DataFrame:
    # The range table has one row per target, so broadcasting it is bounded.
    return data.join(F.broadcast(ranges), "name") \
        .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))


def _finish(spark: SparkSession, data: DataFrame, targets: list[dict], found: dict) -> None:
    counts = (_in_range(data, _ranges(spark, targets))
              .groupBy("tid", "v").agg(F.count("*").alias("c")).collect())
    by_target: dict[int, list] = {}
    for r in counts:
        by_target.setdefault(r["tid"], []).append((r["v"], r["c"]))
    for t in targets:
        cum = 0
        for v, c in sorted(by_target.get(t["id"], [])):
            cum += c
            if cum > t["want"]:
                found[(t["name"], t["rank"])] = v
                break


def _refine(spark: SparkSession, data: DataFrame, targets: list[dict], buckets: int) -> list[dict]:
    ranged = _in_range(data, _ranges(spark, targets))
    width = F.col("hi") / 2 - F.col("lo") / 2  # halves cannot overflow
    bucket = F.least(F.floor((F.col("v") / 2 - F.col("lo") / 2) / width * buckets), F.lit(buckets - 1))
    hist = (ranged.withColumn("b", bucket).groupBy("tid", "b")
            .agg(F.count("*").alias("c"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
            .collect())
    by_target: dict[int, list] = {}
    for r in hist:
        by_target.setdefault(r["tid"], []).append((r["b"], r["c"], r["bmin"], r["bmax"]))
    nxt = []
    for t in targets:
        cum = 0
        for _, c, bmin, bmax in sorted(by_target.get(t["id"], [])):
            if cum + c > t["want"]:
                nxt.append({**t, "want": t["want"] - cum, "lo": bmin, "hi": bmax, "n": c})
                break
            cum += c
    return nxt


def _boundaries(df: DataFrame, column: str, n_buckets: int) -> list[float]:
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.approxQuantile(column, probs, 1.0 / (4 * n_buckets))
    return sorted(set(cuts))


def with_bucket(df: DataFrame, column: str, boundaries: list[float], out_col: str) -> DataFrame:
    """Add the index of the literal boundary range each value falls in.

    MLlib's Bucketizer does a binary search in the JVM, so thousands of
    boundaries stay cheap.
    """
    if not boundaries:
        return df.withColumn(out_col, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    splits = [-float("inf"), *boundaries, float("inf")]
    return Bucketizer(splits=splits, inputCol=column, outputCol=out_col).transform(df) \
        .withColumn(out_col, F.col(out_col).cast("int"))


def prefix_sums(df: DataFrame, order_col: str, sum_cols: list[str], descending: bool = False,
                rows_per_bucket: int = 200_000, suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ``order_col`` order.

    ``order_col`` must be numeric and unique per row (aggregate first).  The
    result has every input column plus ``<col><suffix>`` for each summed column.
    """
    key = F.col(order_col).cast("double")
    if descending:
        key = -key
    keyed = df.withColumn("_ord", key)
    n = keyed.count()
    n_buckets = max(1, min(4096, math.ceil(n / rows_per_bucket)))
    cuts = _boundaries(keyed, "_ord", n_buckets)
    keyed = with_bucket(keyed, "_ord", cuts, "_bkt")
    totals = keyed.groupBy("_bkt").agg(*[F.sum(c).alias(c) for c in sum_cols]).collect()
    running = {c: 0 for c in sum_cols}
    offsets = []
    for row in sorted(totals, key=lambda r: r["_bkt"]):
        offsets.append((row["_bkt"], *[running[c] for c in sum_cols]))
        for c in sum_cols:
            running[c] += row[c] or 0
    schema = "_bkt int, " + ", ".join(f"`_off_{c}` double" for c in sum_cols)
    off_df = df.sparkSession.createDataFrame([(b, *[float(x) for x in xs]) for b, *xs in offsets], schema)
    w = Window.partitionBy("_bkt").orderBy("_ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = keyed.withColumn("_bkt", F.col("_bkt").cast("int")).join(F.broadcast(off_df), "_bkt")
    for c in sum_cols:
        out = out.withColumn(c + suffix, F.col(f"_off_{c}") + F.sum(c).over(w))
    return out.drop("_ord", "_bkt", *[f"_off_{c}" for c in sum_cols])


def row_ranks(df: DataFrame, class_col: str | None, order: list[Column], rank_col: str = "rank0",
              partitions: int | None = None) -> DataFrame:
    """Every row with its exact 0-based rank within its class by ``order``.

    Ties beyond ``order`` are broken by a unique row id, so identical rows get
    distinct, interchangeable ranks.  The sorted table is checkpointed to the
    shared checkpoint folder, which fixes the sampled range boundaries and cuts
    the lineage before positions are read.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cls = F.col(class_col) if class_col else F.lit(0)
    keyed = df.withColumn("_cls", cls).withColumn("_rid", F.monotonically_increasing_id())
    sort_keys = [F.col("_cls").asc_nulls_first(), *order, F.col("_rid").asc()]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(n_parts, *sort_keys).sortWithinPartitions(*sort_keys)
    ordered = ordered.checkpoint(eager=True)
    positioned = ordered.withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_pid", F.shiftright("_mid", 33)) \
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    summary = positioned.groupBy("_pid", "_cls").agg(F.count("*").alias("c"), F.min("_pos").alias("p0")).collect()
    running: dict = {}
    offsets = []
    for r in sorted(summary, key=lambda r: (r["_pid"], r["p0"])):
        before = running.get(r["_cls"], 0)
        offsets.append((r["_pid"], r["_cls"], r["p0"], before))
        running[r["_cls"]] = before + r["c"]
    cls_type = dict(positioned.dtypes)["_cls"]
    off_df = spark.createDataFrame(offsets, f"_pid bigint, _cls {cls_type}, _p0 bigint, _before bigint")
    out = positioned.join(F.broadcast(off_df), ["_pid", "_cls"])
    out = out.withColumn(rank_col, F.col("_pos") - F.col("_p0") + F.col("_before"))
    return out.drop("_cls", "_rid", "_mid", "_pid", "_pos", "_p0", "_before")


def rank_bands(df: DataFrame, class_col: str, value: Column, ties: list[Column], cuts: dict[int, list[int]], band_col: str) -> DataFrame:
    """Every row with its band: how many of its class's ``cuts`` lie at or below its 0-based rank.

    Rows rank by ``value`` (a double; NULL first), equal values by ``ties`` and identical
    rows in any order.
    """
    rows = df.withColumn("_value", F.coalesce(value.cast("double"), F.lit(float("-inf"))))
    name = F.col(class_col).cast("string")
    found = kth_values(rows.select(name.alias("name"), F.col("_value").alias("v")), {str(c): at for c, at in cuts.items()})
    # A cut behind the last row has no value; no row reaches it.
    edges = [(c, rank, found[str(c), rank]) for c, ranks in cuts.items() for rank in ranks if (str(c), rank) in found]
    at_edge = F.lit(False)
    for c, _, edge in edges:
        at_edge = at_edge | ((F.col(class_col) == c) & (F.col("_value") == edge))
    band = sum((F.when((F.col(class_col) == c) & (F.col("_value") > edge), 1).otherwise(0) for c, _, edge in edges), F.lit(0))
    clear = rows.where(~at_edge).withColumn(band_col, band.cast("int"))
    if not edges:
        return clear.drop("_value")
    below = rows.agg(*[F.count_if((F.col(class_col) == c) & (F.col("_value") < edge)) for c, _, edge in edges]).first()
    tied = row_ranks(rows.where(at_edge).withColumn("_tie", F.concat_ws(":", name, F.col("_value").cast("string"))), "_tie", ties, "_rank")
    passed = F.lit(0)
    for (c, rank, edge), before in zip(edges, below):
        beyond = (F.col("_value") > edge) | ((F.col("_value") == edge) & (F.col("_rank") + before >= rank))
        passed = passed + F.when((F.col(class_col) == c) & beyond, 1).otherwise(0)
    return clear.unionByName(tied.withColumn(band_col, passed.cast("int")).drop("_tie", "_rank")).drop("_value")
