"""Sharding by weighted rendezvous hashing.

Every (record key, shard) pair has its own pseudo-random score and a record
lives in the shard with the lowest one.  The scores are exponential variates
divided by the shard's weight, so a shard receives records in proportion to its
weight.  Adding a shard only adds one score per record: a record either moves to
the new shard or stays, and no record moves between old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrank.llm.tables import read_table, staged, text_or_empty

SHARDS = 24
# Bytes that a record takes besides its text.
RECORD_BYTES = 8


def shard_scores(keys: list[Column], weights: list[float]) -> list[Column]:
    """One score per shard; the lowest wins.  Weights must be positive."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11)
        uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(-F.log(uniform) / F.lit(float(weight)))
    return scores


def rendezvous_shard(keys: list[Column], weights: list[float]) -> Column:
    """Index of the shard that holds a record; null keys hash like any other value."""
    scores = [F.struct(s.alias("score"), F.lit(i).alias("shard"))
              for i, s in enumerate(shard_scores(keys, weights))]
    return scores[0]["shard"] if len(scores) == 1 else F.least(*scores)["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in input order.

    Rows are counted per shard and input partition, the counts become offsets,
    and a row adds its position within its own partition.  No task ever holds
    more than one input partition's rows, however many a key or a shard has.
    """
    placed = staged(rows.withColumn("__part", F.spark_partition_id())
                    .withColumn("__pos", F.monotonically_increasing_id()), "shard-rows")
    earlier = Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(shard, "__part").agg(F.count("*").alias("__n"))
               .select(shard, "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    inside = Window.partitionBy(shard, "__part").orderBy("__pos")
    return (placed.withColumn("__rank", F.row_number().over(inside) - 1)
            .join(offsets, [shard, "__part"])
            .withColumn(slot, F.col("__before") + F.col("__rank"))
            .drop("__part", "__pos", "__before", "__rank"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 24 equal shards by its ``doc_id``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` (always ``key``: only the key and the number of shards decide),
    ``shard``, ``slot`` (gapless position in the shard) and ``grown_shard``, the
    shard under 25 shards.  A missing text counts as empty, a missing key is a
    key like any other, and repeated rows share a shard but not a slot.
    """
    text = text_or_empty()
    grown = rendezvous_shard([F.col("doc_id")], [1.0] * (SHARDS + 1))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard([F.col("doc_id")], [1.0] * SHARDS).alias("shard"),
        grown.alias("grown_shard"))
    return with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard",
                                   F.col("slot").cast("long").alias("slot"), "grown_shard")


def shard_sizes(spark: SparkSession, folder: str, most: int = 16) -> DataFrame:
    """Documents and text bytes of every shard while shards are added one by one, to see how even they stay.

    Returns ``n_shards``, ``shard``, ``rows`` and ``bytes``; an empty shard has 0 of both.
    A document's scores are computed once, since the first n of them place it among n shards.
    """
    scores = F.array(*[F.struct(s.alias("score"), F.lit(i).alias("shard"))
                       for i, s in enumerate(shard_scores([F.col("doc_id")], [1.0] * most))])
    counts = F.explode(F.sequence(F.lit(1), F.lit(most))).alias("n_shards")
    placed = read_table(spark, folder, "documents").select(F.octet_length(text_or_empty()).alias("size"), scores.alias("scores"))
    placed = placed.select("*", counts).select("n_shards", "size", F.array_min(F.slice("scores", F.lit(1), F.col("n_shards")))["shard"].alias("shard"))
    found = placed.groupBy("n_shards", "shard").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    every = spark.range(1).select(counts).select("n_shards", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias("shard"))
    return every.join(found, ["n_shards", "shard"], "left").select(
        "n_shards", "shard", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "bytes")])
