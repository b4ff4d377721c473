"""Exact de-duplication by deterministic block naming.

A text is cut into fixed-size blocks of bytes.  The distinct blocks of the whole
corpus are sorted and numbered, so each text becomes a row of integer names;
then adjacent names are paired and the distinct pairs are numbered in turn,
until one name is left.  Two texts end with the same name at the same level
exactly when they are equal: names are given to values, never to hashes.

Blocks are looked up by a hashed address so that texts cross the network once.
The address is checked: if two different blocks of the corpus share one, another
seed is taken.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.llm.tables import ROW, keeps_columns, read_table, staged, text_or_empty, with_row

BLOCK_BYTES = 4096


def block_address(block: Column, seed: int) -> Column:
    """128 address bits of a block."""
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _blocks(text: Column, block_bytes: int) -> Column:
    data = text.cast("binary")
    last = F.floor(F.greatest(F.octet_length(text) - 1, F.lit(0)) / block_bytes).cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)))


def _numbered(values: DataFrame) -> DataFrame:
    """Distinct rows with an integer name each, in sorted order within their partition."""
    return (values.distinct().sortWithinPartitions(*values.columns)
            .withColumn("name", F.monotonically_increasing_id()))


def name_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES, address=block_address) -> DataFrame:
    """The columns of ``docs`` without ``text``, plus ``__row``, ``level`` and ``name``.

    Rows with equal texts have equal level and name, all others differ.  ``text``
    must not be null; an empty text is one empty block.  ``__row`` is added where
    ``docs`` has none.
    """
    seed = 0
    while True:
        blocks = docs.select(F.explode(_blocks(F.col("text"), block_bytes)).alias("block"))
        names = staged(_numbered(blocks).select(address(F.col("block"), seed).alias("at"), "name"), "block-names")
        if names.groupBy("at").count().where("count > 1").isEmpty():
            break
        seed += 1
    keyed = docs if ROW in docs.columns else with_row(docs)
    rows = staged(keyed.withColumn("__at", F.transform(_blocks(F.col("text"), block_bytes),
                                                       lambda b: address(b, seed))).drop("text"), "addressed-texts")
    named = (rows.select(ROW, F.size("__at").alias("blocks"), F.posexplode("__at").alias("pos", "at"))
             .join(names, "at").select(ROW, "blocks", "pos", "name"))
    return rows.drop("__at").join(_pair_up(staged(named, "named-blocks")), ROW)


def _pair_up(named: DataFrame) -> DataFrame:
    """Name adjacent pairs, level by level, until every row has one name."""
    whole, level = [], 0
    while True:
        whole.append(named.where("blocks = 1").select(ROW, F.lit(level).alias("level"), "name"))
        parts = named.where("blocks > 1")
        if parts.isEmpty():
            break
        even = F.col("pos") % 2 == 0
        pairs = staged(
            parts.groupBy(ROW, F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"),
                          F.floor(F.col("pos") / 2).cast("int").alias("pos"))
            .agg(F.max(F.when(even, F.col("name"))).alias("left"),
                 F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")), "name-pairs")
        named = staged(pairs.join(_numbered(pairs.select("left", "right")), ["left", "right"])
                       .select(ROW, "blocks", "pos", "name"), "named-pairs")
        level += 1
    return reduce(DataFrame.unionByName, whole)


def copy_groups(named: DataFrame, key: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows named by ``name_texts``.

    The largest ``key`` of a group stays (a missing key is the smallest); among
    rows that repeat that key, one stays.
    """
    groups = named.groupBy("level", "name").agg(
        F.count("*").alias("group_size"), F.max(F.struct(F.col(key).alias("key"), F.col(ROW).alias("row"))).alias("best"))
    return (named.join(groups, ["level", "name"])
            .withColumn("keep_id", F.col("best.key")).withColumn("kept", F.col(ROW) == F.col("best.row"))
            .drop("level", "name", "best"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (largest ``doc_id`` with the same text),
    ``group_size``, ``kept`` and ``text_sha256``.  A missing text counts as empty.
    """
    text = text_or_empty()
    docs = read_table(spark, folder, "documents").select("doc_id", text.alias("text"),
                                                         F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    return (copy_groups(staged(name_texts(docs), "named-texts"), "doc_id")
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


@keeps_columns
def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, one row of each group of equal texts.

    Of equal texts the row with the largest ``doc_id`` stays; a missing text
    counts as empty.
    """
    rows = staged(with_row(docs), "dedup-rows")
    named = staged(name_texts(rows.select(ROW, "doc_id", text_or_empty().alias("text"))), "named-texts")
    # The list of kept rows grows with the table, so it is never broadcast.
    keep = copy_groups(named, "doc_id").where("kept").select(ROW).hint("merge")
    return rows.join(keep, ROW, "left_semi").drop(ROW)
