"""Mixing sources to target weights with exact block quotas.

Every source's documents are dealt into blocks of about equal word counts.  A
source's target decides how many whole passes over its blocks the mix takes and
which blocks, in a permuted order, a last partial pass adds; the block at the
cut is taken document by document.  Then all documents that still fit are added,
and one closing document fills what is left.

The drawn blocks are then split among the output shards by a tree.  At each node
the draws are put in random order and the first part goes left, which samples
the multivariate hypergeometric counts of the sources exactly: every shard gets
its exact share of draws, no draw is in two shards, and sources spread evenly.
Inside a shard, documents are read in the order of a random key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrank.llm.tables import ROW, keeps_columns, read_table, staged, text_or_empty, with_row

WORD = r"[^\x20\x09-\x0D]+"
# Blocks that the whole corpus is dealt into; a source gets its share, one at least.
BLOCKS = 8192
MAX_PASSES = 3
SHARDS = 16
# Rows of an output part, about, once there are more than 64 parts to a shard.
ROWS_PER_PART = 160_000
# Documents of a source that are tried at once for what is left after the cut.
TRIED = 512


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def mix_targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share the size of all sources by weight.  None exceeds
    ``max_passes`` times its source; what is above goes to the others by weight.
    With sources in order of size per weight, the capped ones come first, and
    one running sum finds the level that all others share.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    capped = F.col("cap") < F.col("level") * F.col("weight")
    return (sources.withColumn("cap", F.col("source_size") * F.lit(float(max_passes)))
            .withColumn("level", left / F.sum("weight").over(after))
            .withColumn("level", F.when(~capped, F.col("level")))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .drop("cap", "level"))


def draw_blocks(rows: DataFrame, sources: DataFrame, blocks: int = BLOCKS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Which documents the mix takes: (documents with ``block`` and ``passes``, draws of blocks).

    ``rows`` has ``__row``, ``doc_id``, ``source`` and ``size``; ``sources`` has one row per
    source with ``source_size`` and ``target``.
    """
    total = F.sum("source_size").over(Window.partitionBy())
    per_source = (sources.withColumn("blocks", F.greatest(F.lit(1), F.ceil(
        F.col("source_size") * blocks / F.greatest(total, F.lit(1)))).cast("long"))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0).cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    per_source = per_source.select(F.col("source").alias("__of"), "source_size", "target", "whole", "rest", "blocks")
    key = F.xxhash64("doc_id", "size", F.lit(seed))
    dealt = staged(rows.join(per_source, F.col("source").eqNullSafe(F.col("__of"))).select(
        rows["*"], "source_size", "target", "whole", "rest",
        key.alias("key"), F.pmod(F.xxhash64(key, F.lit(1)), F.col("blocks")).alias("block")), "dealt-documents")

    permuted = Window.partitionBy("source").orderBy(F.xxhash64("block", "source", F.lit(seed)), "block")
    taken_before = F.coalesce(F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = staged(dealt.groupBy("source", "block", "whole", "rest").agg(F.sum("size").alias("words"))
                  .withColumn("gap", F.col("rest") - taken_before)
                  .select(F.col("source").alias("__of"), F.col("block").alias("__block"), "gap", F.when(F.col("gap") <= 0, 0)
                          .when(F.col("words") <= F.col("gap"), 2).otherwise(1).alias("part")), "block-cuts")

    on_block = F.col("source").eqNullSafe(F.col("__of")) & (F.col("block") == F.col("__block"))
    marked = dealt.join(cuts, on_block).drop("__of", "__block")
    # Only blocks at a source's cut are read document by document.
    inside = Window.partitionBy("source", "block").orderBy("key", ROW)
    at_cut = (marked.where("part = 1")
              .withColumn("sum", F.sum("size").over(inside))
              .withColumn("extra", (F.col("sum") <= F.col("gap")).cast("int")))
    chosen = staged(marked.where("part <> 1").withColumn("extra", (F.col("part") == 2).cast("int"))
                    .drop("gap").unionByName(at_cut.drop("gap", "sum")), "chosen-documents")
    fitting = _fitting_documents(chosen)
    chosen = staged(chosen.join(fitting, ROW, "left").withColumn("extra", F.col("extra") + F.coalesce("fits", F.lit(0)))
                    .drop("fits"), "filled-documents")
    closing = _closing_documents(chosen)
    final = (chosen.join(closing, ROW, "left")
             .withColumn("passes", F.col("whole") + F.col("extra") + F.coalesce("closes", F.lit(0)))
             .drop("whole", "rest", "extra", "closes", "part"))
    final = staged(final, "mixed-documents")
    draws = (final.groupBy("source", "block").agg(F.max("passes").alias("passes")).where("passes > 0")
             .select("source", "block", F.explode(F.sequence(F.lit(1), "passes")).alias("pass")))
    return final, draws


def _shortfall(chosen: DataFrame) -> DataFrame:
    """Words that each source (``__of``) still lacks."""
    return (chosen.groupBy("source", "rest").agg(F.sum(F.col("size") * F.col("extra")).alias("words"))
            .select(F.col("source").alias("__of"), (F.col("rest") - F.col("words")).alias("short")))


def _fitting_documents(chosen: DataFrame, tried: int = TRIED) -> DataFrame:
    """Untaken documents that fit into what their source lacks, each added in the order of the keys."""
    left = chosen.where("extra = 0 AND size > 0").select("source", "size", F.struct("key", ROW).alias("at"))
    state = _shortfall(chosen).withColumn("last", F.lit(None).cast(left.schema["at"].dataType))
    found = []
    while True:
        # What was passed over did not fit, and the gap only shrinks, so the search goes on behind it.
        fits = (left.join(state, F.col("source").eqNullSafe(F.col("__of")))
                .where((F.col("size") <= F.col("short")) & (F.col("last").isNull() | (F.col("at") > F.col("last")))))
        first = fits.withColumn("n", F.row_number().over(Window.partitionBy("source").orderBy("at"))).where(F.col("n") <= tried)
        start = F.struct(F.col("short").alias("short"), F.array().cast("array<bigint>").alias("rows"))
        added = F.aggregate("docs", start, lambda so_far, doc: F.when(
            doc["size"] <= so_far["short"],
            F.struct((so_far["short"] - doc["size"]).alias("short"),
                     F.concat(so_far["rows"], F.array(doc["at"][ROW])).alias("rows"))).otherwise(so_far))
        step = staged(first.groupBy("source", "short").agg(F.array_sort(F.collect_list(F.struct("at", "size"))).alias("docs"))
                      .select(F.col("source").alias("__of"), added.alias("added"), F.element_at("docs", -1)["at"].alias("last"))
                      .select("__of", "added.short", "last", "added.rows"), "fitting-documents")
        found.append(step.select(F.explode("rows").alias(ROW), F.lit(1).alias("fits")))
        if step.isEmpty():
            return reduce(DataFrame.unionByName, found)
        state = step.drop("rows")


def _closing_documents(chosen: DataFrame) -> DataFrame:
    """Per source, the untaken document that brings the taken words nearest to the target."""
    short = _shortfall(chosen)
    left = chosen.where("extra = 0 AND size > 0")
    off = F.abs(F.col("size") - F.col("short"))
    return (left.join(short, F.col("source").eqNullSafe(F.col("__of"))).where(off < F.col("short"))
            .groupBy("source").agg(F.min(F.struct(off.alias("off"), "key", ROW)).alias("best"))
            .select(F.col(f"best.{ROW}").alias(ROW), F.lit(1).alias("closes")))


def split_among_shards(draws: DataFrame, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """Add ``shard`` to the draws: each shard gets an equal number, at most one apart per level.

    A node of the tree stands for the shards from ``shard`` to ``last``.  The number of
    draws is bounded by the block count and the number of passes, not by the documents.
    """
    nodes = draws.withColumn("shard", F.lit(0)).withColumn("last", F.lit(shards - 1))
    width = 1
    while width < shards:
        node = Window.partitionBy("shard", "last")
        rank = F.row_number().over(node.orderBy(F.xxhash64("source", "block", "pass", "last", F.lit(seed)),
                                                "source", "block", "pass"))
        size = F.col("last") - F.col("shard") + 1
        middle = F.col("shard") + F.floor(size / 2).cast("int")
        left = rank <= F.round(F.count("*").over(node) * F.floor(size / 2) / size)
        nodes = (nodes.withColumn("__left", left).withColumn("__middle", middle)
                 .withColumn("shard", F.when(F.col("__left") | (size == 1), F.col("shard")).otherwise(F.col("__middle")))
                 .withColumn("last", F.when(F.col("__left") & (F.col("__middle") > F.col("shard")), F.col("__middle") - 1)
                             .otherwise(F.col("last"))).drop("__left", "__middle"))
        width *= 2
    return nodes.drop("last")


def mix_rows(rows: DataFrame, weigh=cyclic_weights) -> tuple[DataFrame, DataFrame]:
    """Mix documents given as ``__row``, ``doc_id``, ``source`` and ``size``.

    ``weigh`` adds ``weight`` to a table with one row per source.  Returns the
    documents with the number of times each is taken (``passes``) and the draws of
    blocks with their output ``shard``.
    """
    sources = staged(weigh(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "source-sizes")
    documents, draws = draw_blocks(rows, mix_targets(sources))
    return documents, split_among_shards(draws)


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select(ROW, "doc_id", F.col("source").cast("string").alias("source"),
                       word_count(text_or_empty()).alias("size"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, sources weighing 1, 2, 3, 1, ...

    Returns ``doc_id``, ``size`` (words; none for a missing text), ``source_size``
    and ``target`` of the document's source, ``taken`` (words taken, repeats
    counted; 0 for documents left out) and ``shards`` (the output shard of each
    repeat).  A missing source is a source of its own.  Reruns draw the same
    documents.
    """
    rows = staged(_sized(with_row(read_table(spark, folder, "documents"))), "sized-documents")
    documents, draws = mix_rows(rows)
    homes = draws.groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("homes"))
    homes = homes.select(F.col("source").alias("__of"), F.col("block").alias("__block"), "homes")
    on_block = F.col("source").eqNullSafe(F.col("__of")) & (F.col("block") == F.col("__block"))
    shards = F.slice(F.coalesce(F.col("homes.shard"), F.array().cast("array<int>")), 1, F.col("passes"))
    return documents.join(homes, on_block, "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).cast("long").alias("taken"),
        shards.alias("shards"))


@keeps_columns
def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per time that a document is taken.

    Rows are dealt to the output shards and lie in random order inside each, so
    the written files can be read front to back.  A missing text has no words and is
    taken once; repeated rows count one by one.
    """
    kept = staged(with_row(docs), "mix-rows")
    documents, draws = mix_rows(staged(_sized(kept), "sized-documents"))
    draws = draws.select(F.col("source").alias("__of"), F.col("block").alias("__block"), "pass", "shard")
    on_block = (F.col("source").eqNullSafe(F.col("__of")) & (F.col("block") == F.col("__block"))
                & (F.col("pass") <= F.col("passes")))
    homes = documents.join(draws, on_block).select(
        F.col(ROW).alias("__taken"), F.col("shard").alias("__shard"), F.xxhash64("key", "pass").alias("__order"))
    parts = max(64, kept.count() // ROWS_PER_PART)
    # The list of taken rows grows with the table, so it is never broadcast.
    return (kept.join(homes.hint("merge"), F.col(ROW) == F.col("__taken"))
            .repartition("__shard", F.pmod("__order", F.lit(parts))).sortWithinPartitions("__shard", "__order")
            .drop(ROW, "__taken", "__shard", "__order"))
