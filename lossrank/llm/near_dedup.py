"""Near-duplicate detection with SuperMinHash signatures.

1. Every text becomes its set of distinct word shingles.  Texts with equal sets
   form a class, and one member of each class goes on.
2. A SuperMinHash signature gives each shingle one permutation of ranks over all
   positions, so the positions are correlated and estimate a similarity with less
   variance than independent hashes; ranks are tried in order and the search ends
   once no later rank can lower any position.
3. Bands of the signature bring similar classes together.  Classes that share a
   band are chained into groups, which hold all candidates.
4. Inside a group, links are confirmed on the full shingle sets.  Large groups are
   cut into blocks of bounded size.  What the blocks leave unconnected is compared
   only where it shares a band, so no link is lost and no text is sent to blocks that
   hold nothing like it.
5. Union-find over the confirmed links gives the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.llm.components import connected_components
from lossrank.llm.tables import ROW, keeps_columns, read_table, staged, text_or_empty, with_row
from lossrank.llm.words import hash_words, in_groups, mix, text_bytes
from lossrank.workers import ship_library

WORDS = 5
# Links need 100 * common shingles >= PERCENT * all shingles of the two texts.
PERCENT = 80
# A prime number of positions, so that each shingle's ranks are one step length around a circle.
POSITIONS, BANDS, BAND_ROWS = 181, 30, 6
# Shingles that one task compares at once.
BLOCK_SHINGLES = 2_000_000
# Small groups share tasks, each about so many times smaller than a block.
SHARES_PER_BLOCK = 16

_MULTIPLIERS = np.array([pow(0xBF58476D1CE4E5B9, i + 1, 1 << 64) for i in range(WORDS + 1)], np.uint64)


def shingle_sets(batch: pa.RecordBatch, column: str, words: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingles of each text; shorter texts have one shingle of all their words."""
    hashes, first = hash_words(*text_bytes(batch.column(column)), lower=True)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs += hashes[i:i + len(runs)] * _MULTIPLIERS[i]
    runs = mix(runs)
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= words:
            yield np.unique(runs[begin:end - words + 1])
        elif end > begin:
            short = hashes[begin:end] * _MULTIPLIERS[:end - begin]
            yield mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - begin))
        else:
            yield hashes[:0]


def super_min_hash(shingles: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """Signature of a non-empty set: per position, the lowest (rank, random bits) of any shingle.

    ``positions`` must be prime: a shingle visits position (start + rank * step)
    modulo ``positions``, which is a permutation, and any two positions get every
    pair of ranks equally often.
    """
    size = np.uint64(positions)
    start, step = shingles % size, mix(shingles) % (size - np.uint64(1)) + np.uint64(1)
    lowest = np.full(positions, np.iinfo(np.uint64).max, np.uint64)
    rank = 0
    while rank < positions and lowest.max() == np.iinfo(np.uint64).max:
        # Small sets try several ranks at once.
        ranks = np.arange(rank, min(positions, rank + max(1, 2048 // len(shingles))), dtype=np.uint64)[:, None]
        place = (start + ranks * step) % size
        bits = mix(shingles + ranks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(8)
        np.minimum.at(lowest, place.ravel().astype(np.intp), (bits | ranks << np.uint64(56)).ravel())
        rank += len(ranks)
    return lowest


def band_keys(signature: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS) -> np.ndarray:
    parts = mix(signature[:bands * rows]).reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys + parts[:, i])
    return keys


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in in_groups(whole, "text"):
            counts, prints, bands = [], [], []
            for shingles in shingle_sets(batch, "text"):
                counts.append(len(shingles))
                both = mix(shingles) if len(shingles) else shingles
                prints.append((shingles.sum(dtype=np.uint64).view(np.int64), both.sum(dtype=np.uint64).view(np.int64)))
                bands.append(band_keys(super_min_hash(shingles)).view(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array([int(p[0]) for p in prints], pa.int64()),
                 pa.array([int(p[1]) for p in prints], pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=[ROW, "n_shingles", "print_a", "print_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in in_groups(whole, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("class"), batch.column("candidate"),
                 pa.array([s.tobytes() for s in shingle_sets(batch, "text")], pa.binary())],
                names=["class", "candidate", "shingles"])


def confirmed_links(sets: list[np.ndarray], percent: int = PERCENT, pivots: list[int] | None = None,
                    parts: list[int] | None = None) -> list[tuple[int, int]]:
    """Links between sorted sets that leave no two linked sets unconnected.

    One set at a time is compared with all others.  Without ``pivots`` this ends
    when the sets not yet compared all hang together, since only pairs among them
    are untested.  With ``pivots`` exactly those are compared, and one link to each
    part of ``parts`` is enough.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    mark = np.zeros(codes.max() + 1, np.int32)
    label = np.arange(len(sets)) if parts is None else np.unique(parts, return_inverse=True)[1]
    waiting = np.ones(len(sets), bool)
    links, queue = [], list(pivots or [])
    while True:
        if pivots is None:
            names, counts = np.unique(label[waiting], return_counts=True)
            if len(names) < 2:
                return links
            pivot = int(np.flatnonzero(waiting & (label != names[counts.argmax()]))[0])
        elif queue:
            pivot = queue.pop()
        else:
            return links
        waiting[pivot] = False
        own = codes[starts[pivot]:starts[pivot] + sizes[pivot]]
        mark[own] = 1
        common = np.add.reduceat(mark[codes], starts)
        mark[own] = 0
        linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[pivot] - common))
        for part in np.setdiff1d(label[linked], [label[pivot]]):
            links.append((pivot, int(linked[label[linked] == part][0])))
        if pivots is None:
            label[np.isin(label, label[linked])] = label[pivot]


def _links_in_task(percent: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, members in group.groupby("candidate", sort=False):
            if len(members) > 1:
                sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
                ids = members["class"].to_numpy()
                asks = members["asks"].to_numpy()
                if asks.any():
                    pairs = confirmed_links(sets, percent, np.flatnonzero(asks).tolist(), members["part"].tolist())
                else:
                    pairs = confirmed_links(sets, percent)
                found += [(ids[a], ids[b]) for a, b in pairs]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return links


def _in_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Deal each group's sets to as many blocks as its size asks for, and small groups to shared tasks."""
    sized = sets.withColumn("size", F.octet_length("shingles") / 8)
    groups = sized.groupBy("candidate").agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("blocks"))
    placed = staged(sized.join(groups, "candidate").withColumn(
        "block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")), "shingle-sets")
    total = placed.where("blocks = 1").agg(F.sum("size")).first()[0] or 0
    shares = 1 + int(total * SHARES_PER_BLOCK / block_shingles)
    return placed.drop("size").withColumn(
        "share", F.when(F.col("blocks") > 1, F.col("candidate")).otherwise(F.pmod(F.xxhash64("candidate"), F.lit(shares))))


def _links_inside(placed: DataFrame, percent: int) -> DataFrame:
    """Links that each block finds among its own sets."""
    alone = placed.withColumn("asks", F.lit(False)).withColumn("part", F.lit(0))
    return staged(alone.groupBy(F.col("blocks") > 1, "share", "block").applyInPandas(_links_in_task(percent), "a long, b long"), "links")


def _with_parts(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``part``, the component that the links found so far give a set."""
    parts = connected_components(links).withColumnRenamed("node", "class")
    return sets.join(parts, "class", "left").withColumn("part", F.coalesce("component", "class")).drop("component")


def _confirm(sets: DataFrame, banded: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links ``a``, ``b`` between classes, from ``class``, ``candidate`` and ``shingles`` and the bands of each class."""
    placed = _in_blocks(sets, block_shingles)
    links = _links_inside(placed, percent)
    large = placed.where("blocks > 1").select("class", "shingles")
    if large.isEmpty():
        return links
    # Every pair that was not compared yet and may be linked shares a band whose sets still lie apart.
    parts = staged(_with_parts(large.select("class"), links), "parts")
    in_bands = banded.select(F.col("a").alias("class"), F.col("band").alias("candidate")).join(parts, "class")
    apart = in_bands.groupBy("candidate").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("candidate")
    again = in_bands.drop("part").join(apart, "candidate").distinct().join(large, "class")
    placed = _in_blocks(again.select("class", "candidate", "shingles"), block_shingles)
    links = staged(links.unionByName(_links_inside(placed, percent)), "links")
    large = placed.where("blocks > 1").drop("share")
    return links if large.isEmpty() else _links_across(large, links, percent)


def _links_across(large: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Add the links between blocks of the same band.

    First one member of each part that a block has found asks all other blocks, then all that still stand apart.
    """
    for representatives_only in (True, False):
        known = staged(_with_parts(large, links), "parts")
        counts = known.groupBy("candidate", "part").agg(F.count("*").alias("members"))
        main = counts.groupBy("candidate").agg(F.max(F.struct("members", "part")).alias("main"))
        if representatives_only:
            asking = known.where(F.col("class") == F.col("part"))
        else:
            asking = known.join(main, "candidate").where("part <> main.part").drop("main")
        places = asking.select("candidate", F.col("block").alias("from")).distinct()
        everywhere = asking.withColumn("from", F.col("block")).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asks", F.lit(True))
        asked = known.join(places, "candidate").withColumn("asks", F.lit(False))
        pairs = everywhere.unionByName(asked).groupBy("candidate", "block", "from")
        links = staged(links.unionByName(pairs.applyInPandas(_links_in_task(percent), "a long, b long")), "links")
    return links


def near_copies(rows: DataFrame, percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``__row``, ``n_shingles`` and ``component`` (a row id) from a stored table of ``__row`` and ``text``.

    Texts without words have no shingles and stay alone.
    """
    ship_library(rows.sparkSession)
    signed = staged(rows.select(ROW, "text").mapInArrow(
        _signed, f"{ROW} long, n_shingles long, print_a long, print_b long, bands array<long>"), "signatures")
    prints = ["n_shingles", "print_a", "print_b"]
    classes = signed.where("n_shingles > 0").groupBy(*prints).agg(F.min(ROW).alias("class"))
    members = staged(signed.drop("bands").join(classes, prints, "left")
                     .withColumn("class", F.coalesce("class", ROW)), "classes")

    ones = signed.join(members.where(F.col(ROW) == F.col("class")).select(ROW), ROW, "left_semi")
    banded = ones.select(F.col(ROW).alias("a"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = staged(connected_components(banded.join(shared, "band").select("a", "b"))
                        .select(F.col("node").alias("class"), F.col("component").alias("candidate")), "candidates")
    # The list of candidates grows with the table, so it is never broadcast.
    sets = (rows.select(F.col(ROW).alias("class"), "text").join(candidates.hint("merge"), "class")
            .select("class", "candidate", "text").mapInArrow(_sets, "class long, candidate long, shingles binary"))
    linked = connected_components(_confirm(sets, banded, percent, block_shingles))
    return (members.join(linked.withColumnRenamed("node", "class"), "class", "left")
            .select(ROW, "n_shingles", F.coalesce("component", "class").alias("component")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate component.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id``
    reachable over links) and ``kept`` (whether it is that document).  A missing
    or blank text has no shingles and is linked with nothing.  Two texts are linked
    when they share at least 85% of their shingles.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", text_or_empty().alias("text"))
    rows = staged(with_row(docs), "near-texts")
    found = rows.drop("text").join(near_copies(rows, percent=85), ROW)
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


@keeps_columns
def drop_near_copies(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, one row of each near-duplicate component: that with the smallest ``doc_id``.

    A missing ``doc_id`` is the largest; of rows that repeat it one stays.
    """
    rows = staged(with_row(docs), "near-rows")
    texts = rows.select(ROW, "doc_id", text_or_empty().alias("text"))
    found = texts.drop("text").join(near_copies(texts), ROW)
    keep = found.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("best")).select(F.col(f"best.{ROW}").alias(ROW))
    # The list of kept rows grows with the table, so it is never broadcast.
    return rows.join(keep.hint("merge"), ROW, "left_semi").drop(ROW)
