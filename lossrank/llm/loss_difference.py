"""Scoring texts by the difference of two language models' losses.

One model stands for the target (documents labelled good), one for the background
(all documents).  Both are interpolated models of runs of up to three words over one
vocabulary, the words of all documents.  A document that the target model predicts
better than the background model reads like the target.  A document's own words are
taken out of both models before it is scored, or a target document would be
predicted well just because the smaller model remembers it.

The n-gram table grows with the corpus and is never sent whole to a machine.
Texts are packed into chunks of bounded size where they lie.  Each chunk counts its
n-grams and sends the sorted keys, cut into key ranges, to be added up over all
chunks; the totals come back in the same order, so they need no keys.  N-grams of
one length are added up at a time, which keeps the keys on disk few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.llm.tables import read_table, staged, text_or_empty
from lossrank.llm.words import hash_words, in_groups, mix, text_bytes
from lossrank.workers import ship_library

ORDER = 3
# Share of the next shorter context in a word's chance.
SHORTER = 0.5
# Share of the chances that all words of the vocabulary and one unknown word have in equal parts.
UNKNOWN = 0.1
CHUNK_BYTES = 8 << 20
# Text per key range, in chunks.
RANGE_CHUNKS = 4

_BEGIN = np.uint64(0x9E3779B97F4A7C15)
_CHUNKS = "chunk long, bytes long, texts binary"
_PARTS = "chunk long, range long, n long, keys binary, target binary, background binary"
_TOTALS = "chunk long, range long, n long, target binary, background binary, words long, target_words long, all_words long"


def text_grams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the 1, 2 and 3 words that end at each word (one row per length), and where each text starts and the last ends.

    A mark stands before the first word of each text.  Only keys of single words are odd.
    """
    hashes, first = hash_words(*text_bytes(batch.column("text")))
    starts = first + np.arange(len(first))
    words = np.insert(hashes, first[:-1], _BEGIN)
    grams = np.empty((ORDER, len(words)), np.uint64)
    grams[0] = words | np.uint64(1)
    grams[0, starts[:-1]] = _BEGIN & ~np.uint64(1)
    for k in range(1, ORDER):
        before = np.zeros(len(words), np.uint64)
        before[1:] = grams[k - 1, :-1]
        before[starts[:-1]] = 0
        grams[k] = mix(mix(before + np.uint64(k)) + words) & ~np.uint64(1)
    return grams, starts


def _packed(values: np.ndarray) -> bytes:
    """Integers with their first bytes together, then their second bytes and so on, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _pack(limit: int):
    """All rows of a task in chunks of up to ``limit`` bytes of text (one row at least), compressed."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, held = TaskContext.get().partitionId() << 32, 0, []

        def closed() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))
            with pa.ipc.new_stream(sink, held[0].schema, options=options) as out:
                out.write_table(pa.Table.from_batches(held).combine_chunks())
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk], pa.int64()), pa.array([size], pa.int64()), pa.array([sink.getvalue().to_pybytes()])],
                names=["chunk", "bytes", "texts"])

        for whole in batches:
            for batch in in_groups(whole, "text", min(limit, 2 << 20)):
                more = len(text_bytes(batch.column("text"))[0])
                if held and size + more > limit:
                    yield closed()
                    chunk, size, held = chunk + 1, 0, []
                held.append(batch)
                size += more
        if held:
            yield closed()
    return pack


def _opened(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_all().combine_chunks().to_batches()[0]


def _count(length: int, ranges: int):
    """N-grams of one length in each chunk with their number in target texts and in all texts, one row per key range."""
    width = (1 << 64) // ranges
    borders = np.array([i * width for i in range(ranges)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, data in ((c.as_py(), d) for batch in batches for c, d in zip(batch.column("chunk"), batch.column("texts"))):
            texts = _opened(data)
            grams, starts = text_grams(texts)
            keys, background = np.unique(grams[length], return_counts=True)
            chosen, counts = np.unique(grams[length][np.repeat(_flags(texts), np.diff(starts))], return_counts=True)
            in_target = np.zeros(len(keys), np.int64)
            in_target[np.searchsorted(keys, chosen)] = counts
            cuts = np.searchsorted(keys, borders).tolist() + [len(keys)]
            parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([chunk] * len(parts), pa.int64()), "range": pa.array([i for i, _, _ in parts], pa.int64()),
                "n": pa.array([b - a for _, a, b in parts], pa.int64()),
                # Neighbours lie close together, so their distances take fewer bytes.
                "keys": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
                "target": pa.array([_packed(in_target[a:b]) for _, a, b in parts], pa.binary()),
                "background": pa.array([_packed(background[a:b]) for _, a, b in parts], pa.binary())})
    return count


def _flags(texts: pa.RecordBatch) -> np.ndarray:
    return texts.column("target").to_numpy(zero_copy_only=False).astype(bool)


def _add_up(parts: pa.Table) -> pa.Table:
    """The counts of one key range over all chunks, given back to each chunk in the order of its keys.

    The first row also has the number of different words and of all words.
    """
    rows = parts.to_pylist()
    keys = [np.cumsum(_unpacked(r["keys"], r["n"], np.uint64), dtype=np.uint64) for r in rows]
    known, places = np.unique(np.concatenate(keys), return_inverse=True)
    cuts = np.cumsum([r["n"] for r in rows])[:-1]
    words = (known & np.uint64(1)).astype(bool)
    out = {name: parts.column(name) for name in ("chunk", "range", "n")}
    sums = {"words": int(words.sum())}
    for side, name in (("target", "target_words"), ("background", "all_words")):
        counts = np.concatenate([_unpacked(r[side], r["n"], np.int64) for r in rows])
        totals = np.bincount(places, counts, len(known)).astype(np.int64)
        out[side] = pa.array([_packed(t) for t in np.split(totals[places], cuts)], pa.binary())
        sums[name] = int(totals[words].sum())
    return pa.table(out | {k: pa.array([v] + [0] * (len(rows) - 1), pa.int64()) for k, v in sums.items()})


def _mixed(chance: np.ndarray, grams: np.ndarray, contexts: np.ndarray, rest: float) -> np.ndarray:
    """Chances of words from the counts of n-grams and their contexts, mixed with those after the next shorter context.

    A context that was never seen leaves it to the shorter one.
    """
    return np.where(contexts > 0, (1 - rest) * grams / np.maximum(contexts, 1) + rest * chance, chance)


def _score(vocabulary: int, all_words: dict[str, int]):
    def score(chunks: pa.Table, totals: pa.Table) -> pa.Table:
        texts = _opened(chunks.column("texts")[0])
        grams, starts = text_grams(texts)
        lengths = np.diff(starts)
        text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        word = np.ones(len(text), bool)
        word[starts[:-1]] = False
        ends = np.flatnonzero(word)
        members = {"target": _flags(texts), "background": np.ones(len(lengths), bool)}
        chances = {side: np.full(len(ends), 1 / (vocabulary + 1)) for side in members}
        contexts = {side: (all_words[side] - (lengths - 1) * member)[text[ends]] for side, member in members.items()}
        for k in range(ORDER):
            # Equal n-grams stand together, and among them those of one text.
            order = np.argsort(grams[k], kind="stable")
            keys, owners = grams[k][order], text[order]
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            runs = np.flatnonzero(new | np.concatenate([[True], owners[1:] != owners[:-1]]))
            times = np.diff(runs, append=len(keys))
            own, place = np.repeat(times, times), np.cumsum(new) - 1
            here = totals.filter(pc.equal(totals.column("length"), k)).sort_by("range")
            for side, member in members.items():
                counts = np.concatenate([_unpacked(data.as_buffer(), n, np.int64)
                                         for data, n in zip(here.column(side), here.column("n").to_pylist())])
                others = np.empty(len(keys), np.int64)
                others[order] = counts[place] - own * member[owners]
                chances[side] = _mixed(chances[side], others[ends], contexts[side], SHORTER if k else UNKNOWN)
                contexts[side] = others[ends - 1]
        means = {f"{side}_loss": np.bincount(text[ends], -np.log(chance), len(lengths)) / np.maximum(lengths - 1, 1)
                 for side, chance in chances.items()}
        return pa.table({"doc_id": texts.column("doc_id"), "n_tokens": pa.array(lengths - 1, pa.int64()), **means})
    return score


def loss_differences(docs: DataFrame, target: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Mean loss per word of every ``doc_id``, ``text`` under the two models, and their difference.

    ``target`` lists the ``doc_id`` of the target documents.  A text without words has
    losses of 0.  Missing texts count as empty; rows without ``doc_id`` are scored too,
    as part of the background.  Repeated rows are scored and counted one by one.
    """
    ship_library(docs.sparkSession)
    marks = target.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("target")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    # The list of target documents grows with the table, so it is never broadcast.
    texts = texts.join(marks.hint("merge"), "doc_id", "left").select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    chunks = staged(texts.mapInArrow(_pack(chunk_bytes), _CHUNKS), "text-chunks")
    size = chunks.agg(F.sum("bytes")).first()[0] or 0
    ranges = max(1, -(-size // (RANGE_CHUNKS * chunk_bytes)))
    totals = None
    for length in range(ORDER):
        parts = chunks.select("chunk", "texts").mapInArrow(_count(length, ranges), _PARTS)
        added = staged(parts.groupBy("range").applyInArrow(_add_up, _TOTALS), "gram-totals").withColumn("length", F.lit(length))
        totals = added if totals is None else totals.unionByName(added)
    sums = totals.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "target_words", "all_words"))).first()
    slices = totals.select("chunk", "length", "range", "n", "target", "background")
    scored = chunks.select("chunk", "texts").groupBy("chunk").cogroup(slices.groupBy("chunk")).applyInArrow(
        _score(sums[0], {"target": sums[1], "background": sums[2]}),
        "doc_id long, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like well-rated text than like the whole corpus.

    Returns ``doc_id``, ``n_tokens`` (words), ``target_loss``, ``background_loss`` and
    ``difference``; the lower, the more like the documents labelled good.
    """
    good = read_table(spark, folder, "labels").where("quality = 1")
    return loss_differences(read_table(spark, folder, "documents"), good)
