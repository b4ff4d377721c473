"""Cost-balanced packing of documents into training sequences of fixed length.

A document of n tokens costs ``n * (linear + n)``: the linear part stands for the
feed-forward layers, the square for attention inside the document.  Documents are
taken in descending order of length and each goes to the sequence with the lowest
cost so far that still has room.  Longer documents are cut into full sequences
first, and a document that fits nowhere whole is cut at the end of the sequence
with the most room, so only the last sequence of a pack has padding.

Every task packs its own input partition in packs of bounded size: nothing is
shuffled, and a task that runs again gives the same sequences.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.llm.tables import read_table, text_or_empty
from lossrank.llm.tokens import tokenizer_path, word_ids
from lossrank.workers import ship_library

SEQUENCE_TOKENS = 4096
# Cost of a token outside attention, in units of one attended token: six times the width of a model of width 1024.
LINEAR_COST = 6144
# Tokens that a task holds before it packs them.
PACK_TOKENS = 8_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS, linear: int = LINEAR_COST) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that cover all documents exactly once."""
    pieces, sequence, open_parts = [], 0, []
    for document, length in enumerate(lengths):
        whole = length // capacity * capacity
        for start in range(0, whole, capacity):
            pieces.append((document, start, capacity, sequence, 0))
            sequence += 1
        if length > whole:
            open_parts.append((whole - length, document, whole))
    heapq.heapify(open_parts)
    count = -(-sum(-size for size, _, _ in open_parts) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    while open_parts:
        size, document, start = heapq.heappop(open_parts)
        fits = room >= -size
        target = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
        taken = min(-size, int(room[target]))
        pieces.append((document, start, taken, sequence + target, capacity - int(room[target])))
        room[target] -= taken
        cost[target] += taken * (linear + taken)
        if taken < -size:
            heapq.heappush(open_parts, (size + taken, document, start + taken))
    return pieces


def packed_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                  pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Sequences of token ids from ``doc_id`` and ``text``, one row per piece of a document.

    Each document's ids end with the end id, so an empty or missing text is one
    token.  ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's; ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        context = TaskContext.get()
        first = (context.partitionId() if context else 0) << 33
        keys, texts, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first, held
            lengths = [len(t) // 4 for t in texts]
            pieces = sorted(pack(lengths, capacity), key=lambda p: p[3:])
            for at in range(0, len(pieces), 5000):
                part = pieces[at:at + 5000]
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[p[0]] for p in part], pa.int64()), pa.array([p[1] for p in part], pa.int64()),
                    pa.array([p[2] for p in part], pa.int64()),
                    pa.array([texts[p[0]][4 * p[1]:4 * (p[1] + p[2])] for p in part], pa.binary()),
                    pa.array([lengths[p[0]] for p in part], pa.int64()), pa.array([first + p[3] for p in part], pa.int64()),
                    pa.array([p[4] for p in part], pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += max((p[3] for p in pieces), default=-1) + 1
            keys.clear(), texts.clear()
            held = 0

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.append(table.encode(text.as_py()))
                keys.append(key)
                held += len(texts[-1]) // 4
                if held >= pack_tokens:
                    yield from flush()
        yield from flush()

    ship_library(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"))
    return rows.mapInArrow(pack_partition, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    return packed_pieces(read_table(spark, folder, "documents"), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
