"""Token ids in binary files with fixed-width bit packing.

A file holds the ids of documents in ascending key order, each id in the fewest
bits that hold the whole vocabulary.  Ids lie in blocks of 65,536; the header has
every block's byte offset and every document's first id, so a reader can unpack any
document with numpy without reading what stands before it.

    8 bytes   magic ``BITTOKS1``
    5 x int64 bits per id, ids per block, number of ids, documents, blocks
    int64     key of each document; then int8: whether the key is present
    int64     first id of each document, and the end
    int64     byte offset of each block in the payload, and the end
    payload   blocks, lowest bit first, each padded to whole bytes
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrank.llm.tables import read_table, staged, text_or_empty
from lossrank.llm.tokens import tokenizer_path, word_ids
from lossrank.session import checkpoint_dir, fresh_dir
from lossrank.workers import ship_library

MAGIC = b"BITTOKS1"
BLOCK_IDS = 1 << 16
# A file is closed once it has so many ids.
FILE_IDS = 8_000_000


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return rows[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(rows, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_bits(data: bytes, count: int, bits: int) -> np.ndarray:
    rows = np.zeros((count, 4), np.uint8)
    raw = np.frombuffer(data, np.uint8)
    if bits % 8 == 0:
        rows[:, :bits // 8] = raw[:count * bits // 8].reshape(count, -1)
    else:
        wide = np.zeros((count, 32), np.uint8)
        wide[:, :bits] = np.unpackbits(raw, bitorder="little")[:count * bits].reshape(count, bits)
        rows = np.packbits(wide, axis=1, bitorder="little")
    return rows.reshape(-1).view("<u4")


def encode_file(keys: list[int | None], texts: list[bytes], vocabulary: int, block_ids: int = BLOCK_IDS) -> bytes:
    """A whole file from each document's key and its ids as little-endian unsigned 32-bit integers."""
    bits = max(1, int(vocabulary - 1).bit_length())
    starts = np.concatenate([[0], np.cumsum([len(t) // 4 for t in texts], dtype=np.int64)]).astype("<i8")
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = [pack_bits(ids[at:at + block_ids], bits) for at in range(0, len(ids), block_ids)]
    offsets = np.concatenate([[0], np.cumsum([len(b) for b in blocks], dtype=np.int64)]).astype("<i8")
    head = np.array([bits, block_ids, len(ids), len(keys), len(blocks)], "<i8")
    return b"".join([MAGIC, head.tobytes(), np.array([k or 0 for k in keys], "<i8").tobytes(),
                     np.array([k is not None for k in keys], np.int8).tobytes(), starts.tobytes(), offsets.tobytes(), *blocks])


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.data = memoryview(data)
        self.bits, self.block_ids, self.size, documents, blocks = (int(n) for n in np.frombuffer(data, "<i8", 5, 8))
        at = 48
        keys = np.frombuffer(data, "<i8", documents, at)
        present = np.frombuffer(data, np.int8, documents, at := at + 8 * documents)
        self.keys = [int(k) if p else None for k, p in zip(keys, present)]
        self.starts = np.frombuffer(data, "<i8", documents + 1, at := at + documents)
        self.offsets = np.frombuffer(data, "<i8", blocks + 1, at := at + 8 * (documents + 1))
        self.payload = at + 8 * (blocks + 1)

    def block(self, number: int) -> np.ndarray:
        begin, end = (self.payload + int(o) for o in self.offsets[number:number + 2])
        return unpack_bits(self.data[begin:end], min(self.block_ids, self.size - number * self.block_ids), self.bits)

    def document(self, number: int) -> np.ndarray:
        """Ids of one document; only its blocks are unpacked."""
        begin, end = int(self.starts[number]), int(self.starts[number + 1])
        if begin == end:
            return np.zeros(0, "<u4")
        first = begin // self.block_ids
        ids = np.concatenate([self.block(b) for b in range(first, (end - 1) // self.block_ids + 1)])
        return ids[begin - first * self.block_ids:end - first * self.block_ids]

    def documents(self) -> Iterator[np.ndarray]:
        """Ids of all documents in order; each block is unpacked once."""
        ids = np.concatenate([self.block(b) for b in range(len(self.offsets) - 1)] or [np.zeros(0, "<u4")])
        for begin, end in zip(self.starts[:-1], self.starts[1:]):
            yield ids[begin:end]


def _file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, file_ids: int = FILE_IDS) -> DataFrame:
    """Write ``doc_id`` and ``text`` as token files into a shared folder.

    Returns the list of files: ``name``, ``place`` (their order), ``ids`` and
    ``start`` (ids in all files before).  Documents are range-partitioned by key, so
    files follow each other in ascending order, missing keys first.  A file gets its
    name only when it is complete, and one that a lost task leaves behind is not
    listed.
    """
    ship_library(docs.sparkSession)
    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)  # also an empty table has a folder

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        table, attempt = word_ids(tokenizer), uuid.uuid4().hex
        part, files, keys, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal files, held
            name, count = f"tokens-{part:06d}-{files:05d}-{attempt}.bin", held
            with system.open_output_stream(f"{path}/_{name}") as out:
                out.write(encode_file(keys, texts, table.vocabulary))
            system.move(f"{path}/_{name}", f"{path}/{name}")
            keys.clear(), texts.clear()
            files, held = files + 1, 0
            return pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([(part << 32) + files], pa.int64()), pa.array([count], pa.int64())],
                names=["name", "place", "ids"])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                texts.append(table.encode(text.as_py()))
                held += len(texts[-1]) // 4
                if held >= file_ids:
                    yield close()
        if keys:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().cast("binary").alias("text"))
    # The row id splits the rows of an id that is repeated very often.
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    files = staged(ordered.mapInArrow(write, "name string, place long, ids long"), "token-file-list")
    # One row per file, so a single running sum over them stays small.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile(content.as_py())
                name, starts, documents = path.rsplit("/", 1)[-1], file.starts, file.documents()
                for at in range(0, len(file.keys), 1000):
                    keys = file.keys[at:at + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(keys)), pa.array(keys, pa.int64()), pa.array(starts[at:at + len(keys)]),
                         pa.array([next(documents).tobytes() for _ in keys], pa.binary())],
                        names=["name", "doc_id", "inside", "ids"])

    spark = files.sparkSession
    content = (spark.read.format("binaryFile").option("pathGlobFilter", "tokens-*.bin").load(folder)
               .select("path", "content"))
    documents = content.mapInArrow(read, "name string, doc_id long, inside long, ids binary")
    return documents.join(files.select("name", "start"), "name").select(
        "doc_id", (F.col("start") + F.col("inside")).alias("start"), "ids")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back.

    Returns ``doc_id``, ``start``, ``n_tokens`` (with the end id) and ``ids_crc32``,
    all taken from the files.  A missing text counts as empty.
    """
    target = fresh_dir(spark, "token-files", parent=checkpoint_dir(spark))
    files = write_token_files(read_table(spark, folder, "documents"), target, tokenizer_path())
    return read_token_files(files, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
