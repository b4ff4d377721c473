"""Fill-in-the-middle training texts.

A text is cut at two word or character boundaries into prefix, middle and suffix,
and written with the middle last, so that a model learns to fill gaps.  All
boundaries of a batch of texts are kept in a learned index: straight segments
predict a boundary's offset from its rank, and one byte per boundary holds the
error of the prediction, so every cut is found exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.llm.tables import read_table, text_or_empty
from lossrank.llm.words import in_groups, text_bytes
from lossrank.workers import ship_library

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Texts in a hundred that stay as they are, and of the others those that begin with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
# Bytes of text whose boundaries are looked for at once.
PIECE = 1 << 20
# How far a segment's prediction may be off, and the boundaries that a segment covers at first.
MAX_ERROR, SEGMENT = 127, 1024

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


@dataclass
class RankIndex:
    """Rising offsets by rank, in straight segments with bounded errors that are stored apart."""

    first: list[np.ndarray] = field(default_factory=list)  # rank at which a segment begins
    offset: list[np.ndarray] = field(default_factory=list)
    slope: list[np.ndarray] = field(default_factory=list)
    error: list[np.ndarray] = field(default_factory=list)  # of every offset
    size: int = 0

    def append(self, offsets: np.ndarray) -> None:
        """Add offsets that follow those already known."""
        if not len(offsets):
            return
        starts = np.arange(0, len(offsets), SEGMENT)
        while True:
            lengths = np.diff(starts, append=len(offsets))
            rise = offsets[starts + lengths - 1] - offsets[starts]
            slope = rise / np.maximum(lengths - 1, 1)
            place = np.arange(len(offsets)) - np.repeat(starts, lengths)
            error = offsets - _on_segment(np.repeat(offsets[starts], lengths), np.repeat(slope, lengths), place)
            bad = np.maximum.reduceat(np.abs(error), starts) > MAX_ERROR
            if not bad.any():
                break
            # A segment of one or two offsets has no error, so this ends.
            starts = np.sort(np.concatenate([starts, (starts + lengths // 2)[bad]]))
        self.first.append(starts + self.size)
        self.offset.append(offsets[starts])
        self.slope.append(slope)
        self.error.append(error.astype(np.int8))
        self.size += len(offsets)

    def lookup(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets at these ranks."""
        self.first, self.offset, self.slope, self.error = ([np.concatenate(x)] for x in (self.first, self.offset, self.slope, self.error))
        segment = np.searchsorted(self.first[0], ranks, "right") - 1
        return _on_segment(self.offset[0][segment], self.slope[0][segment], ranks - self.first[0][segment]) + self.error[0][ranks]


def _on_segment(offset: np.ndarray, slope: np.ndarray, place: np.ndarray) -> np.ndarray:
    return offset + np.floor(slope * place + 0.5).astype(np.int64)


def index_boundaries(data: np.ndarray, ends: np.ndarray) -> tuple[RankIndex, np.ndarray, np.ndarray]:
    """Index of where units begin in joined UTF-8 texts, and per text end the units and characters before it.

    A unit is a run of ASCII letters or any other single character.  Offsets count
    characters from the first text on; the last one is where the texts end.
    ``ends`` has the byte at which each text begins, and the end of the last.
    """
    index, units, characters = RankIndex(), np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
    n_units = n_characters = 0
    after_letter = False
    for at in range(0, max(1, len(data)), PIECE):
        piece = data[at:at + PIECE]
        here = slice(np.searchsorted(ends, at), np.searchsorted(ends, at + len(piece), "right" if at + len(piece) == len(data) else "left"))
        letter = _LETTER[piece]
        follows = np.concatenate([[after_letter], letter[:-1]])[:len(piece)]
        begins = ends[here] - at
        follows[begins[begins < len(piece)]] = False
        character = (piece & 0xC0) != 0x80
        unit = character & ~(letter & follows)
        before = np.concatenate([[0], np.cumsum(character)]) + n_characters
        index.append(before[:-1][unit])
        characters[here] = before[begins]
        units[here] = np.concatenate([[0], np.cumsum(unit)])[begins] + n_units
        n_units, n_characters = n_units + int(unit.sum()), int(before[-1])
        after_letter = bool(len(letter)) and bool(letter[-1])
    index.append(np.array([n_characters]))
    return index, units, characters


def cut_texts(texts: pa.Array, first_draw: np.ndarray, second_draw: np.ndarray) -> np.ndarray:
    """Per text its number of units, and the characters of prefix and middle; the draws choose among all boundaries."""
    index, units, characters = index_boundaries(*text_bytes(texts))
    count = np.diff(units)
    cuts = np.sort(np.stack([first_draw % (count + 1), second_draw % (count + 1)]), axis=0)
    first, second = (index.lookup(units[:-1] + cut) for cut in cuts)
    return np.stack([count, first - characters[:-1], second - first], 1)


def _cuts() -> Column:
    kind = pa.struct([("n", pa.int64()), ("prefix", pa.int64()), ("middle", pa.int64())])

    @F.arrow_udf("struct<n: long, prefix: long, middle: long>")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        found = [np.zeros((0, 3), np.int64)]
        for batch in in_groups(pa.RecordBatch.from_arrays([texts, first, second], names=["text", "first", "second"]), "text"):
            found.append(cut_texts(batch.column(0), np.asarray(batch.column(1)), np.asarray(batch.column(2))))
        columns = np.concatenate(found).T
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind))

    return cut(F.col("text").cast("binary"), F.col("draws")[0], F.col("draws")[1])


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id``, ``text``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``,
    where ``output`` is the text itself and nothing is cut.  A text is plain by
    chance, when it is empty or missing, or when it holds one of the markers.  What
    happens to a row depends on its ``doc_id`` and text alone; a missing ``doc_id``
    counts as empty.  Repeated rows give repeated results.
    """
    ship_library(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    rows = docs.select("doc_id", text_or_empty().alias("text")).withColumn("draws", draws).withColumn("cut", _cuts())
    text, prefix, middle = F.col("text"), F.col("cut.prefix").cast("int"), F.col("cut.middle").cast("int")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (F.col("draws")[2] % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(F.col("draws")[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    before = F.concat(F.lit(PREFIX), text.substr(F.lit(1), prefix))
    after = F.concat(F.lit(SUFFIX), text.substr(prefix + middle + 1, F.length(text)))
    inside = F.concat(F.lit(MIDDLE), text.substr(prefix + 1, middle))
    rows = rows.withColumn("form", form)
    is_cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", "text", F.col("cut.n").alias("n"), "form", F.when(is_cut, F.col("cut.prefix")).alias("prefix_chars"),
        F.when(is_cut, F.col("cut.middle")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(before, after, inside)).when(is_cut, F.concat(after, before, inside))
        .otherwise(text).alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` has cut; its parts hold no markers."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the result.

    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` (null if
    plain), ``output_sha256`` and ``restored_sha256``, the latter of the text rebuilt
    from output and form.
    """
    cut = fill_in_middle(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
