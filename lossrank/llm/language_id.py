"""Language of a text by its nearest centroid.

A text becomes a vector of its runs of one to three letters (as UTF-8 bytes), each
weighted by how rare it is among texts, and scaled to length 1.  Texts of one
language differ by topic and layout, so a language has several centroids, clustered
from a sample of its texts.  The nearest centroid by cosine names the language; a
text further from it than any text it was learned from is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrank.llm.labelled import held_out
from lossrank.llm.tables import read_table, staged, text_or_empty
from lossrank.llm.words import text_bytes
from lossrank.workers import ship_library, sum_over_tasks

# Places in a vector; letter runs are dealt to them by a hash.
SIZE = 1 << 14
CENTROIDS = 4
# At most so many texts of a language are learned from.
SAMPLE_PER_LANGUAGE = 500
# Bytes of a text that are read at once.
PIECE = 1 << 20
UNKNOWN = "und"

# ASCII letters in lower case, bytes of other characters as they are, everything else a gap.
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[0x61:0x7B] = _LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)


def letter_runs(text: np.ndarray) -> np.ndarray:
    """How often each of SIZE hashed runs of one to three letters occurs; gaps count as one letter at either end."""
    counts = np.zeros(SIZE)
    for at in range(0, len(text), PIECE):
        # Runs that begin in this piece; a gap follows the text.
        letters = np.concatenate([_LETTERS[text[at:at + PIECE + 2]], np.zeros(2 if at + PIECE + 2 > len(text) else 0, np.uint32)])
        n = min(PIECE, len(text) - at)
        one, two, three = letters[:n], letters[1:n + 1], letters[2:n + 2]
        for run, real in ((one, one > 0), (one | two << 8, one + two > 0), (one | two << 8 | three << 16, two > 0)):
            hashed = (run[real] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
            counts += np.bincount(hashed, minlength=SIZE)
    return counts


def _vectors(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    data, offsets = text_bytes(texts)
    rows = np.stack([letter_runs(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])])
    return _scaled(np.log1p(rows) * rarity)


def _scaled(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def cluster(vectors: np.ndarray, count: int = CENTROIDS, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by k-means on cosines, and each one's largest distance to its own vectors.

    It starts from equal groups by likeness to the mean, so that no centroid stands for a single odd text.
    """
    order = np.argsort(vectors @ vectors.sum(axis=0), kind="stable")
    centres = _scaled(np.stack([vectors[part].sum(axis=0) for part in np.array_split(order, min(count, len(vectors)))]))
    for _ in range(rounds):
        owner = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[owner == c].sum(axis=0) for c in range(len(centres))])
        centres = _scaled(sums[np.bincount(owner, minlength=len(centres)) > 0])
    likeness = vectors @ centres.T
    owner = likeness.argmax(axis=1)
    return centres, np.array([1.0 - likeness[owner == c, c].min(initial=1.0) for c in range(len(centres))], float)


@dataclass
class LanguageModel:
    """Weights of letter runs, and all centroids with their languages and reach."""

    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reach: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text the nearest centroid and the cosine to it."""
        likeness = _vectors(texts, self.rarity) @ self.centroids.T
        best = likeness.argmax(axis=1)
        return best, np.clip(likeness[np.arange(len(best)), best].astype(float), 0.0, 1.0)


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on at most ``per_language`` texts of each ``lang``, drawn by a hash of ``doc_id``; None without any.

    Held-out documents and those without a language or text are never read.  The
    texts stay on the executors; the driver gets the centroids.
    """
    ship_library(docs.sparkSession)
    known = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    # Of a large language only rows with a low hash are compared, several times as many as are wanted.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    keys = known.select("doc_id", "lang", draw.alias("draw"))
    sizes = known.groupBy("lang").count()
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    few = keys.join(sizes, "lang").where(F.col("draw") * F.col("count") <= 4 * per_language)
    drawn = few.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    # A repeated doc_id may bring more rows than were drawn, so the places are used again as a bound.
    sample = staged(known.join(drawn.select("doc_id", "lang", "draw").distinct(), ["doc_id", "lang"]).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= per_language).select("lang", "text"), "language-sample")

    def occurrences(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """The number of texts, and in how many each run of letters occurs."""
        total = np.zeros(SIZE + 1)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in zip(offsets[:-1], offsets[1:]):
                total[0] += 1
                total[1:] += letter_runs(data[a:b]) > 0
        return total

    found = sum_over_tasks(sample.select("text"), occurrences)
    if found is None or not found[0]:
        return None
    rarity = np.log((1 + found[0]) / (1 + found[1:])) + 0.1

    def centroids(texts: pa.Table) -> pa.Table:
        # The order of the rows must not matter.
        ordered = texts.sort_by("text").combine_chunks()
        vectors = np.concatenate([_vectors(chunk, rarity) for chunk in ordered.column("text").chunks])
        centres, reach = cluster(vectors)
        return pa.table({"lang": [ordered.column("lang")[0].as_py()] * len(centres), "centroid": [c.tobytes() for c in centres],
                         "reach": reach})

    rows = sample.groupBy("lang").applyInArrow(centroids, "lang string, centroid binary, reach double").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel(rarity, np.stack([np.frombuffer(r["centroid"], np.float32) for r in rows]), [r["lang"] for r in rows],
                         np.array([r["reach"] for r in rows]))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs`` plus ``found``: ``lang``, ``score`` (cosine) and ``rejected`` (unlike all texts learned from).

    ``lang`` is ``und`` with a score of 0 where the text is missing or has no letter,
    or where nothing could be learned.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if model is None:
        return docs.withColumn("found", unknown)
    ship_library(docs.sparkSession)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, int)], [np.zeros(0)]
        for at in range(0, len(texts), 64):
            for held, part in zip((best, score), model.nearest(texts[at:at + 64])):
                held.append(part)
        best, score = np.concatenate(best), np.concatenate(score)
        return pa.StructArray.from_arrays([pa.array([model.languages[b] for b in best], pa.string()), pa.array(score),
                                           pa.array(1 - score > model.reach[best] + 1e-6)], names=["lang", "score", "rejected"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("found", identify(text_or_empty().cast("binary"))).withColumn(
        "found", F.when(readable, F.col("found")).otherwise(unknown))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents themselves.

    Returns ``doc_id``, ``held_out`` (never learned from), ``lang_pred``, ``score`` and
    ``rejected``.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs.drop("lang"), learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected"))
