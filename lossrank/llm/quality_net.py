"""Document quality from a byte-level convolutional network in numpy.

Every byte becomes a symbol: its value, and whether the four bytes from it on also
stand a few bytes earlier, which tells running text from words in a loop.  Learned
filters slide over overlapping chunks of 16 symbols in steps of 8 across the whole
text; each filter keeps its highest response, and a logistic unit combines those
into one probability.  Long texts are read in segments, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.llm.labelled import held_out, sample_labels
from lossrank.llm.tables import keeps_columns, read_table, text_or_empty
from lossrank.llm.words import in_groups, text_bytes
from lossrank.workers import ship_library

STEP, DEPTH, FILTERS = 8, 8, 24
LOOK_BACK = 32
SEGMENT = 1 << 19
# The network learns from at most so many documents of each class, and from one stretch of this length of a longer one.
SAMPLE_PER_CLASS = 1500
SAMPLE_BYTES = 1 << 16
# Documents below this probability of good quality are rejected.
THRESHOLD = 0.3


def symbols(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts in one padded row, and the first chunk and number of chunks of each text."""
    chunks = np.array([max(1, -(-len(t) // STEP)) for t in texts])
    first = np.concatenate([[0], np.cumsum(chunks + LOOK_BACK // STEP + 1)])
    row = np.zeros(first[-1] * STEP, np.uint8)
    for begin, text in zip(first * STEP, texts):
        row[begin:begin + len(text)] = text
    grams = row.astype(np.uint32)
    for shift in (1, 2, 3):
        grams[:-shift] |= row[shift:].astype(np.uint32) << np.uint32(8 * shift)
    repeats = np.zeros(len(row), bool)
    for lag in range(3, LOOK_BACK + 1):
        repeats[lag:] |= grams[lag:] == grams[:-lag]
    return np.where(row == 0, 0, row + np.uint16(256) * repeats).astype(np.uint16), first[:-1], chunks


@dataclass
class QualityNet:
    """Weights of the network; ``score`` gives the probability of good quality."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> QualityNet:
        draw = np.random.default_rng(seed)
        return cls(*(w.astype(np.float32) for w in (
            draw.normal(0, 0.5, (512, DEPTH)), draw.normal(0, (2 * STEP * DEPTH) ** -0.5, (STEP * DEPTH, 2 * FILTERS)),
            np.zeros(FILTERS), draw.normal(0, 0.3, FILTERS), np.zeros(1))))

    def responses(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded chunks, and every filter's response to each pair of neighbouring chunks."""
        chunks = self.embedding[row].reshape(-1, STEP * DEPTH)
        halves = chunks @ self.filters
        out = halves[:, :FILTERS] + self.bias
        out[:-1] += halves[1:, FILTERS:]
        return chunks, out

    def pool(self, texts: list[np.ndarray], skip: np.ndarray | int = 0, leave: np.ndarray | int = 0) -> np.ndarray:
        """Every filter's highest response to each text, without its first ``skip`` and last ``leave`` chunks."""
        row, first, count = symbols(texts)
        bounds = np.stack([first + skip, first + count - leave], 1).ravel()
        return np.maximum.reduceat(self.responses(row)[1], bounds)[::2]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """One probability per text, each read whole."""
        # A segment also brings what its chunks look back and ahead to, so it responds as inside the whole text.
        owner, parts, skip, leave = [], [], [], []
        for i, text in enumerate(texts):
            for begin in range(0, max(1, len(text)), SEGMENT):
                before, end = min(begin, LOOK_BACK), begin + SEGMENT + 2 * STEP
                owner.append(i)
                parts.append(text[begin - before:end])
                skip.append(before // STEP)
                # What follows the segment belongs to the next one.
                leave.append(max(0, -(-(min(end, len(text)) - begin - SEGMENT) // STEP)))
        pooled = np.full((len(texts), FILTERS), -np.inf, np.float32)
        begin = 0
        while begin < len(parts):
            end, held = begin, 0
            while end < len(parts) and (end == begin or held + len(parts[end]) <= SEGMENT):
                held += len(parts[end])
                end += 1
            np.maximum.at(pooled, owner[begin:end], self.pool(parts[begin:end], np.array(skip[begin:end]), np.array(leave[begin:end])))
            begin = end
        return self.combine(pooled)

    def combine(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.maximum(pooled, 0) @ self.output + self.offset).astype(np.float64)))


def fit(texts: list[bytes], good: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 3) -> QualityNet:
    """Learn from labelled texts; both classes weigh the same."""
    net = QualityNet.fresh(seed)
    good = np.asarray(good, np.float32)
    if not len(texts) or good.min() == good.max():
        raise ValueError("both good and bad examples are needed")
    share = good.mean()
    weight = np.where(good == 1, 0.5 / share, 0.5 / (1 - share))
    arrays = [np.frombuffer(t, np.uint8) for t in texts]
    names = ("embedding", "filters", "bias", "output", "offset")
    first = {n: np.zeros_like(getattr(net, n)) for n in names}
    second = {n: np.zeros_like(getattr(net, n)) for n in names}
    draw, step, steps = np.random.default_rng(seed), 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            row, begin, count = symbols([arrays[i] for i in chosen])
            chunks, out = net.responses(row)
            top = np.stack([b + out[b:b + n].argmax(0) for b, n in zip(begin, count)])
            pooled = out[top, np.arange(FILTERS)]
            error = (net.combine(pooled) - good[chosen]) * weight[chosen] / len(chosen)
            active = np.maximum(pooled, 0)
            back = (error[:, None] * net.output * (pooled > 0)).astype(np.float32)
            grads = {n: np.zeros_like(getattr(net, n)) for n in names}
            grads["output"], grads["offset"] = active.T @ error, error.sum(keepdims=True)
            grads["bias"] = back.sum(0)
            codes = row.reshape(-1, STEP)
            for half in (0, 1):
                columns = slice(half * FILTERS, (half + 1) * FILTERS)
                grads["filters"][:, columns] = np.einsum("dfk,df->kf", chunks[top + half], back)
                flow = (back[:, :, None] * net.filters[:, columns].T).reshape(-1, DEPTH)
                np.add.at(grads["embedding"], codes[top + half].ravel(), flow)
            step += 1
            now = rate * (1 - step / (steps + 1))
            for n in names:
                first[n] += 0.1 * (grads[n] - first[n])
                second[n] += 0.001 * (grads[n] ** 2 - second[n])
                change = first[n] / (1 - 0.9 ** step) / (np.sqrt(second[n] / (1 - 0.999 ** step)) + 1e-8)
                setattr(net, n, (getattr(net, n) - now * change).astype(np.float32))
    return net


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityNet | None:
    """Fit on a bounded sample of labelled documents; None where a class has no example."""
    sample = F.broadcast(sample_labels(labels, SAMPLE_PER_CLASS))  # at most 2 * SAMPLE_PER_CLASS rows
    texts = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
    spare = F.greatest(F.octet_length("text") - SAMPLE_BYTES, F.lit(0))
    stretch = F.substring("text", 1 + F.pmod(F.xxhash64("doc_id"), spare + 1).cast("int"), F.lit(SAMPLE_BYTES))
    rows = texts.join(sample, "doc_id").select("doc_id", stretch.alias("text"), "quality").limit(4 * SAMPLE_PER_CLASS).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    if rows["quality"].nunique() < 2:
        return None
    return fit([bytes(t) for t in rows["text"]], rows["quality"].to_numpy())


def score_quality(docs: DataFrame, net: QualityNet | None) -> DataFrame:
    """All columns of ``docs`` plus ``score``; 0.5 for every text where nothing could be learned."""
    if net is None:
        return docs.withColumn("score", F.lit(0.5).cast("double"))
    ship_library(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_binary())], names=["text"])
        found = [np.zeros(0)]
        for group in in_groups(batch, "text"):
            data, offsets = text_bytes(group.column("text"))
            found.append(net.score([data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]))
        return pd.Series(np.concatenate(found))

    return docs.withColumn("score", score(text_or_empty().cast("binary")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document.

    Returns ``doc_id``, ``held_out`` (never learned from), ``score`` and
    ``predicted`` (1 from a score of 0.3 on).  A missing text counts as empty.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    net = learn_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, net).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


@keeps_columns
def drop_poor_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the network does not reject, with their columns.

    It learns from ``labelled`` (``doc_id``, ``text``) and ``labels``.  A missing text
    is judged as an empty one, and rows that repeat are judged alike.
    """
    return score_quality(docs, learn_quality(labelled, labels)).where(F.col("score") >= THRESHOLD)
