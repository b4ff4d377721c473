"""Quality rules learned from document statistics.

Counts of words, symbols, repeated lines and repeated phrases describe each text.
Gradient-boosted trees turn them into a verdict.  For features that can only speak
against a document the trees are monotonic: more symbols never make a text better.
The fitted trees are flattened into node arrays, so numpy scores whole columns at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.llm.labelled import sample_labels
from lossrank.llm.tables import read_table, staged, text_or_empty
from lossrank.llm.words import SPACE, hash_words, in_groups, mix, text_bytes
from lossrank.workers import ship_library

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_PER_CLASS = 10_000
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]
# Features per word or line, and whether more of it may only count against a document.
FEATURES = {
    "word_length": ("word_chars", "n_words", False),
    "symbols": ("n_symbols", "n_words", True),
    "repeated_lines": ("n_dup_lines", "n_lines", True),
    "repeated_words": ("n_repeat_words", "n_words", True),
    "capitals": ("n_upper", "word_chars", True),
    "marks": ("n_marks", "n_words", True),
}


def _table(characters: str) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(characters.encode())] = True
    return flags


_SYMBOL, _MARK = _table("#*$%&|<>"), _table("!?")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER_START = ~SPACE & ((np.arange(256) < 0x80) | (np.arange(256) >= 0xC0))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeat_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a three-word window found twice or more in it."""
    covered = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        windows = mix(mix(mix(hashes[:-2] + text[:-2].astype(np.uint64)) + hashes[1:-1]) + hashes[2:])
        inside = text[:-2] == text[2:]
        order = np.argsort(windows[inside])
        ordered = windows[inside][order]
        same = ordered[1:] == ordered[:-1]
        places = np.flatnonzero(inside)[order]
        again = np.concatenate([places[1:][same], places[:-1][same]])
        for shift in range(3):
            covered[again + shift] = True
    return _per_text(covered, first)


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those of them equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines), len(lines) - len(set(lines))


def text_statistics(batch: pa.RecordBatch, column: str = "text") -> np.ndarray:
    """One row of STATISTICS per text."""
    data, offsets = text_bytes(batch.column(column))
    hashes, first = hash_words(data, offsets)
    lines = np.array([_lines(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])], np.int64).reshape(-1, 2)
    return np.stack([
        np.diff(first), _per_text(_LETTER_START[data], offsets), _per_text(_SYMBOL[data], offsets), lines[:, 1],
        _repeat_words(hashes, first), lines[:, 0], _per_text(_UPPER[data], offsets), _per_text(_MARK[data], offsets)], 1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the STATISTICS of every whole text; a missing text has no words."""
    ship_library(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in in_groups(whole, "text", 4 << 20):
                found = text_statistics(batch)
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in found.T)],
                                                 names=["doc_id", *STATISTICS])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS))


def features(statistics: pd.DataFrame) -> np.ndarray:
    """Ratios of the statistics; 0 where a text has nothing to divide by."""
    return np.stack([statistics[a] / np.maximum(statistics[b], 1) for a, b, _ in FEATURES.values()], 1).astype(float)


@dataclass
class Trees:
    """All trees in shared node arrays; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds that a document is poor."""
        total = np.zeros(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                goes_left = x[np.arange(len(x)), self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            total += self.value[node]
        return total


def fit_trees(x: np.ndarray, poor: np.ndarray, rising: np.ndarray, count: int = 40, depth: int = 3,
              rate: float = 0.2, smooth: float = 1.0, bins: int = 64) -> Trees:
    """Gradient-boosted trees for the log-odds of ``poor``, never falling in the ``rising`` features.

    A split on a rising feature must put the lower value left, and the middle of the
    two values bounds everything below it.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    codes = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1)
    nodes: list[list] = []
    score, roots = np.zeros(len(x)), []

    def best_split(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, low: float, high: float):
        weight = lambda g, h: np.clip(-g / (h + smooth), low, high)
        gain_of = lambda g, h, w: -(g * w + 0.5 * (h + smooth) * w * w)
        g_all, h_all = slope[rows].sum(), curve[rows].sum()
        best = (1e-6 + gain_of(g_all, h_all, weight(g_all, h_all)), None)
        for f, cut in enumerate(cuts):
            g = np.cumsum(np.bincount(codes[rows, f], slope[rows], len(cut) + 1))[:-1]
            h = np.cumsum(np.bincount(codes[rows, f], curve[rows], len(cut) + 1))[:-1]
            left, right = weight(g, h), weight(g_all - g, h_all - h)
            gain = gain_of(g, h, left) + gain_of(g_all - g, h_all - h, right)
            gain[(rising[f] & (left > right)) | (h < 1e-3) | (h_all - h < 1e-3)] = -np.inf
            if len(gain) and gain.max() > best[0]:
                at = int(gain.argmax())
                best = (gain[at], (f, at, (left[at] + right[at]) / 2))
        return best[1], float(weight(g_all, h_all))

    def grow(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, level: int, low: float, high: float) -> int:
        split, value = best_split(rows, slope, curve, low, high)
        me = len(nodes)
        nodes.append([0, 0.0, me, me, rate * value])
        if split and level < depth:
            f, at, middle = split
            goes_left = codes[rows, f] <= at
            bounds = ((low, middle), (middle, high)) if rising[f] else ((low, high), (low, high))
            nodes[me][:2] = [f, cuts[f][at]]
            nodes[me][2] = grow(rows[goes_left], slope, curve, level + 1, *bounds[0])
            nodes[me][3] = grow(rows[~goes_left], slope, curve, level + 1, *bounds[1])
        return me

    for _ in range(count):
        chance = 1 / (1 + np.exp(-score))
        roots.append(grow(np.arange(len(x)), chance - poor, chance * (1 - chance), 0, -np.inf, np.inf))
        one = Trees(np.array(roots[-1:]), *(np.array(c) for c in zip(*nodes)), depth)
        score += one.score(x)
    return Trees(np.array(roots), *(np.array(c) for c in zip(*nodes)), depth)


def learn_rules(statistics: DataFrame, labels: DataFrame) -> Trees | None:
    """Fit on a bounded sample of labelled documents; None where a class has no example."""
    sample = F.broadcast(sample_labels(labels, SAMPLE_PER_CLASS))  # at most 2 * SAMPLE_PER_CLASS rows
    rows = statistics.join(sample, "doc_id").limit(4 * SAMPLE_PER_CLASS).toPandas().sort_values("doc_id", kind="stable")
    if rows["quality"].nunique() < 2:
        return None
    return fit_trees(features(rows), 1.0 - rows["quality"].to_numpy(), np.array([r for *_, r in FEATURES.values()]))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the rules keep it.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 50 words, or over half of them
    in repeated phrases), ``kept`` (false where the base rules fail, else the trees'
    verdict) and ``poor`` (probability of poor quality, null where no labels exist
    to learn from; then only the base rules count).
    """
    statistics = staged(document_statistics(read_table(spark, folder, "documents")), "document-statistics")
    trees = learn_rules(statistics, read_table(spark, folder, "labels"))

    @F.pandas_udf("double")
    def chance(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-trees.score(features(rows)))))

    poor = F.lit(None).cast("double") if trees is None else chance(F.struct(*STATISTICS))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return statistics.withColumn("poor", poor).select(
        "doc_id", *STATISTICS[:5], failed.alias("base_failed"),
        (~failed & (F.coalesce("poor", F.lit(0.0)) < 0.5)).alias("kept"), "poor")
