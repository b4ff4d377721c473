"""L2-penalised logistic regression over wide one-hot features, by damped Newton steps.

A fit minimises  sum_i log(1 + exp(-s_i (b + w.x_i))) + 0.5 |w|^2  with an
unpenalised intercept b.  A row is a few numbers plus the slots of its
categories, so a pass over the rows costs no more for a million categories than
for ten.  Numeric columns are centred and scaled while fitting; the penalty still
counts their weights in original units.

Each Newton step is solved by conjugate gradients, which need products with the
second derivatives but never that matrix.  Their preconditioner is exact for the
numbers and the most frequent categories and a diagonal for all others, which the
penalty holds down.  Several fits over the same rows (folds, left-out features)
share every pass: what all of them ask for is computed in one scan.

A text feature that people fill in freely gets new categories with every batch of
rows.  The rows of each of its rare categories are therefore brought together in
one task, which finds the category's best weight for whatever all other weights
are.  What is left to minimise is a smooth function of those others, with the same
minimum.  So the vectors that reach the Spark driver in each pass have no entries
for these categories; their weights reach it once, when the fits are done.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrank.workers import ship_library, sum_over_tasks

# Frequent categories that the preconditioner treats exactly, besides the numbers.
FREQUENT = 128
# A fit ends when the next Newton step would lower the objective by less than half of this.
TOLERANCE = 1e-12
MAX_STEPS = 200
# Rows that a task works on at a time.
BLOCK_ROWS = 10_000
# A category with more rows is not rare, and a text feature needs so many rare ones to have their rows brought together.
RARE_ROWS = 1000
MANY_RARE = 4096


@dataclass(frozen=True)
class Fit:
    """What one of several fits over the same rows must not use."""

    held_out: int | None = None  # rows of this fold
    left_out: tuple[tuple[int, int], ...] = ()  # ranges of feature slots, whose weights stay 0


@dataclass(frozen=True)
class _Ask:
    """A question about all rows: the objective at ``point``, or its curvature there along ``along``."""

    fit: Fit
    point: np.ndarray
    along: np.ndarray | None = None


def _record(n_numbers: int, n_texts: int) -> np.dtype:
    """One encoded row: its numbers, a category slot per text feature, its rare category, its label and its fold."""
    return np.dtype([("numbers", float, (n_numbers,)), ("slots", np.int32, (n_texts,)), ("rare", np.int32), ("label", np.int8),
                     ("fold", np.int8)])


class _Block:
    """Rows in memory: scaled numbers with a leading 1, category slots (-1: unseen), labels, folds.

    Rows of one rare category lie next to each other: ``rare`` has the slot of each
    such run (-1: rows without one), ``starts`` its first row.
    """

    def __init__(self, records: np.ndarray, center: np.ndarray, width: np.ndarray):
        self.numbers = np.hstack([np.ones((len(records), 1)), (records["numbers"] - center) / width])
        self.slots = records["slots"].astype(np.intp)
        self.label = records["label"].astype(float)
        self.fold = records["fold"]
        self.starts = np.flatnonzero(np.diff(records["rare"], prepend=-2))
        self.rare = records["rare"][self.starts]

    def used(self, fit: Fit) -> np.ndarray:
        return np.ones(len(self.label)) if fit.held_out is None else (self.fold != fit.held_out).astype(float)

    def by_run(self, amounts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(amounts, self.starts)

    def to_rows(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(self.starts, append=len(self.label)))

    def best_weights(self, fit: Fit, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per run the weight that minimises the objective while all others stay, and whether the fit may choose it.

        Newton's method on all runs at once, with bisection wherever it does not close in.
        """
        first, used = self.numbers.shape[1] - 1, self.used(fit)
        free = self.rare >= 0
        for start, end in fit.left_out:
            free &= (first + self.rare < start) | (first + self.rare >= end)
        weights = np.zeros(len(free))
        if not free.any():
            return weights, free
        # A row pulls by less than 1 towards its label.
        low, high = np.where(free, self.by_run(used * (self.label - 1)), 0.0), np.where(free, self.by_run(used * self.label), 0.0)
        last = high - low
        while True:
            rates = _rates(margins + self.to_rows(weights))
            slope = np.where(free, weights + self.by_run(used * (rates - self.label)), 0.0)
            step = -slope / (1 + self.by_run(used * rates * (1 - rates)))
            low, high = np.where(slope <= 0, weights, low), np.where(slope >= 0, weights, high)
            there, close = weights + step, np.abs(step) < 1e-9
            closing_in = (there > low) & (there < high) & (np.abs(step) <= last / 2)
            there = np.where(close | closing_in, there, (low + high) / 2)
            last, weights = np.abs(there - weights), there
            if close.all() or not np.isfinite(step).all():
                return weights, free

    def times(self, vector: np.ndarray) -> np.ndarray:
        first = self.numbers.shape[1]
        weights = np.append(vector[first:], 0.0)  # slot -1 reads the last entry
        return self.numbers @ vector[:first] + weights[self.slots].sum(axis=1)

    def add_by_slot(self, total: np.ndarray, amounts: np.ndarray) -> None:
        """Add each row's amount to all its category slots; ``total`` has one more entry for unseen ones."""
        np.add.at(total, self.slots, amounts[:, None])

    def dense(self, frequent: np.ndarray) -> np.ndarray:
        """The numbers and one indicator per frequent slot, as a plain matrix."""
        out = np.zeros((len(self.label), self.numbers.shape[1] + len(frequent)))
        out[:, :self.numbers.shape[1]] = self.numbers
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, self.slots), len(frequent) - 1)
            rows, columns = np.nonzero(frequent[at] == self.slots)
            out[rows, self.numbers.shape[1] + at[rows, columns]] = 1.0
        return out


def _portions(batches: Iterator[pa.RecordBatch], n_numbers: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch.column("row")
        n_texts = (len(rows[0].as_py()) - _record(n_numbers, 0).itemsize) // 4
        # Records of one length lie next to each other and are read where they are.
        records = np.frombuffer(rows.buffers()[2], _record(n_numbers, n_texts), len(rows))
        for start in range(0, len(records), BLOCK_ROWS):
            yield records[start:start + BLOCK_ROWS]


def _blocks_of(batches: Iterator[pa.RecordBatch], center: np.ndarray, width: np.ndarray) -> Iterator[_Block]:
    """A task's rows in blocks that never part the rows of a rare category."""
    held = None
    for records in _portions(batches, len(center)):
        if held is not None:
            records, held = np.concatenate([held, records]), None
        last = records["rare"][-1]
        if last >= 0:
            # More rows of the last category may follow.
            end = np.searchsorted(records["rare"], last)
            records, held = records[:end], records[end:].copy()
        if len(records):
            yield _Block(records, center, width)
    if held is not None:
        yield _Block(held, center, width)


def _rates(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * margins))


def _answers(blocks: Iterator[_Block], asks: list[_Ask], n_slots: int, frequent: np.ndarray) -> np.ndarray:
    """The answers to all questions from one task's rows, one after the other.

    At a point: the summed loss, its gradient, the dense corner of the second
    derivatives and their diagonal by slot.  Along a direction: the product.
    """
    sums = None
    for block in blocks:
        first = block.numbers.shape[1]
        dense = None
        if sums is None:
            sums = [[np.zeros(first), np.zeros(n_slots + 1)] if ask.along is not None else
                    [np.zeros(1), np.zeros(first), np.zeros(n_slots + 1), np.zeros((first + len(frequent),) * 2),
                     np.zeros(n_slots + 1)] for ask in asks]
        for ask, total in zip(asks, sums):
            margins, used = block.times(ask.point), block.used(ask.fit)
            weights, free = block.best_weights(ask.fit, margins)
            margins += block.to_rows(weights)
            rates = _rates(margins)
            curvature = used * rates * (1.0 - rates)
            # How much a rare category's weight gives way when the other margins of its rows move.
            yields = free / (1.0 + block.by_run(curvature))
            if ask.along is not None:
                moves = block.times(ask.along)
                amounts = curvature * (moves - block.to_rows(yields * block.by_run(curvature * moves)))
                total[0] += block.numbers.T @ amounts
                block.add_by_slot(total[1], amounts)
                continue
            dense = block.dense(frequent) if dense is None else dense
            residuals = used * (rates - block.label)
            total[0] += np.sum(used * (np.logaddexp(0.0, margins) - block.label * margins)) + 0.5 * weights @ weights
            total[1] += block.numbers.T @ residuals
            block.add_by_slot(total[2], residuals)
            curved = dense * curvature[:, None]
            total[3] += dense.T @ curved
            if free.any():
                of_runs = block.by_run(curved)
                total[3] -= of_runs.T @ (of_runs * yields[:, None])
            block.add_by_slot(total[4], curvature)
    return np.concatenate([part.ravel() for total in sums for part in total]) if sums else np.empty(0)


def _records(rows: DataFrame, n_numbers: int) -> DataFrame:
    """The encoded rows as one short binary ``row`` each, kept in memory or on disk for all passes.

    Spark hands them to Python in batches of a limited number of rows, so a task's
    memory does not depend on how many rows it reads.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            numbers = np.asarray(batch.column("numbers").flatten(), float).reshape(n, n_numbers)
            if not np.isfinite(numbers).all():
                raise ValueError("a numeric feature holds an infinite value")
            slots = np.asarray(batch.column("slots").flatten(), np.int32).reshape(n, -1)
            records = np.empty(n, _record(n_numbers, slots.shape[1]))
            records["numbers"], records["slots"], records["rare"] = numbers, slots, -1
            records["label"], records["fold"] = np.asarray(batch.column("y_pd")), np.asarray(batch.column("fold"))
            yield _batch(records)

    return rows.mapInArrow(pack, "rare int, row binary").select("row").persist(StorageLevel.MEMORY_AND_DISK)


def _batch(records: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(len(records) + 1, dtype=np.int32) * np.int32(records.itemsize)
    rows = pa.Array.from_buffers(pa.binary(), len(records), [None, pa.py_buffer(ends), pa.py_buffer(records.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(records["rare"])), rows], names=["rare", "row"])


def _rare_categories(per_slot: np.ndarray, texts: list[tuple[int, int]], frequent: np.ndarray) -> np.ndarray:
    """The slots of the rare categories of the text feature that has most of them; none if they are not many."""
    rare = per_slot <= RARE_ROWS
    rare[frequent] = False
    found = max((start + np.flatnonzero(rare[start:end]) for start, end in texts), key=len, default=np.empty(0, int))
    return found if len(found) >= MANY_RARE else found[:0]


def _rare_together(records: DataFrame, n_numbers: int, n_slots: int, rare: np.ndarray) -> DataFrame:
    """The records with all rows of a rare category in one task, next to each other; the other slots are numbered anew."""
    is_rare = np.zeros(n_slots + 1, bool)  # slot -1 reads the last entry
    is_rare[rare] = True
    place = np.where(is_rare, -1, np.cumsum(~is_rare) - 1).astype(np.int32)
    place[-1] = -1

    def regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches, n_numbers):
            moved = portion.copy()
            moved["rare"] = np.where(is_rare[portion["slots"]], portion["slots"], -1).max(axis=1)
            moved["slots"] = place[portion["slots"]]
            yield _batch(moved)

    moved = records.mapInArrow(regroup, "rare int, row binary")
    # Sorted by content too, so that a repeated run rounds alike.
    n_tasks = records.rdd.getNumPartitions()
    together = moved.where(F.col("rare") >= 0).repartition(n_tasks, "rare").sortWithinPartitions("rare", "row")
    return moved.where(F.col("rare") < 0).unionByName(together).select("row").persist(StorageLevel.MEMORY_AND_DISK)


def _objective(answer: np.ndarray, point: np.ndarray, penalty: np.ndarray, used: np.ndarray, first: int, frequent: np.ndarray):
    """The objective, its gradient and the preconditioner at a point, from the sums over all rows."""
    n_slots, corner = len(penalty) - first, np.concatenate([np.arange(first), first + frequent])
    value, numbers, slots, dense, by_slot = np.split(answer, np.cumsum([1, first, n_slots + 1, len(corner) ** 2]))
    gradient = np.where(used, np.concatenate([numbers, slots[:-1]]) + penalty * point, 0.0)
    dense = dense.reshape(len(corner), -1) * np.outer(used[corner], used[corner]) + np.diag(np.where(used[corner], penalty[corner], 1.0))
    inverse, diagonal = np.linalg.inv(dense), by_slot[:-1] + penalty[first:]

    def precondition(vector: np.ndarray) -> np.ndarray:
        out = vector.copy()
        out[first:] /= diagonal
        out[corner] = inverse @ vector[corner]
        return np.where(used, out, 0.0)

    return value[0] + 0.5 * penalty @ point ** 2, gradient, precondition


def _newton_step(fit: Fit, point: np.ndarray, gradient: np.ndarray, precondition, penalty: np.ndarray,
                 used: np.ndarray) -> Generator[_Ask, np.ndarray, np.ndarray]:
    """The Newton step by conjugate gradients, as precise as the distance to the minimum deserves."""
    step, rest = np.zeros_like(point), -gradient
    ahead = precondition(rest)
    along, left = ahead, rest @ ahead
    enough = left * min(0.25, left ** 0.5)
    while left > enough:
        product = yield _Ask(fit, point, along)
        product = np.where(used, product[:-1] + penalty * along, 0.0)  # the last entry belongs to unseen categories
        size = left / (along @ product)
        step, rest = step + size * along, rest - size * product
        ahead = precondition(rest)
        before, left = left, rest @ ahead
        along = ahead + left / before * along
    return step


def _minimiser(fit: Fit, penalty: np.ndarray, places: np.ndarray, first: int,
               frequent: np.ndarray) -> Generator[_Ask, np.ndarray, np.ndarray]:
    """Newton's method for one fit: yields questions about all rows, is sent the answers, returns the minimiser.

    ``places`` are those of the vectors' entries in the whole layout, after the intercept.
    """
    used = np.ones(len(penalty), bool)
    for start, end in fit.left_out:
        used &= (places < 1 + start) | (places >= 1 + end)
    point = np.zeros(len(penalty))
    value, gradient, precondition = _objective((yield _Ask(fit, point)), point, penalty, used, first, frequent)
    for _ in range(MAX_STEPS):
        if gradient @ precondition(gradient) < TOLERANCE:
            return point
        step = yield from _newton_step(fit, point, gradient, precondition, penalty, used)
        slope, size = gradient @ step, 1.0
        while True:
            there = point + size * step
            new = _objective((yield _Ask(fit, there)), there, penalty, used, first, frequent)
            # The last term allows for rounding in sums over very many rows.
            if new[0] <= value + 1e-4 * size * slope + 1e-12 * abs(value):
                break
            size /= 2
        point, (value, gradient, precondition) = there, new
    raise RuntimeError(f"the logistic fit has not converged after {MAX_STEPS} Newton steps")


def fit_logistic(rows: DataFrame, n_numbers: int, texts: list[tuple[int, int]], fits: list[Fit]) -> list[np.ndarray]:
    """The weights of each fit: intercept, then numbers, then category slots, in original units.

    ``rows`` holds ``numbers`` (array of doubles), ``slots`` (array of category
    slots from 0, or -1), ``y_pd`` (0 or 1) and ``fold``; ``texts`` has the range of
    slots of each text feature.  A fit whose rows are all of one class is an error.
    """
    ship_library(rows.sparkSession)
    kept = [_records(rows, n_numbers)]
    try:
        return _fit_records(kept, n_numbers, texts, fits)
    finally:
        for records in kept:
            records.unpersist()


def _fit_records(kept: list[DataFrame], n_numbers: int, texts: list[tuple[int, int]], fits: list[Fit]) -> list[np.ndarray]:
    """Fits on the last of the ``kept`` tables, to which other persisted forms of it are added."""
    records, n_slots = kept[-1], max((end for _, end in texts), default=0)
    plain = (np.zeros(n_numbers), np.ones(n_numbers))

    def describe(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        moments, per_slot, classes = np.zeros((2, n_numbers + 1)), np.zeros(n_slots + 1), np.zeros((129, 2))
        for block in _blocks_of(batches, *plain):
            moments += block.numbers.sum(axis=0), (block.numbers ** 2).sum(axis=0)
            block.add_by_slot(per_slot, np.ones(len(block.label)))
            np.add.at(classes, (block.fold.astype(int) + 1, block.label.astype(int)), 1)
        return np.concatenate([moments.ravel(), per_slot, classes.ravel()])

    total = sum_over_tasks(records, describe)
    if total is None or not total[0]:
        raise ValueError("the train set is empty")
    moments, per_slot, classes = np.split(total, np.cumsum([2 * (n_numbers + 1), n_slots + 1]))
    moments, classes = moments.reshape(2, -1), classes.reshape(-1, 2)
    for fit in fits:
        if not (classes.sum(axis=0) - (0 if fit.held_out is None else classes[fit.held_out + 1])).all():
            raise ValueError("the train set holds one class only")
    # Scaling only helps the solver, so plain sums of squares are precise enough.
    center, squares = moments[:, 1:] / moments[0, 0]
    width = np.sqrt(np.maximum(squares - center ** 2, 0.0))
    width = np.where(width > 1e-7 * np.abs(center), width, 1.0)
    frequent = np.sort(np.argsort(-per_slot[:-1], kind="stable")[:FREQUENT])
    rare = _rare_categories(per_slot[:-1], texts, frequent)
    if len(rare):
        records = _rare_together(records, n_numbers, n_slots, rare)
        kept.append(records)
        records.count()
        kept[0].unpersist()
    others = np.delete(np.arange(n_slots), rare)
    frequent = np.searchsorted(others, frequent)
    penalty = np.concatenate([[0.0], 1 / width ** 2, np.ones(len(others))])
    places = np.concatenate([np.arange(n_numbers + 1), n_numbers + 1 + others])

    runs = [_minimiser(fit, penalty, places, n_numbers + 1, frequent) for fit in fits]
    asks, found = {i: next(run) for i, run in enumerate(runs)}, {}
    while asks:
        asked = list(asks.values())

        def answer(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return _answers(_blocks_of(batches, center, width), asked, len(others), frequent)

        corner = (n_numbers + 1 + len(frequent)) ** 2
        sizes = [len(penalty) + 1 if ask.along is not None else len(penalty) + corner + len(others) + 3 for ask in asked]
        answers = np.split(sum_over_tasks(records, answer), np.cumsum(sizes)[:-1])
        for i, part in zip(list(asks), answers):
            try:
                asks[i] = runs[i].send(part)
            except StopIteration as end:
                found[i] = end.value
                del asks[i]

    def rare_weights(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((len(fits), len(rare)))
        for block in _blocks_of(batches, center, width):
            there = block.rare >= 0
            for i, fit in enumerate(fits):
                total[i, np.searchsorted(rare, block.rare[there])] = block.best_weights(fit, block.times(found[i]))[0][there]
        return total.ravel()

    of_rare = sum_over_tasks(records, rare_weights).reshape(len(fits), -1) if len(rare) else np.empty((len(fits), 0))
    weights = []
    for i in range(len(fits)):
        point = np.zeros(1 + n_numbers + n_slots)
        point[places], point[1 + n_numbers + rare] = found[i], of_rare[i]
        point[1:n_numbers + 1] /= width
        point[0] -= center @ point[1:n_numbers + 1]
        weights.append(point)
    return weights
