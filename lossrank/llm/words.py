"""Words of UTF-8 texts as 64-bit hashes, computed with numpy over whole Arrow columns.

A word is a run of bytes other than space and \\x09-\\x0D.  Texts are read in
pieces of bounded size, so one very long text (or word) needs no more memory than
its hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE = np.where(SPACE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64)))
_LOW = np.array([pow(_BASE, i, 1 << 64) for i in range(1 << 12)], np.uint64)
_HIGH = np.array([pow(_BASE, i << 12, 1 << 64) for i in range(1 << 12)], np.uint64)


def _power(position: np.ndarray) -> np.ndarray:
    return _LOW[position & 0xFFF] * _HIGH[(position >> 12) & 0xFFF]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text starts and the last ends; null is empty."""
    column = column.fill_null("") if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else column
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the index of its first word (with the end)."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    open_start = -1  # of a word that runs on into the next piece
    for at in range(0, len(data), _PIECE):
        piece = data[at:at + _PIECE]
        word = ~SPACE[piece]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        first = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(piece))] - at
        begins[first] = word[first]
        runs_on = open_start >= 0 and word[0] and not (len(first) and first[0] == 0)
        if runs_on:
            begins[0] = False
        found = np.flatnonzero(begins)
        from_ = np.concatenate([[open_start - at], found]) if runs_on else found
        cut = np.concatenate([[0], found]) if runs_on else found
        if len(cut):
            lengths = np.diff(cut, append=len(piece))
            position = np.arange(cut[0], len(piece)) - np.repeat(from_, lengths)
            values = _BYTE[_LOWER[piece[cut[0]:]] if lower else piece[cut[0]:]] * _power(position)
            sums = np.add.reduceat(values, cut - cut[0])
            if runs_on:
                hashes[-1][-1:] += sums[:1]
                sums = sums[1:]
            if len(found):
                hashes.append(sums)
                starts.append(found + at)
        if word[-1]:
            open_start = found[-1] + at if len(found) else open_start
        else:
            open_start = -1
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), offsets)


def in_groups(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of text each, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
