"""Vectorised words, lines and window hashes over Arrow batches of texts.

Everything works on the raw UTF-8 bytes of a batch, so a text costs a few
NumPy passes instead of a Python loop.  A word is a maximal run of bytes
outside space, tab, line feed, vertical tab, form feed and carriage return.
Hashes are 64-bit polynomials with a strong final mix; equal input gives equal
hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096
_CHUNK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_tables: dict[int, np.ndarray] = {}


def _powers(base: int, length: int) -> np.ndarray:
    table = _tables.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, _CHUNK), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= _CHUNK:
            _tables[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds ``SLICE_ROWS`` rows and ``limit`` bytes of text at most, or one longer text."""
    for batch in batches:
        _, bounds = buffer(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            to = min(to, at + SLICE_ROWS)
            yield batch.slice(at, to - at)
            at = to


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 positions where its texts begin and end; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span of bytes; the spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, origin + _CHUNK - 1, "right")))
        length = int(ends[to - 1]) - origin
        sums = np.zeros(length + 1, np.uint64)
        part = data[origin : origin + length].astype(np.uint64)
        part += np.uint64(1)
        part *= _powers(_BASE, length + 1)[:length]
        np.cumsum(part, out=sums[1:])
        left, right = starts[at:to] - origin, ends[at:to] - origin
        out[at:to] = (sums[right] - sums[left]) * _powers(_INVERSE, length + 1)[left]
        at = to
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Words:
    """The words of a batch of texts: byte spans, and the index range ``first[t]:first[t + 1]`` of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find the words of texts laid end to end in ``data`` with limits ``bounds``."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(data, empty, empty, np.zeros(len(bounds), np.int64))
    word = ~SPACE[data]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    begin = word.copy()
    begin[1:] &= ~word[:-1]
    begin[edges] = word[edges]
    final = word.copy()
    final[:-1] &= ~word[1:]
    final[edges - 1] = word[edges - 1]
    starts = np.flatnonzero(begin)
    return Words(data, starts, np.flatnonzero(final) + 1, np.searchsorted(starts, bounds))


def split_lines(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The pieces between line feeds of each text, as spans; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([bounds[:-1], breaks + 1])
    ends = np.concatenate([breaks, bounds[1:]])
    text = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks, "right") - 1])
    order = np.lexsort((starts, text))
    ends = ends[np.lexsort((ends, np.concatenate([text[len(bounds) - 1 :], np.arange(len(bounds) - 1)])))]
    first = np.zeros(len(bounds), np.int64)
    np.cumsum(np.bincount(text, minlength=len(bounds) - 1), out=first[1:])
    return Words(data, starts[order], ends, first)


def window_hashes(hashes: np.ndarray, size: int, base: int = _BASE) -> np.ndarray:
    """A hash of every ``size`` consecutive values, ``len(hashes) - size + 1`` of them, by doubling."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    step, power = base, 1
    block, done, total = hashes, 0, np.zeros(count, np.uint64)
    while True:
        if size & power:
            total = total * np.uint64(step) + block[done : done + count]
            done += power
        if done == size:
            return mix(total)
        block = block[:-power] * np.uint64(step) + block[power:]
        step, power = step * step % (1 << 64), power * 2


def windows_inside(words: Words, size: int) -> np.ndarray:
    """Whether the window at each word position lies within one text, for ``len(words) - size + 1`` positions."""
    count = max(0, len(words.starts) - size + 1)
    return (np.repeat(words.first[1:], words.counts()) - np.arange(len(words.starts)))[:count] >= size


def batch(**columns: object) -> pa.RecordBatch:
    """A record batch from keyword arrays."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns)
    )


def sequence_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range ``begin:end`` of ``values``; ranges may overlap."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values))[: len(values)], out=sums[1:])
    total = (sums[end] - sums[begin]) * _powers(_INVERSE, len(values))[begin]
    return mix(total + (end - begin).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
