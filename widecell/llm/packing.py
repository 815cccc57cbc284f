"""Sum-of-squares packing of tokenized documents into fixed training windows.

Each task keeps a level array: how many of its open windows are filled up to
each level.  A document goes to the level where placing it leaves the smallest
sum of squared counts, which keeps the levels varied enough that later
documents find exact fits.  Documents longer than a window fill whole windows
first.  When a task ends, or has too many open windows, the pieces in the
windows still open are poured into full ones; the last window is cut into
sequences whose lengths are powers of two, which need no padding.

No rows move between tasks and no task keeps more than its open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm import words
from widecell.llm.tokens import encoder, with_end

OPEN_WINDOWS = 2048

Piece = tuple[object, int, int, np.ndarray]  # document id, start in the document, the document's ids in all, ids


class LevelPacker:
    """Places documents into windows; finished sequences are lists of pieces."""

    def __init__(self, window: int, open_windows: int = OPEN_WINDOWS) -> None:
        self.window, self.limit = window, open_windows
        self.counts = np.zeros(window + 1, np.int64)
        self.levels: dict[int, list[list[Piece]]] = {}

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place one document; gives out the windows that this fills."""
        whole = len(ids) - len(ids) % self.window
        for at in range(0, whole, self.window):
            yield [(doc, at, len(ids), ids[at : at + self.window])]
        size = len(ids) - whole
        if not size:
            return
        level = self._best_level(size)
        pieces = self.levels[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append((doc, whole, len(ids), ids[whole:]))
        if level + size == self.window:
            yield pieces
            return
        self.levels.setdefault(level + size, []).append(pieces)
        self.counts[level + size] += 1
        if self.counts.sum() > self.limit:
            yield from self._pour(keep_last=True)

    def _best_level(self, size: int) -> int:
        """The level that leaves the smallest sum of squared counts; 0 opens a window, ties take the fullest."""
        room = self.window - size
        before, after = self.counts[: room + 1], self.counts[size:].copy()
        after[room] = -1  # a full window is not counted any more
        change = 2 * (after - before) + 2
        change[room] = 1 - 2 * before[room]
        change[0] = 2 * after[0] + 1 if room else 0
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return int(room - np.argmin(change[::-1]))

    def _pour(self, keep_last: bool = False) -> Iterator[list[Piece]]:
        """Cut the pieces of all open windows, fullest first, into full windows; one window at most is left."""
        left = [p for level in sorted(self.levels, reverse=True) for pieces in self.levels[level] for p in pieces]
        self.levels, room, current = {}, self.window, []
        self.counts[:] = 0
        for doc, start, total, ids in left:
            while len(ids):
                current.append((doc, start, total, ids[:room]))
                start, room, ids = start + len(ids[:room]), room - len(ids[:room]), ids[room:]
                if not room:
                    yield current
                    current, room = [], self.window
        if current and keep_last:
            self.levels, self.counts[self.window - room] = {self.window - room: [current]}, 1
        elif current:
            yield from _power_of_two_cuts(current)

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._pour()


def _power_of_two_cuts(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a window's pieces into sequences as long as the binary digits of its fill, longest first."""
    fill = sum(len(p[3]) for p in pieces)
    pieces = pieces[::-1]
    while fill:
        room = 1 << fill.bit_length() - 1
        fill, current = fill - room, []
        while room:
            doc, start, total, ids = pieces.pop()
            current.append((doc, start, total, ids[:room]))
            if len(ids) > room:
                pieces.append((doc, start + room, total, ids[room:]))
            room -= len(current[-1][3])
        yield current


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 4096,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and pack them into sequences of at most ``window`` ids.

    Returns one row per piece: the id, ``start`` (ids of its document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit integers.
    Sequences are full, or as long as a power of two.  A null or empty text is a document of just the end id;
    repeated rows are packed each on their own, a null id stays null, and an empty table gives no piece.
    Other columns are ignored.  Rerunning a task gives the same pieces, as it reads the same rows in order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        packer = LevelPacker(window)
        sequence = TaskContext.get().partitionId() << 36
        types: list[pa.DataType] = [pa.null()]

        def documents() -> Iterator[list[Piece]]:
            for batch in words.slices(batches, "text"):
                types[0] = batch.column("id").type
                ids, cuts = with_end(*encode(*words.buffer(batch.column("text"))), end_id)
                for i, doc in enumerate(batch.column("id").to_pylist()):
                    yield from packer.add(doc, ids[cuts[i] : cuts[i + 1]].copy())
            yield from packer.finish()

        out: list[tuple] = []
        for pieces in documents():
            offset = 0
            for doc, start, total, ids in pieces:
                out.append((doc, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
            sequence += 1
            if len(out) >= 1024:
                yield _rows(out, types[0])
                out = []
        if out:
            yield _rows(out, types[0])

    return rows.mapInArrow(
        pack, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    ).withColumnRenamed("id", id_column)


def _rows(out: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    names = ("id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
    types = (kind, *[pa.int64()] * 5, pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=list(names))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The packed pieces with a CRC-32 in place of their ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
