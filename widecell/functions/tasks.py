"""Functions that run inside Python workers on Arrow batches.

This module is shipped to executors by value, so a cluster runs these
helpers without the package being installed on every node.  Each helper
keeps per-task state only (a running checksum, a running sum) and works
batch by batch.
"""

from __future__ import annotations

import sys
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark import cloudpickle

PACKED_SCHEMA = "id INT, rows BINARY"
# Rows are gathered up to about this size before they are packed.
PACK_BYTES = 32_000_000
RUNNING_CRC_SCHEMA = "range_id INT, row_key BINARY, crc BIGINT"
SEGMENT_SCHEMA = "part INT, position INT, range_id INT, crc BIGINT, length BIGINT"


def pack_by_id(id_column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each id as Parquet columns, in few large values; :func:`unpack` restores them."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PACK_BYTES:
            yield _packed(id_column, held)
            held, size = [], 0
    if held:
        yield _packed(id_column, held)


def _packed(id_column: str, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).sort_by(id_column).combine_chunks()
    ids, starts = np.unique(rows[id_column].to_numpy(), return_index=True)
    packed = []
    for start, end in zip(starts, [*starts[1:], rows.num_rows]):
        out = pa.BufferOutputStream()
        pq.write_table(rows.slice(start, end - start), out, compression="zstd")
        packed.append(out.getvalue().to_pybytes())
    return pa.record_batch([pa.array(ids, pa.int32()), pa.array(packed, pa.binary())], names=["id", "rows"])


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that :func:`pack_by_id` packed."""
    for batch in batches:
        for packed in batch.column("rows"):
            yield from pq.ParquetFile(pa.BufferReader(packed.as_buffer())).iter_batches()


def _gf2_times(matrix: list[int], vector: int) -> int:
    total, i = 0, 0
    while vector:
        if vector & 1:
            total ^= matrix[i]
        vector >>= 1
        i += 1
    return total


def _gf2_square(matrix: list[int]) -> list[int]:
    return [_gf2_times(matrix, matrix[n]) for n in range(32)]


def crc32_combine(crc1: int, crc2: int, length2: int) -> int:
    """The CRC-32 of ``A + B`` from ``crc(A)``, ``crc(B)`` and ``len(B)``, by the method of zlib's ``crc32_combine``.

    Appending ``B`` acts on the state of ``A`` as a linear map over GF(2)
    (advance by ``len(B)`` zero bytes); the map is built by repeated squaring
    of the one-zero-bit operator, so the cost grows with ``log(len(B))``.
    """
    if length2 <= 0:
        return crc1
    odd = [0xEDB88320] + [1 << n for n in range(31)]
    even = _gf2_square(odd)
    odd = _gf2_square(even)
    while True:
        even = _gf2_square(odd)
        if length2 & 1:
            crc1 = _gf2_times(even, crc1)
        length2 >>= 1
        if not length2:
            break
        odd = _gf2_square(even)
        if length2 & 1:
            crc1 = _gf2_times(odd, crc1)
        length2 >>= 1
        if not length2:
            break
    return crc1 ^ crc2


def segment_crcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run of equal ``range_id`` in the partition: its CRC-32 from zero and its byte length."""
    part = TaskContext.get().partitionId()
    segments: list[list[int]] = []
    for batch in batches:
        for rid, key in zip(batch.column("range_id").to_pylist(), batch.column("row_key").to_pylist()):
            if not segments or segments[-1][0] != rid:
                segments.append([rid, 0, 0])
            seg = segments[-1]
            seg[1] = zlib.crc32(key, seg[1])
            seg[2] += len(key)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([part] * len(segments), pa.int32()),
            pa.array(list(range(len(segments))), pa.int32()),
            pa.array([s[0] for s in segments], pa.int32()),
            pa.array([s[1] for s in segments], pa.int64()),
            pa.array([s[2] for s in segments], pa.int64()),
        ],
        names=["part", "position", "range_id", "crc", "length"],
    )


def running_crc_from(starts: dict[int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """CRC-32 over the concatenation of a range's keys so far, for rows sorted by ``(range_id, row_key)``.

    The partition's first range continues from ``starts[partition]``; later ranges start at zero.
    """
    part = TaskContext.get().partitionId()
    current, state, first = None, 0, True
    for batch in batches:
        ranges = batch.column("range_id").to_pylist()
        keys = batch.column("row_key").to_pylist()
        out = []
        for rid, key in zip(ranges, keys):
            if rid != current:
                current, state = rid, (starts.get(part, 0) if first else 0)
                first = False
            state = zlib.crc32(key, state)
            out.append(state)
        yield pa.RecordBatch.from_arrays(
            [batch.column("range_id"), batch.column("row_key"), pa.array(out, pa.int64())],
            names=["range_id", "row_key", "crc"],
        )


LOCAL_CUMSUM_SCHEMA = "row_key BINARY, cells BIGINT, _part INT, _local BIGINT, _local_n BIGINT"


def local_cumsum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running sum of ``cells`` and running row count within the partition, tagged with its number."""
    part = TaskContext.get().partitionId()
    carried, seen = 0, 0
    for batch in batches:
        counts = batch.column("cells").to_numpy(zero_copy_only=False).astype("int64")
        local = counts.cumsum() + carried
        ordinal = np.arange(seen + 1, seen + len(counts) + 1, dtype="int64")
        if len(local):
            carried = int(local[-1])
            seen += len(counts)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row_key"),
                batch.column("cells"),
                pa.array(np.full(len(counts), part, dtype="int32")),
                pa.array(local),
                pa.array(ordinal),
            ],
            names=["row_key", "cells", "_part", "_local", "_local_n"],
        )


# Edit numbers of puts that the table held before all edits, and of spans that nothing ends.
BEFORE_EDITS, NEVER = -(1 << 63), (1 << 63) - 1


class NewestLive:
    """The newest live put of one column while edits go by, from its spans in the order they begin.

    Only puts that can still become the newest are held: those that outlive every newer one.
    """

    def __init__(self, column: tuple) -> None:
        self.column = column
        self.held: list[tuple[int, int, bytes]] = []  # (ts, until, value), newest first
        self.shown: tuple[int, bytes] | None = None

    def _change(self, edit_id: int) -> Iterator[tuple]:
        old, new = self.shown, (self.held[0][0], self.held[0][2]) if self.held else None
        self.shown = new
        if old != new and edit_id != BEFORE_EDITS:
            change = "insert" if old is None else "delete" if new is None else "update"
            yield edit_id, *self.column, change, *(old or (None, None)), *(new or (None, None))

    def ends_before(self, edit_id: int) -> Iterator[tuple]:
        """Changes by spans that end before ``edit_id``; those that end with it are dropped without a word."""
        while self.held and self.held[0][1] <= edit_id:
            ended = self.held[0][1]
            while self.held and self.held[0][1] <= ended:
                self.held.pop(0)
            if ended < edit_id:
                yield from self._change(ended)

    def begins(self, edit_id: int, until: int, ts: int, value: bytes) -> Iterator[tuple]:
        """Changes up to and with the edit that makes a put live."""
        yield from self.ends_before(edit_id)
        at = bisect_left(self.held, -ts, key=lambda put: -put[0])
        if at == 0 or self.held[at - 1][1] < until:
            end = at
            while end < len(self.held) and self.held[end][1] <= until:
                end += 1
            self.held[at:end] = [(ts, until, value)]
        yield from self._change(edit_id)


def follow_newest_live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The changes of every column, from spans sorted by column and ``since``."""
    schema = pa.schema(
        [("edit_id", pa.int64()), ("row_key", pa.binary()), ("family", pa.string()), ("qualifier", pa.binary()),
         ("change", pa.string()), ("old_ts", pa.int64()), ("old_value", pa.binary()), ("new_ts", pa.int64()), ("new_value", pa.binary())]
    )

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    state: NewestLive | None = None
    found: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("row_key", "family", "qualifier", "since", "until", "ts", "value"))):
            if state is None or state.column != row[:3]:
                if state is not None:
                    found.extend(state.ends_before(NEVER))
                state = NewestLive(row[:3])
            found.extend(state.begins(*row[3:]))
            if len(found) >= 1000:
                yield as_batch(found)
                found = []
    if state is not None:
        found.extend(state.ends_before(NEVER))
    if found:
        yield as_batch(found)


def assign_lanes(units: pd.DataFrame, lanes: int) -> pd.DataFrame:
    """Deal units to lanes, the largest first and each to the lane with the fewest cells so far; ties take the first."""
    ordered = units.sort_values(["cells_copied", "unit"], ascending=[False, True], ignore_index=True)
    free = [(0, lane, 0) for lane in range(1, lanes + 1)]  # cells, lane, units
    placed = []
    for cells in ordered["cells_copied"]:
        busy, lane, before = heappop(free)
        placed.append((lane, before, busy))
        heappush(free, (busy + cells, lane, before + 1))
    return ordered.assign(**dict(zip(("lane", "wave", "starts_after"), map(list, zip(*placed)))))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
