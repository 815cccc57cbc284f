"""Exact dedup of texts by Grace hash deduplication.

Texts are equal when they are the same after white space is deleted.  Every
task first collapses the copies among its own rows, so a text with millions
of copies leaves each task once, with its count.  What is left is shuffled by
content hash.  A receiving task puts its records into an open-addressing
table that compares complete contents; when the distinct contents outgrow the
table's memory, table and remaining records are partitioned into spill files
by further hash bits, and each file is processed the same way.  Spill files
are anonymous scratch of one task: they vanish with it, and nothing else reads
them.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
TABLE_BYTES = 96 << 20
_FANOUT_BITS = 4


@dataclass(slots=True)
class Copies:
    """One distinct content: how many rows hold it, and the row that stays."""

    hash: int
    content: bytes
    count: int
    length: int
    id: object

    def rank(self) -> tuple:
        return (-self.length, self.id is None, self.id)

    def merge(self, other: Copies) -> None:
        self.count += other.count
        if other.length > self.length or other.length == self.length and other.rank() < self.rank():
            self.length, self.id = other.length, other.id


class ContentTable:
    """Open addressing with linear probing; a slot matches only if the complete contents are equal."""

    def __init__(self) -> None:
        self.entries: list[Copies] = []
        self.bytes = 0
        self._slots = np.full(1024, -1, np.int64)

    def add(self, record: Copies) -> None:
        slot = self._find(record)
        if self._slots[slot] >= 0:
            self.entries[self._slots[slot]].merge(record)
            return
        self._slots[slot] = len(self.entries)
        self.entries.append(record)
        self.bytes += len(record.content) + 200
        if 2 * len(self.entries) > len(self._slots):
            self._slots = np.full(4 * len(self._slots), -1, np.int64)
            for index, entry in enumerate(self.entries):
                self._slots[self._find(entry)] = index

    def _find(self, record: Copies) -> int:
        slots, mask = self._slots, len(self._slots) - 1
        slot = record.hash & mask
        while (index := slots[slot]) >= 0:
            entry = self.entries[index]
            if entry.hash == record.hash and entry.content == record.content:
                break
            slot = (slot + 1) & mask
        return slot


def grace_groups(records: Iterable[Copies], memory: int = TABLE_BYTES, depth: int = 0) -> Iterator[Copies]:
    """Merge records of equal content, spilling to partition files whenever the table outgrows ``memory``."""
    table, records = ContentTable(), iter(records)
    shift = 64 - _FANOUT_BITS * (depth + 1)
    for record in records:
        table.add(record)
        if table.bytes > memory and shift >= 0 and len(table.entries) > 1:
            break
    else:
        yield from table.entries
        return
    files = [tempfile.TemporaryFile() for _ in range(1 << _FANOUT_BITS)]
    try:
        for source in (table.entries, records):
            for r in source:
                pickle.dump((r.hash, r.content, r.count, r.length, r.id), files[r.hash >> shift & len(files) - 1])
        del table
        for file in files:
            file.seek(0)
            yield from grace_groups(_spilled(file), memory, depth + 1)
            file.close()
    finally:
        for file in files:
            file.close()


def _spilled(file) -> Iterator[Copies]:
    while True:
        try:
            yield Copies(*pickle.load(file))
        except EOFError:
            return


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map side: the distinct contents of a task's own rows, given out whenever the table is full."""
    table, kind = ContentTable(), pa.null()
    delete = WHITE_SPACE.encode()
    for batch in batches:
        ids, texts, lengths = (batch.column(i) for i in range(3))
        kind = ids.type
        for key, text, length in zip(ids.to_pylist(), texts, lengths.to_pylist()):
            content = text.as_buffer().to_pybytes().translate(None, delete)
            table.add(Copies(xxhash.xxh3_64_intdigest(content), content, 1, length, key))
            if table.bytes > TABLE_BYTES // 4:
                yield from _contents(table.entries, kind)
                table = ContentTable()
    yield from _contents(table.entries, kind)


def _contents(entries: list[Copies], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(entries), 512):
        part = entries[at : at + 512]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.array([e.hash for e in part], np.uint64).view(np.int64)),
                pa.array([e.content for e in part], pa.binary()),
                pa.array([e.count for e in part], pa.int64()),
                pa.array([e.length for e in part], pa.int64()),
                pa.array([e.id for e in part], kind),
            ],
            names=["hash", "content", "count", "length", "id"],
        )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce side: one row per distinct content, named by its SHA-256."""
    kinds: list[pa.DataType] = []

    def records() -> Iterator[Copies]:
        for batch in batches:
            kinds[:] = [batch.column("id").type]
            hashes = batch.column("hash").to_numpy().view(np.uint64).tolist()
            rest = (batch.column(c).to_pylist() for c in ("content", "count", "length", "id"))
            for row in zip(hashes, *rest):
                yield Copies(*row)

    def out(found: list[tuple]) -> pa.RecordBatch:
        digest, keep, length, size = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array(digest), pa.array(keep, kinds[0]), pa.array(length, pa.int64()), pa.array(size, pa.int64())],
            names=["text_sha256", "keep_id", "keep_length", "group_size"],
        )

    found: list[tuple] = []
    for group in grace_groups(records()):
        found.append((hashlib.sha256(group.content).hexdigest(), group.id, group.length, group.count))
        if len(found) == 4096:
            yield out(found)
            found = []
    if found:
        yield out(found)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group rows whose texts are equal without white space, and name the row of each group that stays.

    Returns one row per input row: the id, ``keep_id`` (the longest original text, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.  A null text counts as
    empty, and all empty texts form one group.  A null id loses against any other id of the same length.
    Rows that repeat both id and text are reported alike, so both are kept or neither.  No row gives no row;
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.char_length(text).cast("long").alias("length"))
    kind = rows.schema["id"].dataType.simpleString()
    distinct = rows.mapInArrow(_collapse, f"hash long, content binary, count long, length long, id {kind}")
    groups = distinct.repartition("hash").mapInArrow(
        _merge, f"text_sha256 string, keep_id {kind}, keep_length long, group_size long"
    )
    members = rows.select(
        "id", "length", F.sha2(F.translate("text", WHITE_SPACE, ""), 256).alias("text_sha256")
    )
    return members.join(groups, "text_sha256").select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("keep_length"))).alias("kept"),
        "text_sha256",
    )
