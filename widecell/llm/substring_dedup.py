"""Exact substring dedup over all documents by super-k-mer partitioning.

A window is a fixed number of consecutive words.  Its minimiser is the
smallest hash among the short word groups inside it, so equal windows have
equal minimisers, and neighbouring windows mostly share one.  Such a run of
windows, a super-k-mer, travels as one packed string to the bucket of its
minimiser instead of window by window.  There, sorting all windows of the
bucket counts each exactly.

Copies do not pile up: a task sends a super-k-mer once per slice of its input,
with its count, and what the buckets find goes back by joining on the
super-k-mers, which Spark splits where one is frequent.

A passage that many different texts share gives its minimiser many different
super-k-mers.  Windows are therefore counted first, and where a minimiser has
too many for one bucket, each of its windows is a super-k-mer of its own and
goes, as a hash, to the bucket of that hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm import words
from widecell.llm.spans import marked, with_spans

WINDOW = 35
GROUP = 4
SLICE_BYTES = 8 << 20
MOST_WINDOWS = 1 << 20
_CELLS_PER_BUCKET = 256


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if width < size else values


class SuperKmers:
    """The super-k-mers of a batch of texts, as ranges of words ``begin`` to ``end`` with their keys.

    ``frequent`` says of every cell of minimisers whether their windows stay ``single``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, window: int, frequent: np.ndarray | None = None) -> None:
        self.words = words.split_words(data, bounds)
        self.hashes = self.words.hashes()
        at = np.flatnonzero(words.windows_inside(self.words, window))
        self.text = np.zeros(0, np.int64)
        self.begin = self.end = self.text
        self.minimiser = self.content = np.zeros(0, np.uint64)
        self.single = np.zeros(0, dtype=bool)
        if not len(at):
            return
        size = min(GROUP, window)
        lows = sliding_minimum(words.window_hashes(self.hashes, size), window - size + 1)[at]
        text = self.words.text_of()[at]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (lows[1:] != lows[:-1]) | (text[1:] != text[:-1])
        single = np.zeros(len(at), dtype=bool)
        if frequent is not None and frequent.any():
            single = frequent[lows % np.uint64(len(frequent))]
            new |= single
        first = np.flatnonzero(new)
        self.single = single[first]
        self.text, self.minimiser, self.begin = text[first], lows[first], at[first]
        self.end = at[np.append(first[1:], len(at)) - 1] + window
        self.content = words.sequence_hashes(self.hashes, self.begin, self.end)


def _frequent_cells(texts: DataFrame, window: int, buckets: int) -> np.ndarray:
    """For every cell of minimisers, whether more than ``MOST_WINDOWS`` windows would travel for it.

    A minimiser never has more windows than its cell, so none that is too frequent is missed.
    """
    cells, most = buckets * _CELLS_PER_BUCKET, MOST_WINDOWS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(cells, np.int64)
        for batch in words.slices(batches, "text", SLICE_BYTES):
            found = SuperKmers(*words.buffer(batch.column("text")), window)
            sent = np.unique(found.content, return_index=True)[1]
            np.add.at(sums, (found.minimiser[sent] % np.uint64(cells)).astype(np.int64), (found.end - found.begin)[sent] - window + 1)
        sums = sums.reshape(buckets, -1)
        for bucket in np.flatnonzero(sums.any(axis=1)).tolist():
            packed = pa.array([zstandard.compress(sums[bucket].tobytes())], pa.binary())
            yield words.batch(bucket=pa.array([bucket], pa.int32()), sums=packed)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                part = np.frombuffer(zstandard.decompress(row["sums"]), np.int64)
                sums[row["bucket"]] = sums.get(row["bucket"], 0) + part
        for bucket, total in sums.items():
            yield words.batch(cell=bucket * _CELLS_PER_BUCKET + np.flatnonzero(total > most))

    counted = texts.mapInArrow(count, "bucket int, sums binary").repartitionById(buckets, "bucket")
    frequent = np.zeros(cells, dtype=bool)
    frequent[[row.cell for row in counted.mapInArrow(add, "cell long").collect()]] = True
    return frequent


def _pack(window: int, buckets: int, frequent: np.ndarray):
    """Map side: per slice and bucket, its distinct super-k-mers as one compressed string, with their counts.

    Single windows have a row of their own with minimisers, contents and counts, and no string.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(6).compress
        for batch in words.slices(batches, "text", SLICE_BYTES):
            data, bounds = words.buffer(batch.column("text"))
            found = SuperKmers(data, bounds, window, frequent)
            bucket = (np.where(found.single, found.content, found.minimiser) % np.uint64(buckets)).astype(np.int64)
            part = 2 * bucket + found.single
            order = np.lexsort((found.content, found.minimiser, part))
            low, content = found.minimiser[order], found.content[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (low[1:] != low[:-1]) | (content[1:] != content[:-1])
            first = np.flatnonzero(new)
            counts = np.diff(np.append(first, len(order)))
            kept = order[first]
            raw = data.tobytes()
            starts, ends = found.words.starts[found.begin[kept]], found.words.ends[found.end[kept] - 1]
            cuts = np.flatnonzero(np.diff(part[kept], prepend=-1, append=2 * buckets))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if found.single[kept[a]]:
                    numbers = np.stack([low[first[a:b]].view(np.int64), content[first[a:b]].view(np.int64), counts[a:b]])
                    yield words.batch(
                        bucket=pa.array([bucket[kept[a]]], pa.int32()),
                        numbers=pa.array([compress(numbers.tobytes())], pa.binary()),
                        strings=pa.array([None], pa.binary()),
                    )
                    continue
                strings = [raw[s:e] for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())]
                numbers = np.stack([counts[a:b], ends[a:b] - starts[a:b]])
                yield words.batch(
                    bucket=pa.array([bucket[kept[a]]], pa.int32()),
                    numbers=pa.array([compress(numbers.tobytes())], pa.binary()),
                    strings=pa.array([compress(b"".join(strings))], pa.binary()),
                )

    return pack


def _repeated_singles(singles: list[np.ndarray], window: int) -> Iterator[pa.RecordBatch]:
    """The single windows of a bucket that occur more than once."""
    low, content, copies = np.concatenate(singles, axis=1)
    order = np.lexsort((low, content))
    low, content = low[order], content[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (content[1:] != content[:-1])
    first = np.flatnonzero(new)
    repeated = first[np.add.reduceat(copies[order], first) > 1]
    for a in range(0, len(repeated), 1 << 16):
        part = repeated[a : a + (1 << 16)]
        yield words.batch(minimiser=low[part], content=content[part], lo=np.zeros_like(part), hi=np.full_like(part, window))


def _count(window: int):
    """Reduce side: sort the windows of a bucket and give out the word ranges that occur more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        keys, counts, windows, owners, singles, total = [], [], [], [], [], 0
        for batch in batches:
            for packed in batch.to_pylist():
                if packed["strings"] is None:
                    singles.append(np.frombuffer(decompress(packed["numbers"]), np.int64).reshape(3, -1))
                    continue
                copies, lengths = np.frombuffer(decompress(packed["numbers"]), np.int64).reshape(2, -1)
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                # All windows of a packed string share their minimiser, so each string is one super-k-mer again.
                found = SuperKmers(np.frombuffer(decompress(packed["strings"]), np.uint8), bounds, window)
                inside = words.windows_inside(found.words, window)
                windows.append(words.window_hashes(found.hashes, window)[inside])
                owners.append((found.words.text_of()[: len(inside)][inside] + total).astype(np.int32))
                keys.append(np.stack([found.minimiser, found.content]))
                counts.append(copies)
                total += len(copies)
        if singles:
            yield from _repeated_singles(singles, window)
            singles.clear()
        if not total:
            return
        low, content = np.concatenate(keys, axis=1)
        copies, owner = np.concatenate(counts), np.concatenate(owners)
        del keys, counts, owners
        # Equal windows have equal minimisers; adding these to the hash makes a window's identity 128 bits wide.
        window_hash = np.concatenate(windows)
        del windows
        order = np.argsort(window_hash)
        ranked, lows = window_hash[order], low[owner[order]]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (ranked[1:] != ranked[:-1]) | (lows[1:] != lows[:-1])
        first = np.flatnonzero(new)
        sums = np.add.reduceat(copies[owner[order]], first)
        repeated = np.zeros(len(order), dtype=bool)
        repeated[order] = np.repeat(sums > 1, np.diff(np.append(first, len(order))))
        # Merge neighbouring repeated windows of one super-k-mer into ranges of its words.
        at = np.flatnonzero(repeated)
        begins = np.ones(len(at), dtype=bool)
        begins[1:] = (np.diff(at) > 1) | (owner[at][1:] != owner[at][:-1])
        runs = np.flatnonzero(begins)
        last = at[np.append(runs[1:], len(at)) - 1] if len(at) else at
        origin = np.searchsorted(owner, np.arange(total))
        who = owner[at[runs]]
        # Several slices may have sent the same super-k-mer; one of them speaks for all.
        table = np.stack([low[who].view(np.int64), content[who].view(np.int64), at[runs] - origin[who], last - origin[who] + window])
        table = np.unique(table, axis=1)
        for a in range(0, table.shape[1], 1 << 16):
            part = table[:, a : a + (1 << 16)]
            yield words.batch(minimiser=part[0], content=part[1], lo=part[2], hi=part[3])

    return count


def _occurrences(window: int, frequent: np.ndarray):
    """Where each super-k-mer lies."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = SuperKmers(*words.buffer(batch.column("text")), window, frequent)
            rows = batch.select(["id", "mark"]).take(pa.array(found.text))
            yield words.batch(
                minimiser=found.minimiser.view(np.int64),
                content=found.content.view(np.int64),
                id=rows.column("id"),
                mark=rows.column("mark"),
                at=found.begin - found.words.first[found.text],
            )

    return find


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        found = words.split_words(*words.buffer(batch.column("text")))
        spans = batch.column("spans")
        owner = np.repeat(np.arange(batch.num_rows), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        flat = spans.flatten()
        change = np.zeros(len(found.starts) + 1, np.int64)
        np.add.at(change, found.first[owner] + flat.field("lo").to_numpy(), 1)
        np.add.at(change, found.first[owner] + flat.field("hi").to_numpy(), -1)
        gone = np.cumsum(change[:-1]) > 0
        raw, texts = found.data.tobytes(), []
        starts, ends = found.starts.tolist(), found.ends.tolist()
        left = np.flatnonzero(~gone)
        cuts = np.searchsorted(left, found.first).tolist()
        left = left.tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            texts.append(b" ".join([raw[starts[k] : ends[k]] for k in left[a:b]]))
        yield words.batch(
            id=batch.column("id"),
            text=pa.array(texts, pa.binary()).cast(pa.string()),
            n_words=found.counts(),
            n_removed=found.counts() - np.diff(cuts),
        )


def _packed(texts: DataFrame, window: int, buckets: int, frequent: np.ndarray) -> DataFrame:
    """What travels to the buckets."""
    return texts.mapInArrow(_pack(window, buckets, frequent), "bucket int, numbers binary, strings binary")


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words that also starts anywhere else.

    All occurrences go, also within one document, and windows are judged on the input, not on what is left.
    Returns one row per input row: the id, ``text`` (the words that stay, joined by one space), ``n_words`` and
    ``n_removed``.  A null text is empty; texts shorter than a window keep all words.  Rows that repeat id and text
    are occurrences of each other.  An empty table gives no row, and other columns are ignored.
    """
    spark = docs.sparkSession
    rows = marked(docs.select(id_column, text_column), id_column, text_column)
    kind = rows.schema["id"].dataType.simpleString()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frequent = _frequent_cells(rows.select("text"), window, buckets)
    repeated = _packed(rows.select("text"), window, buckets, frequent).repartitionById(buckets, "bucket").mapInArrow(
        _count(window), "minimiser long, content long, lo long, hi long"
    )
    places = rows.select("id", "text", "mark").mapInArrow(_occurrences(window, frequent), f"minimiser long, content long, id {kind}, mark long, at long")
    spans = places.join(repeated, ["minimiser", "content"]).select(
        "id", "mark", (F.col("at") + F.col("lo")).alias("lo"), (F.col("at") + F.col("hi")).alias("hi")
    )
    return (
        with_spans(rows, spans)
        .mapInArrow(_without_spans, f"id {kind}, text string, n_words long, n_removed long")
        .withColumnRenamed("id", id_column)
    )


def kept_digests(cleaned: DataFrame) -> DataFrame:
    """Cleaned documents with a SHA-256 in place of their text."""
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")
