"""Compress vectors to one byte per part with codebooks fitted by exact integer k-means.

Each task cuts its vectors into parts, and sorts the points of every part along
a Hilbert curve, so that neighbours in the order are near each other in space.
The sorted points lie flat in blocks; a block also keeps the box around its
points and their sum.  In every round the distances from a box to the codebook
entries tell which entries can be nearest to any of its points at all; only
these are compared with the points, and where a single one is left, the
block's sum is all that is needed.

Components are integers throughout, so results are exact and do not depend on
how Spark deals the vectors to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.llm.spans import rest_of_row
from widecell.session import checkpoint_root

SCALE = 1024
LARGEST = 16384
BLOCK_POINTS = 64
_CHUNK_VECTORS = 8192
_AXES, _AXIS_BITS = 16, 4


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of points along a Hilbert curve through their 16 widest axes, by Skilling's bit transposition."""
    low, high = points.min(axis=0), points.max(axis=0)
    widest = np.sort(np.argsort(low - high, kind="stable")[:_AXES])
    low, width = low[widest], (high - low)[widest] + 1
    axes = list((((points[:, widest] - low) << _AXIS_BITS) // width).astype(np.uint64).T)
    for bit in range(_AXIS_BITS - 1, 0, -1):
        lower = np.uint64((1 << bit) - 1)
        for i, axis in enumerate(axes):
            on = (axis >> np.uint64(bit) & np.uint64(1)).astype(bool)
            swap = np.where(on, 0, (axes[0] ^ axis) & lower).astype(np.uint64)
            axes[0] = axes[0] ^ np.where(on, lower, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.uint64)
    for bit in range(_AXIS_BITS - 1, 0, -1):
        turn ^= np.where(axes[-1] >> np.uint64(bit) & np.uint64(1), np.uint64((1 << bit) - 1), np.uint64(0))
    key = np.zeros(len(points), np.uint64)
    for bit in range(_AXIS_BITS - 1, -1, -1):
        for axis in axes:
            key = key << np.uint64(1) | ((axis ^ turn) >> np.uint64(bit) & np.uint64(1))
    return key


class Blocks:
    """The points of one part of a chunk of vectors, in blocks along the curve."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.begins = np.arange(0, len(points), BLOCK_POINTS)
        self.ends = np.append(self.begins[1:], len(points))
        self.low = np.minimum.reduceat(points, self.begins)
        self.high = np.maximum.reduceat(points, self.begins)
        self.sums = np.add.reduceat(points, self.begins)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block, which entries may be nearest to one of its points: those whose least distance to the box
        is no more than the largest distance that any single entry can have."""
        least = np.zeros((len(self.low), len(entries)), np.int64)
        most = np.zeros_like(least)
        for axis in range(entries.shape[1]):
            below = self.low[:, axis, None] - entries[:, axis]
            above = entries[:, axis] - self.high[:, axis, None]
            least += np.maximum(np.maximum(below, above), 0) ** 2
            most += np.minimum(below, above) ** 2
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, entries: np.ndarray) -> np.ndarray:
        """The nearest entry of every point; the first of equally near ones."""
        found = np.empty(len(self.points), np.int64)
        # Whole numbers below 2 ** 53 are exact as floats, which multiply faster.
        reach = max(int(np.abs(self.points).max()), int(np.abs(entries).max()))
        kind = np.float64 if 4 * entries.shape[1] * reach**2 < 1 << 53 else np.int64
        points, wide = self.points.astype(kind), entries.astype(kind)
        length, twice = (wide**2).sum(axis=1), 2 * wide.T
        for begin, end, possible in zip(self.begins, self.ends, self.shortlists(entries)):
            listed = np.flatnonzero(possible)
            if len(listed) == 1:
                found[begin:end] = listed[0]
            else:
                found[begin:end] = listed[(length[listed] - points[begin:end] @ twice[:, listed]).argmin(axis=1)]
        return found

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many points are nearest to each entry, and their sums."""
        found, sums = self.nearest(entries), np.zeros_like(entries)
        alone = np.maximum.reduceat(found, self.begins) == np.minimum.reduceat(found, self.begins)
        np.add.at(sums, found[self.begins[alone]], self.sums[alone])
        rest = ~np.repeat(alone, self.ends - self.begins)
        np.add.at(sums, found[rest], self.points[rest])
        return np.bincount(found, minlength=len(entries)), sums


def _sorted_chunks(rows: DataFrame, parts: int, length: int) -> DataFrame:
    """Chunks of vectors as ``(rows, order, points)``: the other columns, and per part the curve order and the points."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _CHUNK_VECTORS):
                batch = whole.slice(at, _CHUNK_VECTORS)
                flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                cut = np.floor(flat * SCALE).astype(np.int64).reshape(batch.num_rows, parts, length // parts)
                order = [np.argsort(hilbert_keys(cut[:, p]), kind="stable") for p in range(parts)]
                points = np.stack([cut[o, p] for p, o in enumerate(order)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("row")),
                        pa.array([np.stack(order).astype(np.int32).tobytes()]),
                        pa.array([points.astype(np.int32).tobytes()]),
                    ],
                    names=["rows", "order", "points"],
                )

    held = T.StructType([
        T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)),
        T.StructField("order", T.BinaryType()),
        T.StructField("points", T.BinaryType()),
    ])
    return rows.mapInArrow(sort, held)


def _numbers(chunk: dict, parts: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.frombuffer(chunk["order"], np.int32).reshape(parts, -1)
    return order, np.frombuffer(chunk["points"], np.int32).astype(np.int64).reshape(parts, order.shape[1], -1)


def _improved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry replaced by the mean, rounded down, of the points nearest to it, if any."""
    parts, entries, length = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros_like(books)
        for batch in batches:
            for chunk in batch.select(["order", "points"]).to_pylist():
                for part, points in enumerate(_numbers(chunk, parts)[1]):
                    more = Blocks(points).totals(books[part])
                    counts[part] += more[0]
                    sums[part] += more[1]
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"],
        )

    added = chunks.mapInArrow(add, "part long, entry long, n long, sums array<long>").groupBy("part", "entry")
    means = added.agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(length))).alias("sums"))
    books = books.copy()
    for row in means.collect():  # one row per codebook entry at most
        books[row.part, row.entry] = np.array(row.sums) // row.n
    return books


def compress(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    parts: int = 4, entries: int = 256, rounds: int = 4,
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by the nearest codebook entry of each of its parts.

    A component x counts as ``floor(1024 * x)``.  The codebooks start as the parts of the vectors with the smallest
    ids and are improved in ``rounds`` rounds.  Returns ``row`` (all columns but the vector), ``code`` (two hex
    digits per part) and ``error`` (the squared distance to the entries), and the codebooks as an array of parts,
    entries and components.

    A vector is left out if it is null, has a null or non-finite component or one of 16384 or more, or is not as long
    as that with the smallest id.  That length must be a multiple of ``parts``.  With fewer vectors than ``entries``
    the codebooks are shorter; without any they are empty, and so is the result.  Equal vectors get equal codes, ids
    may repeat, and null ids come last.
    """
    checkpoint_root(vectors.sparkSession)
    if not 1 <= entries <= 256:
        raise ValueError(f"a code has room for 1 to 256 entries per part, got {entries}")
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = vectors.select(
        F.col(vector_column).alias("vector"), rest_of_row(vectors, vector_column), F.col(id_column).alias("id")
    ).where(F.col("vector").isNotNull() & usable)
    by_id = [F.col("id").asc_nulls_last(), "vector"]
    smallest = rows.orderBy(*by_id).select(F.size("vector").alias("n")).first()
    length = smallest.n if smallest else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    first = [r.vector for r in rows.orderBy(*by_id).limit(entries).select("vector").collect()]
    start = np.floor(np.array(first, np.float64).reshape(len(first), length) * SCALE).astype(np.int64)
    books = start.reshape(len(first), parts, length // parts).transpose(1, 0, 2)

    chunks = _sorted_chunks(rows.drop("id"), parts, length).checkpoint()
    for _ in range(rounds if length else 0):
        books = _improved(chunks, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                one = batch.slice(at, 1)
                order, points = _numbers(one.select(["order", "points"]).to_pylist()[0], parts)
                codes, error = np.empty(order.shape[::-1], np.uint8), np.zeros(order.shape[1], np.int64)
                for part in range(parts):
                    found = Blocks(points[part]).nearest(books[part])
                    codes[order[part], part] = found
                    error[order[part]] += ((points[part] - books[part][found]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [one.column("rows").flatten(), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)],
                    names=["row", "code", "error"],
                )

    told = T.StructType([rows.schema["row"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return chunks.mapInArrow(code, told), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def code_digests(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """The code and error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    found, books = compress(vectors, id_column, vector_column)
    codes = found.select(F.col(f"row.`{id_column}`").alias(id_column), F.col(f"row.`{label_column}`").alias("label"), "code", "error").checkpoint()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        id_column, "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
