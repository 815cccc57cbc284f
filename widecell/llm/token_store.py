"""Token-id store: documents compressed one by one with a shared zstandard dictionary, with an offset index.

A store is a folder with two Parquet tables.  ``dictionary`` holds one row:
the dictionary trained on serialized id arrays, and its SHA-256.  ``segments``
holds the documents in ascending id order.  A segment is one row: the frames
of some hundred documents end to end in ``frames``, the ids of these documents
and the end of each frame (the offset index), and the dictionary's hash.  A
short document is read by finding its segment from ``first_id`` and
``last_id`` and decompressing its frame alone.

Spark writes and reads both tables, so a store can lie wherever Spark can
write, and a lost task leaves nothing behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from widecell.llm import words
from widecell.llm.tokens import encoder, with_end

DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARACTERS = 8000
SEGMENT_BYTES = 1 << 20
SEGMENT_SCHEMA = """part int, segment int, tokens_before long, n_tokens long, first_id long, last_id long,
    doc_ids array<long>, frame_ends array<long>, width int, dictionary_sha256 string, frames binary"""


def train_dictionary(rows: DataFrame, definition: str, end_id: int, width: int) -> bytes:
    """A dictionary from the id arrays of at most ``SAMPLE_DOCUMENTS`` texts, one of each group of a text hash.

    The sample is bounded, so it is encoded on the driver.  Too few or too small texts give an empty dictionary.
    """
    drawn = rows.select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"), F.xxhash64("text").alias("draw"))
    sample = drawn.groupBy(F.pmod("draw", F.lit(SAMPLE_DOCUMENTS))).agg(F.min_by("text", "draw").alias("text"))
    texts = pa.array(sorted(r.text for r in sample.collect()), pa.string())
    ids, cuts = with_end(*encoder(definition).encode(*words.buffer(texts)), end_id)
    samples = [ids[a:b].astype(f"<u{width}").tobytes() for a, b in zip(cuts, cuts[1:])]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode whole texts, end each with ``end_id``, and write them as a new store at ``path``.

    A null text is empty.  Rows with a null id come first, and rows that repeat an id are stored side by side.
    Other columns are ignored.  An empty table gives a store without segments.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = 2 if max(encoder(definition).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    trained = train_dictionary(rows, definition, end_id, width)
    digest = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(digest, bytearray(trained))], "sha256 string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )
    shared = spark.sparkContext.broadcast((definition, trained))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, trained = shared.value
        encode = encoder(definition).encode
        compress = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(trained)).compress
        part, number, before = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int | None, bytes]] = []
        tokens = size = 0

        def segment() -> pa.RecordBatch:
            keys, frames = zip(*held)
            row = {
                "part": part, "segment": number, "tokens_before": before, "n_tokens": tokens,
                "first_id": keys[0], "last_id": keys[-1], "doc_ids": keys,
                "frame_ends": np.cumsum([len(f) for f in frames]).tolist(),
                "width": width, "dictionary_sha256": digest, "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_SEGMENT)

        for batch in words.slices(batches, "text"):
            ids, cuts = with_end(*encode(*words.buffer(batch.column("text"))), end_id)
            flat = ids.astype(f"<u{width}")
            for i, key in enumerate(batch.column("id").to_pylist()):
                held.append((key, compress(flat[cuts[i] : cuts[i + 1]].tobytes())))
                tokens += int(cuts[i + 1] - cuts[i])
                size += len(held[-1][1])
                if size >= SEGMENT_BYTES:
                    yield segment()
                    number, before, held, tokens, size = number + 1, before + tokens, [], 0, 0
        if held:
            yield segment()

    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", "text")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(f"{path}/segments")


_ARROW_SEGMENT = pa.schema(
    {
        "part": pa.int32(), "segment": pa.int32(), "tokens_before": pa.int64(), "n_tokens": pa.int64(),
        "first_id": pa.int64(), "last_id": pa.int64(), "doc_ids": pa.list_(pa.int64()),
        "frame_ends": pa.list_(pa.int64()), "width": pa.int32(), "dictionary_sha256": pa.string(),
        "frames": pa.binary(),
    }
)


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  With ``doc_ids``, only the segments that can hold these
    documents are read, and only their frames decompressed.
    """
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")
    # One row per write task: the ids that all earlier tasks wrote.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    if doc_ids is not None:
        inside = [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in doc_ids]
        stored = stored.where(F.greatest(F.lit(False), F.lit(False), *inside))
    [(digest, trained)] = spark.read.parquet(f"{path}/dictionary").select("sha256", "content").collect()
    shared = spark.sparkContext.broadcast((digest, bytes(trained), None if doc_ids is None else frozenset(doc_ids)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, trained, wanted = shared.value
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != digest:
                    raise ValueError(f"segment {row['part']}/{row['segment']} was written with another dictionary")
                yield _decoded(row, decompress, wanted)

    return stored.join(F.broadcast(bases), "part").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def _decoded(row: dict, decompress, wanted: frozenset[int] | None) -> pa.RecordBatch:
    keys, ends, frames = row["doc_ids"], row["frame_ends"], row["frames"]
    start, found = row["base"] + row["tokens_before"], []
    for key, a, b in zip(keys, [0, *ends], ends):
        frame = frames[a:b]
        n = zstandard.frame_content_size(frame) // row["width"]
        if wanted is None or key in wanted:
            ids = np.frombuffer(decompress(frame), f"<u{row['width']}").astype("<u4")
            found.append((key, start, n, ids.tobytes()))
        start += n
    columns = zip(*found) if found else ([], [], [], [])
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "start", "n_tokens", "ids"]
    )


def stored_digests(stored: DataFrame) -> DataFrame:
    """The documents of a store with a CRC-32 in place of their ids."""
    return stored.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
