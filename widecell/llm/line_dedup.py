"""Line dedup with overlapping three-line windows.

Every three consecutive lines of a document are hashed.  Of a window that
occurs more than once anywhere, the first occurrence in the order of document
id and position stays, and the lines that later occurrences cover are removed.
A removed line therefore always has an earlier equal line, so at least one copy
of every line is left in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.llm import words
from widecell.llm.spans import marked, with_spans

_SECOND_BASE = 0xC2B2AE3D27D4EB4F


def _filled_lines(data: np.ndarray, bounds: np.ndarray) -> words.Words:
    """Lines that hold a word, each from its first word to its last."""
    lines, found = words.split_lines(data, bounds), words.split_words(data, bounds)
    first, last = np.searchsorted(found.starts, lines.starts), np.searchsorted(found.starts, lines.ends)
    filled = np.flatnonzero(last > first)
    begin = np.searchsorted(filled, lines.first)
    return words.Words(data, found.starts[first[filled]], found.ends[last[filled] - 1], begin)


def _windows(size: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            lines = _filled_lines(*words.buffer(batch.column("text")))
            hashes = lines.hashes()
            at = np.flatnonzero(words.windows_inside(lines, size))
            text = lines.text_of()[at]
            rows = batch.select(["id", "mark"]).take(pa.array(text))
            yield words.batch(
                key=words.window_hashes(hashes, size)[at].view(np.int64),
                check=words.window_hashes(hashes, size, _SECOND_BASE)[at].view(np.int64),
                id=rows.column("id"),
                mark=rows.column("mark"),
                at=at - lines.first[text],
            )

    return hashed


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        data, bounds = words.buffer(batch.column("text"))
        lines, filled = words.split_lines(data, bounds), _filled_lines(data, bounds)
        gone = np.zeros(len(filled.starts), dtype=bool)
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            for span in spans or ():
                gone[filled.first[i] + span["lo"] : filled.first[i] + span["hi"]] = True
        drop = np.zeros(len(lines.starts), dtype=bool)
        drop[np.searchsorted(lines.ends, filled.starts[gone], "right")] = True
        raw, texts = data.tobytes(), []
        for i, text in enumerate(batch.column("text")):
            a, b = lines.first[i], lines.first[i + 1]
            if drop[a:b].any():
                kept = np.flatnonzero(~drop[a:b]) + a
                texts.append(b"\n".join(raw[lines.starts[k] : lines.ends[k]] for k in kept).decode())
            else:
                texts.append(text.as_py())
        yield words.batch(
            id=batch.column("id"),
            text=pa.array(texts, pa.string()),
            n_lines=filled.counts(),
            n_removed=np.bincount(filled.text_of()[gone], minlength=batch.num_rows),
            row=batch.column("row"),
        )


def drop_repeated_lines(
    docs: DataFrame, window: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove passages of ``window`` or more consecutive lines that occurred before.

    Returns one row per input row: the id, ``text`` without the removed lines, ``n_lines`` (lines with a word),
    ``n_removed``, and the other input columns as the struct ``row``.  Lines are compared from their first word to their last; lines without a word do not count and
    stay.  Texts with fewer lines than the window stay as they are, a null text becomes empty, and a text is empty
    when all of it occurred before.  Rows that repeat id and text have the same windows in the same place: all of
    them keep what the first keeps.  A null id comes first.  An empty table gives no row.
    """
    rows = marked(docs, id_column, text_column)
    kind = rows.schema["id"].dataType.simpleString()
    windows = rows.select("id", "text", "mark").mapInArrow(_windows(window), f"key long, check long, id {kind}, mark long, at long")
    repeated = (
        windows.groupBy("key", "check")
        .agg(F.count("*").alias("n"), F.min(F.struct("id", "mark", "at")).alias("first"))
        .where("n > 1")
        .select("key", "check", "first")
    )
    later = windows.join(repeated, ["key", "check"]).where(~F.struct("id", "mark", "at").eqNullSafe(F.col("first")))
    covered = later.select("id", "mark", F.col("at").alias("lo"), (F.col("at") + window).alias("hi"))
    schema = T.StructType.fromDDL(f"id {kind}, text string, n_lines long, n_removed long").add(rows.schema["row"])
    return with_spans(rows, covered).mapInArrow(_without_lines, schema).withColumnRenamed("id", id_column)
