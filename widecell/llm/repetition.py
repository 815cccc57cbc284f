"""Quality rules with suffix-array repetition.

A suffix array over a text's words puts equal passages next to each other.
Its longest-common-prefix intervals are the maximal repeated substrings; the
union of their spans says how much of the text repeats itself, and the longest
one how long a single repeat gets.  A text passes while both stay within
limits.  One suffix array serves a whole batch: a word's first rank includes
its text, so passages of different texts never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.llm import words
from widecell.llm.spans import rest_of_row
from widecell.llm.words import Words

SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[[*b"#*$%&|<>"]] = 1

REPORT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_covered_words long, longest_repeat long"""


def longest_repeats(hashes: np.ndarray, found: Words) -> np.ndarray:
    """For each word, the length in words of the longest passage that starts there and also elsewhere in its text."""
    text, count = found.text_of(), len(hashes)
    left = np.repeat(found.first[1:], found.counts()) - np.arange(count)  # words up to the end of the text
    keys = words.mix(hashes ^ words.mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    fresh = np.ones(count, dtype=bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    rank = np.empty(count, np.int64)
    rank[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    ranks, width = [rank], 1
    # Prefix doubling: a rank is the position where the group of suffixes equal in their first `width` words begins.
    while True:
        shared = ~fresh
        shared[:-1] |= ~fresh[1:]
        places = np.flatnonzero(shared)
        if not len(places):
            break
        suffixes = order[places]
        beyond = np.where(left[suffixes] > width, rank[np.minimum(suffixes + width, count - 1)] + 1, 0)
        group = rank[suffixes]
        inside = np.lexsort((beyond, group))
        suffixes, beyond, group = suffixes[inside], beyond[inside], group[inside]
        order[places] = suffixes
        new = np.ones(len(places), dtype=bool)
        new[1:] = (group[1:] != group[:-1]) | (beyond[1:] != beyond[:-1])
        fresh[places] = new
        rank = rank.copy()
        rank[suffixes] = places[new][np.cumsum(new) - 1]
        ranks.append(rank)
        width *= 2
    # Common prefix of neighbours in the suffix array, from the longest doubling step down.
    common = np.zeros(max(0, count - 1), np.int64)
    near = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) if count > 1 else np.zeros(0, np.int64)
    a, b = order[near], order[near + 1]
    length = np.zeros(len(near), np.int64)
    for step in range(len(ranks) - 1, -1, -1):
        x, y = a + length, b + length
        inner = (length < left[a]) & (length < left[b])
        same = np.zeros(len(near), dtype=bool)
        same[inner] = ranks[step][x[inner]] == ranks[step][y[inner]]
        length[same] += 1 << step
    common[near] = length
    out = np.zeros(count, np.int64)
    out[order[1:]] = common
    out[order[:-1]] = np.maximum(out[order[:-1]], common)
    return out


def covered(repeats: np.ndarray, least: int, most: int | None = None) -> np.ndarray:
    """Which words lie in a repeated passage of at least ``least`` words; passages count up to ``most`` words."""
    begins = np.flatnonzero(repeats >= least)
    change = np.zeros(len(repeats) + 1, np.int64)
    ends = begins + (repeats[begins] if most is None else np.minimum(repeats[begins], most))
    np.add.at(change, begins, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def repetition_report(
    docs: DataFrame, least: int = 8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Measure the words, symbols and repetition of every whole text.

    Returns one row per input row: the id and the columns of ``REPORT_SCHEMA``.  ``n_repeat_words`` counts words
    in three-word windows found twice or more in the text; ``n_covered_words`` and ``longest_repeat`` describe the
    maximal repeated passages of at least ``least`` words.  ``text`` and the other input columns (the struct ``row``)
    come along, so that rows can be chosen without a join.  A null or empty text has zeros everywhere.  Repeated
    rows are measured each on their own.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), rest_of_row(docs, text_column)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text", 1 << 20):
            data, bounds = words.buffer(batch.column("text"))
            found = words.split_words(data, bounds)
            repeats = longest_repeats(found.hashes(), found)
            long = np.where(repeats >= least, repeats, 0)
            text, longest = found.text_of(), np.zeros(batch.num_rows, np.int64)
            np.maximum.at(longest, text, long)
            letters = ~words.SPACE[data] & (data & 0xC0 != 0x80)
            yield words.batch(
                id=batch.column("id"),
                n_words=found.counts(),
                word_chars=_sums(letters, bounds),
                n_symbols=_sums(SYMBOLS[data], bounds),
                n_dup_lines=_repeated_lines(data, bounds, found),
                n_repeat_words=_sums(covered(repeats, 3, 3), found.first),
                n_covered_words=_sums(covered(repeats, least), found.first),
                longest_repeat=longest,
                text=batch.column("text"),
                row=batch.column("row"),
            )

    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(REPORT_SCHEMA), rows.schema["text"], rows.schema["row"]])
    return rows.mapInArrow(measure, schema).withColumnRenamed("id", id_column)


def _repeated_lines(data: np.ndarray, bounds: np.ndarray, found: Words) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line."""
    lines = words.split_lines(data, bounds)
    filled = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    text = lines.text_of()[filled]
    hashes = words.span_hashes(data, lines.starts[filled], lines.ends[filled])
    keys = words.mix(hashes ^ words.mix(text.astype(np.uint64) + np.uint64(1)))
    later = np.ones(len(keys), dtype=bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(text[later], minlength=len(bounds) - 1)


def judge(
    report: DataFrame,
    least_words: int = 50,
    most_repeat_words: float = 0.5,
    most_covered: float = 0.3,
    most_repeat: int = 30,
) -> DataFrame:
    """Add ``base_failed`` (too few words, or too many in repeated three-word windows) and ``kept``.

    ``kept`` is false if ``base_failed``, or if repeated passages cover more than ``most_covered`` of the words, or
    if one of them is longer than ``most_repeat`` words.  Refrains and boilerplate measured in ordinary texts reach 13
    words and rarely cover a third of a text; longer repeats are pasted passages.
    """
    n = F.col("n_words")
    failed = (n < least_words) | (F.col("n_repeat_words") > most_repeat_words * n)
    fits = (F.col("n_covered_words") <= most_covered * n) & (F.col("longest_repeat") <= most_repeat)
    return report.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fits)
