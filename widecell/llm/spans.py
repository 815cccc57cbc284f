"""Bring spans that were found per document back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rest_of_row(docs: DataFrame, text_column: str) -> Column:
    """All columns but the text as one column ``row``, which no name can clash with."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_column)).alias("row")


def whole_rows(found: DataFrame, docs: DataFrame, text_column: str) -> DataFrame:
    """Rows with the columns of ``docs`` again, from ``row`` and ``text``."""
    columns = [F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns]
    return found.select(*columns)


def marked(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id and text of every row, ``mark``, a hash of the text that tells rows of one id apart, and ``row``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("mark"), rest_of_row(docs, text_column)
    )


def with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows of :func:`marked` with ``spans``, the sorted ``(lo, hi)`` of their id and mark, or null without any."""
    grouped = spans.groupBy("id", "mark").agg(F.sort_array(F.collect_list(F.struct("lo", "hi"))).alias("spans"))
    grouped = grouped.select(F.col("id").alias("span_id"), F.col("mark").alias("span_mark"), "spans")
    # Hashing the spans spares a sort of the texts; a task holds the spans of its own documents only.
    same = F.col("id").eqNullSafe(F.col("span_id")) & (F.col("mark") == F.col("span_mark"))
    return rows.join(grouped.hint("shuffle_hash"), same, "left").select("id", "text", "row", "spans")
