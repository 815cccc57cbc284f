"""Row and key transforms: family rename, key salting, markers as puts, row records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.functions.keys import check_salt_width, salt_of, salted_key, strip_prefix
from widecell.model import COORDINATE, PUT
from widecell.operators.scan import by_version


def rename_families(cells: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename families all at once, so ``{"a": "b", "b": "a"}`` swaps them.

    Names not in the mapping stay; matching is exact.  A narrow projection:
    the mapping becomes a literal map looked up per cell.
    """
    pairs = {k: v for k, v in mapping.items() if k != v}
    if not pairs:
        return cells
    lookup = F.create_map(*[F.lit(x) for kv in sorted(pairs.items()) for x in kv])
    renamed = F.coalesce(F.try_element_at(lookup, F.col("family")), F.col("family"))
    return cells.withColumn("family", renamed)


def merge_families(cells: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename with a mapping that may send several families to one name.

    Cells that then share a coordinate count once, with the value and
    ``seq`` of the highest ``seq`` among them.
    """
    renamed = by_version(rename_families(cells, mapping))
    return renamed.groupBy(*COORDINATE).agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    ).select(*COORDINATE, "value", "seq")


def salt_row_keys(cells: DataFrame, n: int, column: str = "row_key") -> DataFrame:
    """Prefix each key with the low ``n`` bytes (1 to 4), big-endian, of its own CRC-32.

    Equal keys get equal salts and dropping the first ``n`` bytes restores the
    key, so readers can recompute and strip it.
    """
    check_salt_width(n)
    return cells.withColumn(column, salted_key(F.col(column), n))


def unsalt_row_keys(keys: DataFrame, n: int, column: str = "salted_key") -> DataFrame:
    """Strip an ``n``-byte key salt and check it against the remaining key.

    Adds ``row_key`` (the key without the salt) and ``salt_ok``.
    """
    check_salt_width(n)
    original = strip_prefix(F.col(column), n)
    return keys.withColumn("row_key", original).withColumn(
        "salt_ok", F.substring(F.col(column), 1, n) == salt_of(F.col("row_key"), n)
    )


def cells_to_puts(cells: DataFrame) -> DataFrame:
    """Rewrite every cell as a put; markers become puts with an empty value.

    Where a put and markers share ``(row_key, family, qualifier, ts)`` the real
    put wins; markers alone there give one empty put.  Expects at most one put
    per such key (deduplicated cells).
    """
    return by_version(cells).groupBy("row_key", "family", "qualifier", "ts").agg(
        F.coalesce(F.max(F.when(F.col("cell_type") == PUT, F.col("value"))), F.lit(bytearray())).alias("value")
    )


def group_rows(cells: DataFrame, fields: tuple[str, ...] = ("family", "qualifier", "ts", "value")) -> DataFrame:
    """Gather each row's cells into one record, in the store's cell order.

    Cells are sorted by family, then qualifier (unsigned bytes), then newest
    ``ts`` first.  This holds a whole row in one record, so keep copy paths in
    long form and use it only where a row record is the output.
    """
    sort_key = F.struct(
        F.col("family").alias("f"), F.col("qualifier").alias("q"), (-F.col("ts")).alias("t")
    )
    entry = F.struct(sort_key.alias("_k"), F.struct(*[F.col(c) for c in fields]).alias("_c"))
    return cells.groupBy("row_key").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["_c"]).alias("cells")
    )


def explode_rows(rows: DataFrame) -> DataFrame:
    """One record per cell of each row record; the inverse of :func:`group_rows`."""
    return rows.select("row_key", F.inline("cells"))


__all__ = [
    "rename_families",
    "merge_families",
    "salt_row_keys",
    "unsalt_row_keys",
    "cells_to_puts",
    "group_rows",
    "explode_rows",
]
