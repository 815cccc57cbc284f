"""Merging cells into a destination table, and compaction by family settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widecell.model import COLUMN_KEY, COORDINATE
from widecell.operators import scan as S


def upsert_cells(dest: DataFrame, incoming: DataFrame, in_order: bool = False) -> DataFrame:
    """The destination's cells with each incoming cell replacing the one at its coordinate.

    ``dest`` may repeat coordinates (the highest ``seq`` wins among them);
    incoming cells win over destination cells whatever their ``seq``, since
    the two write orders are not comparable.  One aggregation, so both the
    destination's own duplicates and the overwrite resolve in one shuffle.
    Merging the same incoming cells again changes nothing.  With ``in_order``
    that shuffle is by ranges of the cell order, ready to be written.
    """
    both = dest.select(*COORDINATE, "value", "seq", F.lit(0).alias("_incoming")).unionByName(
        incoming.select(*COORDINATE, "value", "seq", F.lit(1).alias("_incoming"))
    )
    order = F.struct("_incoming", "seq")
    dealt = both.repartitionByRange(*COLUMN_KEY, F.col("ts").desc()) if in_order else S.by_version(both)
    return dealt.groupBy(*COORDINATE).agg(
        F.max_by("value", order).alias("value"), F.max(order)["seq"].alias("seq")
    ).select(*COORDINATE, "value", "seq")


def compact(
    cells: DataFrame,
    max_versions: Mapping[str, int],
    ttl_seconds: Mapping[str, int | None],
    now_ms: int,
) -> DataFrame:
    """Resolve duplicates and deletes, expire puts past their family's TTL, cap versions per family.

    Families without settings keep every version forever.  Returns live puts
    only (``row_key, family, qualifier, ts, value``).
    """
    expiry = {f: now_ms - 1000 * int(t) for f, t in ttl_seconds.items() if t is not None}
    keep = S.live_puts(cells)
    if expiry:
        cutoff = F.element_at(F.create_map(*[F.lit(x) for kv in sorted(expiry.items()) for x in kv]), F.col("family"))
        keep = keep.filter(cutoff.isNull() | (F.col("ts") >= cutoff))
    if not max_versions:
        return keep
    cap = F.element_at(F.create_map(*[F.lit(x) for kv in sorted(max_versions.items()) for x in kv]), F.col("family"))
    newest = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("ts").desc())
    capped = F.col("family").isin(*sorted(max_versions))
    # The largest cap is a plain number, so Spark limits every column by it before the shuffle.
    trimmed = keep.filter(capped).withColumn("_rank", F.row_number().over(newest)).filter(
        (F.col("_rank") <= max(max_versions.values())) & (F.col("_rank") <= cap)
    )
    return trimmed.drop("_rank").unionByName(keep.filter(~capped))
