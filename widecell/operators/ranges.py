"""Key-range partitioning: tag cells by region, cut regions, balance ranges.

Region catalogs are metadata with one row per region, so they are collected,
and inlined into the per-cell lookup unless they are very long.  The cells
themselves never leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widecell.functions import tasks
from widecell.functions.ranges import MAX_INLINE_BOUNDARIES, range_index, sub_ranges
from widecell.model import to_key


class Region(NamedTuple):
    name: str
    start: bytes
    end: bytes


class SubRange(NamedTuple):
    region_name: str
    sub_index: int
    start: bytes
    end: bytes


def collect_regions(regions: DataFrame) -> list[Region]:
    """The regions of a catalog DataFrame, sorted by start key; a catalog is metadata with one row per region."""
    rows = regions.select("region_name", "start_key", "end_key").collect()
    return sorted((Region(r.region_name, bytes(r.start_key or b""), bytes(r.end_key or b"")) for r in rows), key=lambda r: r.start)


def starts_of(ranges: Sequence[Region | SubRange]) -> list[bytes]:
    """The non-empty start keys, which are the boundaries of a tiling."""
    return [r.start for r in ranges if r.start]


def tag_ranges(cells: DataFrame, ranges: Sequence[Region | SubRange], column: str = "row_key",
               id_column: str = "range_id") -> DataFrame:
    """Add ``range_id``: the number of non-empty range starts ``<= key``.

    For a tiling whose first range starts unbounded, this is the index of
    the range holding the key.  Up to ``MAX_INLINE_BOUNDARIES`` starts are
    searched inside the plan; more are counted along the sorted keys.
    """
    starts = starts_of(ranges)
    if len(starts) <= MAX_INLINE_BOUNDARIES:
        return cells.withColumn(id_column, range_index(F.col(column), starts))
    bounds = cells.sparkSession.createDataFrame([(bytearray(s),) for s in starts], "row_key binary")
    ids = boundaries_upto(cells.select(F.col(column).alias("row_key")), bounds)
    return cells.join(ids.select(F.col("row_key").alias(column), F.col("n").cast("int").alias(id_column)), column)


def boundaries_upto(keys: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every distinct ``row_key`` of ``keys`` with ``n``, the number of ``boundaries`` that are not greater.

    Both are sorted together and the boundaries are summed up along the order, so either may be of any size.
    """
    both = keys.select("row_key", F.lit(0).alias("b")).unionByName(boundaries.select("row_key", F.lit(1).alias("b")))
    counted = both.groupBy("row_key").agg(F.sum("b").alias("cells"))
    upto = cumulative_counts(counted).select("row_key", F.col("cum").alias("n"))
    return upto.join(keys.select("row_key").distinct(), "row_key", "left_semi")


def name_of_range(ranges: Sequence[Region | SubRange], id_column: str = "range_id") -> F.Column:
    """The ``region_name`` of the range a ``range_id`` points to (for a tiling)."""
    names = F.array(*[F.lit(r.region_name if isinstance(r, SubRange) else r.name) for r in ranges])
    return F.element_at(names, F.col(id_column) + 1)


def partition_by_range(cells: DataFrame, ranges: Sequence[Region | SubRange], column: str = "row_key") -> DataFrame:
    """Tag cells with ``range_id`` and give every range a partition of its own.

    One task receives a whole range, so cells travel as Parquet columns, which are much smaller than rows.
    """
    tagged = tag_ranges(cells, ranges, column)
    packed = tagged.mapInArrow(partial(tasks.pack_by_id, "range_id"), tasks.PACKED_SCHEMA)
    return packed.repartitionById(max(1, len(ranges)), F.col("id")).mapInArrow(tasks.unpack, tagged.schema)


def split_regions(regions: Sequence[Region], n: int) -> list[SubRange]:
    """Cut every region into ``n + 1`` equal-width key ranges (fewer when too narrow)."""
    out = []
    for region in regions:
        for i, (start, end) in enumerate(sub_ranges(region.start, region.end, n)):
            out.append(SubRange(region.name, i, start, end))
    return out


def clip_ranges(
    ranges: Sequence[Region | SubRange], start: str | bytes | None = None, stop: str | bytes | None = None
) -> list[Region]:
    """The parts of key ranges inside ``[start, stop)``; ranges outside are left out, absent bounds are open."""
    low, high = to_key(start) or b"", to_key(stop)
    out = []
    for r in ranges:
        begin, end = max(r.start, low), min(filter(None, (r.end, high)), default=b"")
        if not end or begin < end:
            out.append(Region(r.region_name if isinstance(r, SubRange) else r.name, begin, end))
    return out


def running_crc(keys: DataFrame) -> DataFrame:
    """Per range, the CRC-32 over the concatenation of its keys up to each key, in key order.

    ``keys`` holds distinct ``(range_id, row_key)``.  A scan in two passes, so
    one large range is spread over many tasks: keys are range-partitioned
    and sorted (and checkpointed, fixing the partitions); the first pass
    gives every partition's checksum and byte length per range; the driver
    chains those small summaries (one row per partition and range) with
    CRC-32 combination; the second pass recomputes each partition from the
    state its range had reached.
    """
    ordered = (
        keys.select("range_id", "row_key")
        .repartitionByRange("range_id", "row_key")
        .sortWithinPartitions("range_id", "row_key")
        .checkpoint()
    )
    summary = ordered.mapInArrow(tasks.segment_crcs, tasks.SEGMENT_SCHEMA).collect()
    starts: dict[int, int] = {}
    carry_range, carry_state = None, 0
    ordered_summary = sorted(summary, key=lambda r: (r.part, r.position))
    for part, rows in groupby(ordered_summary, key=lambda r: r.part):
        segments = list(rows)
        head = segments[0]
        start = carry_state if head.range_id == carry_range else 0
        starts[part] = start
        tail = segments[-1]
        if len(segments) == 1:
            carry_state = tasks.crc32_combine(start, tail.crc, tail.length)
        else:
            carry_state = tail.crc
        carry_range = tail.range_id
    return ordered.mapInArrow(partial(tasks.running_crc_from, starts), tasks.RUNNING_CRC_SCHEMA)


def cumulative_counts(key_counts: DataFrame) -> DataFrame:
    """Add ``cum``, the total ``cells`` of all keys ``<=`` each key, and ``idx``, the key's
    position (from 1), both in unsigned byte order.

    A distributed prefix sum: keys are range-partitioned and sorted, each
    partition sums locally, and the partition totals (one row per partition)
    give each partition its offset.  The sorted table is checkpointed so the
    partition numbering is fixed for both passes.
    """
    ordered = key_counts.select("row_key", F.col("cells").cast("bigint")).repartitionByRange("row_key")
    local = ordered.sortWithinPartitions("row_key").mapInArrow(tasks.local_cumsum, tasks.LOCAL_CUMSUM_SCHEMA).checkpoint()
    totals = local.groupBy("_part").agg(F.max("_local").alias("_total"), F.max("_local_n").alias("_total_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
        F.coalesce(F.sum("_total_n").over(before), F.lit(0)).alias("_offset_n"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        "row_key",
        "cells",
        (F.col("_offset") + F.col("_local")).alias("cum"),
        (F.col("_offset_n") + F.col("_local_n")).alias("idx"),
    )


def quantile_boundaries(cumulative: DataFrame, parts: int) -> DataFrame:
    """For ``i = 1..parts-1``, the smallest key whose cumulative count reaches ``i / parts`` of the total.

    Each key emits the indices whose target falls inside its own step of the
    cumulative count, so no join or sort is needed.
    """
    total = cumulative.agg(F.sum("cells")).scalar()
    lo = F.floor((F.col("cum") - F.col("cells")) * parts / total) + 1
    hi = F.least(F.floor(F.col("cum") * parts / total), F.lit(parts - 1))
    return cumulative.filter(lo <= hi).select(
        F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("boundary_index"),
        F.col("row_key").alias("boundary_key"),
    )
