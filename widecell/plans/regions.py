"""Jobs over the region catalog: tiling checks, per-region load, cuts and balanced splits."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.functions.keys import salted_key, uint_be_bytes
from widecell.model import CELL_COLUMNS
from widecell.operators import ranges as R
from widecell.operators import scan as S
from widecell.plans.sql import DEDUP, SCAN_CTES, VALID_SOURCE, crc32_sql
from widecell.sources import tables as src

RANGE_SCHEMA = T.StructType(
    [
        T.StructField("range_id", T.IntegerType(), False),
        T.StructField("region_name", T.StringType()),
        T.StructField("sub_index", T.IntegerType()),
        T.StructField("start_key", T.BinaryType()),
        T.StructField("end_key", T.BinaryType()),
    ]
)


def source_regions(spark: SparkSession, tables: str, table: str = "activity") -> list[R.Region]:
    return R.collect_regions(src.open_regions(spark, tables, table))


def range_table(spark: SparkSession, ranges: list[R.Region | R.SubRange]) -> DataFrame:
    """The ranges as a small DataFrame keyed by ``range_id`` (their position in key order)."""
    rows = []
    for i, r in enumerate(ranges):
        if isinstance(r, R.SubRange):
            rows.append((i, r.region_name, r.sub_index, bytearray(r.start), bytearray(r.end)))
        else:
            rows.append((i, r.name, 0, bytearray(r.start), bytearray(r.end)))
    return spark.createDataFrame(rows, RANGE_SCHEMA)


PARTITION_BY_RANGE_SQL = "WITH " + VALID_SOURCE + """,
regions AS (SELECT * FROM table_regions WHERE table_name = 'activity' AND state = 'OPEN')
SELECT v.*, r.region_name,
       (SELECT count(*) FROM regions b WHERE octet_length(b.start_key) > 0 AND b.start_key <= v.row_key)::INT AS range_id
FROM valid v JOIN regions r
  ON v.row_key >= r.start_key AND (octet_length(r.end_key) = 0 OR v.row_key < r.end_key)
"""


def partition_by_range(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid source cell tagged with its region, each region in a partition of its own."""
    regions = source_regions(spark, tables)
    cells = R.partition_by_range(src.source_cells(spark, tables), regions)
    return cells.select(*CELL_COLUMNS, R.name_of_range(regions).alias("region_name"), "range_id")


def split_ranges(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    """Each source region cut into ``n + 1`` equal-width key ranges, with the cells in each."""
    subs = R.split_regions(source_regions(spark, tables), n)
    counts = R.tag_ranges(src.source_cells(spark, tables), subs).groupBy("range_id").agg(F.count("*").alias("cells"))
    return range_table(spark, subs).join(counts, "range_id", "left").select(
        "region_name", "sub_index", "start_key", "end_key", F.coalesce("cells", F.lit(0)).alias("cells")
    )


VALIDATE_REGION_CATALOG_SQL = """
WITH open AS (
  SELECT table_name, start_key, end_key,
         lead(start_key) OVER (PARTITION BY table_name ORDER BY start_key) AS next_start,
         row_number() OVER (PARTITION BY table_name ORDER BY start_key) AS pos,
         count(*) OVER (PARTITION BY table_name) AS n
  FROM table_regions WHERE state = 'OPEN'),
checks AS (
  SELECT table_name,
         bool_and(CASE WHEN pos = 1 THEN octet_length(start_key) = 0 ELSE true END
                  AND CASE WHEN pos = n THEN octet_length(end_key) = 0 ELSE end_key = next_start END)
           AND count(DISTINCT start_key) = count(*) AS tiles
  FROM open GROUP BY table_name)
SELECT t.table_name,
       count(*) FILTER (WHERE state = 'OPEN') AS open_regions,
       count(*) FILTER (WHERE state = 'SPLIT') AS split_regions,
       coalesce(any_value(c.tiles), false) AS tiles
FROM table_regions t LEFT JOIN checks c USING (table_name) GROUP BY t.table_name
"""


def region_tiling(regions: DataFrame) -> DataFrame:
    """Per table: OPEN and SPLIT counts, and whether the OPEN regions tile the key space."""
    by_start = Window.partitionBy("table_name").orderBy("start_key")
    is_open = F.col("state") == "OPEN"
    opened = (
        regions.filter(is_open)
        .withColumn("_next", F.lead("start_key").over(by_start))
        .withColumn("_pos", F.row_number().over(by_start))
        .withColumn("_n", F.count("*").over(Window.partitionBy("table_name")))
    )
    first_ok = F.when(F.col("_pos") == 1, F.length("start_key") == 0).otherwise(F.lit(True))
    link_ok = F.when(F.col("_pos") == F.col("_n"), F.length("end_key") == 0).otherwise(F.col("end_key") == F.col("_next"))
    checks = opened.groupBy("table_name").agg(
        (F.bool_and(first_ok & link_ok) & (F.count_distinct("start_key") == F.count("*"))).alias("tiles")
    )
    counts = regions.groupBy("table_name").agg(
        F.count_if(is_open).alias("open_regions"), F.count_if(F.col("state") == "SPLIT").alias("split_regions")
    )
    return counts.join(checks, "table_name", "left").select(
        "table_name", "open_regions", "split_regions", F.coalesce("tiles", F.lit(False)).alias("tiles")
    )


def validate_region_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each table's OPEN regions tile its whole key space."""
    return region_tiling(src.read_regions(spark, src.table_path(tables, "table_regions")))


REGION_CELL_COUNTS_SQL = "WITH " + VALID_SOURCE + """,
regions AS (SELECT * FROM table_regions WHERE table_name = 'activity' AND state = 'OPEN')
SELECT r.region_name, r.start_key, r.end_key, count(v.row_key) AS cells, count(DISTINCT v.row_key) AS rows,
       coalesce(sum(octet_length(v.value)), 0)::BIGINT AS value_bytes
FROM regions r LEFT JOIN valid v
  ON v.row_key >= r.start_key AND (octet_length(r.end_key) = 0 OR v.row_key < r.end_key)
GROUP BY r.region_name, r.start_key, r.end_key
"""


def region_cell_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per OPEN source region: cells, distinct rows and value bytes (zero when empty)."""
    regions = source_regions(spark, tables)
    load = (
        R.tag_ranges(src.source_cells(spark, tables), regions)
        .groupBy("range_id")
        .agg(
            F.count("*").alias("cells"),
            F.count_distinct("row_key").alias("rows"),
            F.sum(F.length("value")).cast("bigint").alias("value_bytes"),
        )
    )
    return range_table(spark, regions).join(load, "range_id", "left").select(
        "region_name",
        "start_key",
        "end_key",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["cells", "rows", "value_bytes"]],
    )


SALT_BUCKET_BALANCE_SQL = SCAN_CTES + """,
keys AS (SELECT DISTINCT row_key FROM newest),
salts AS (SELECT row_key, unhex(right(printf('%08X', """ + crc32_sql("hex(row_key)") + """), 2) || hex(row_key)) AS salted
          FROM keys),
regions AS (SELECT * FROM table_regions WHERE table_name = 'activity_new' AND state = 'OPEN')
SELECT r.region_name, count(DISTINCT s.salted) AS rows, count(s.salted) AS cells
FROM regions r LEFT JOIN (newest n JOIN salts s USING (row_key))
  ON s.salted >= r.start_key AND (octet_length(r.end_key) = 0 OR s.salted < r.end_key)
GROUP BY r.region_name
"""


def salt_bucket_balance(spark: SparkSession, tables: str, n: int = 1) -> DataFrame:
    """How a one-byte key salt spreads the visible rows over the destination's pre-split regions."""
    regions = source_regions(spark, tables, "activity_new")
    visible = S.default_scan(src.source_cells(spark, tables)).withColumn("row_key", salted_key(F.col("row_key"), n))
    load = (
        R.tag_ranges(visible, regions)
        .groupBy("range_id")
        .agg(F.count_distinct("row_key").alias("rows"), F.count("*").alias("cells"))
    )
    return range_table(spark, regions).join(load, "range_id", "left").select(
        "region_name", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("cells", F.lit(0)).alias("cells")
    )


SALT_ROW_KEYS_RUNNING_SQL = "WITH " + VALID_SOURCE + """,
regions AS (SELECT * FROM table_regions WHERE table_name = 'activity' AND state = 'OPEN'),
keys AS (
  SELECT r.region_name, k.row_key,
         string_agg(hex(k.row_key), '') OVER (PARTITION BY r.region_name ORDER BY k.row_key) AS prefix_hex
  FROM (SELECT DISTINCT row_key FROM valid) k JOIN regions r
    ON k.row_key >= r.start_key AND (octet_length(r.end_key) = 0 OR k.row_key < r.end_key))
SELECT region_name, row_key,
       unhex(right(printf('%08X', """ + crc32_sql("prefix_hex") + """), 4) || hex(row_key)) AS salted_key
FROM keys
"""


def salt_row_keys_running(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """Running salt per source region: each key prefixed by a CRC-32 over all earlier keys of its region."""
    regions = source_regions(spark, tables)
    keys = R.tag_ranges(src.source_cells(spark, tables).select("row_key").distinct(), regions)
    salted = R.running_crc(keys)
    salt = F.substring(uint_be_bytes(F.col("crc"), 4), 5 - n, n)
    return salted.select(
        R.name_of_range(regions).alias("region_name"), "row_key", F.concat(salt, F.col("row_key")).alias("salted_key")
    )


EXACT_SPLIT_POINTS_SQL = "WITH " + VALID_SOURCE + "," + DEDUP + """,
per_key AS (SELECT row_key, count(*) AS cells FROM dedup GROUP BY row_key),
cum AS (SELECT row_key, sum(cells) OVER (ORDER BY row_key) AS hi FROM per_key),
total AS (SELECT sum(cells) AS n FROM per_key),
idx AS (SELECT i::INT AS boundary_index FROM range(1, 16) t(i))
SELECT boundary_index, (SELECT min(row_key) FROM cum, total WHERE 16 * hi >= boundary_index * n) AS boundary_key
FROM idx
"""


def dedup_key_counts(spark: SparkSession, tables: str) -> DataFrame:
    cells = S.dedup_coordinates(src.source_cells(spark, tables))
    return cells.groupBy("row_key").agg(F.count("*").alias("cells"))


def exact_split_points(spark: SparkSession, tables: str, parts: int = 16) -> DataFrame:
    """The ``parts - 1`` row keys that cut the deduplicated cells into ``parts`` equal shares."""
    return R.quantile_boundaries(R.cumulative_counts(dedup_key_counts(spark, tables)), parts)


def approx_balanced_split_points(spark: SparkSession, tables: str, parts: int = 16) -> DataFrame:
    """Row keys that cut the table into ``parts`` ranges of about equal cell count.

    Uses the exact distributed prefix sum, which is within any error bound
    and costs one sort of the distinct keys.
    """
    return exact_split_points(spark, tables, parts)


ITERATIVE_SCHEMA = T.StructType(
    [
        T.StructField("start_key", T.BinaryType()),
        T.StructField("end_key", T.BinaryType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("cells", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


class _Stats(NamedTuple):
    cells: int
    rows: int
    base: int
    first: bytes | None
    first_idx: int


def _range_stats(cumulative: DataFrame, ranges: list[R.Region]) -> list[_Stats]:
    """Per range: cells, keys, cells before it, its first key and that key's position."""
    rows = (
        R.tag_ranges(cumulative, ranges)
        .groupBy("range_id")
        .agg(
            F.sum("cells").alias("c"),
            F.count("*").alias("n"),
            F.min(F.col("cum") - F.col("cells")).alias("base"),
            F.min("row_key").alias("first"),
            F.min("idx").alias("first_idx"),
        )
        .collect()
    )
    found = {r.range_id: _Stats(int(r.c), int(r.n), int(r.base), bytes(r.first), int(r.first_idx)) for r in rows}
    return [found.get(i, _Stats(0, 0, 0, None, 0)) for i in range(len(ranges))]


def iterative_split(cumulative: DataFrame, regions: list[R.Region], limit: int) -> list[tuple]:
    """Split ranges at their cell-weighted middle key until none holds more than ``limit`` cells.

    A range with more than ``limit`` cells and at least two keys splits at the
    smallest key whose running count reaches half its cells (its second key
    when that would be its first).  ``cumulative`` holds every key with its
    running count ``cum`` and position ``idx``, so each round is one pass
    that looks up, per splitting range, the key where its running count
    crosses half (and the key after its first); the halves' figures follow
    from those keys' counts without another pass.  Only per-range figures
    reach the driver.
    """
    ranges = list(regions)
    stats = _range_stats(cumulative, ranges)
    while True:
        splitting = [i for i, st in enumerate(stats) if st.cells > limit and st.rows >= 2]
        if not splitting:
            break
        halves = [2 * stats[i].base + stats[i].cells for i in splitting]
        seconds = [stats[i].first_idx + 1 for i in splitting]
        before2 = 2 * (F.col("cum") - F.col("cells"))
        crosses = F.exists(F.array(*[F.lit(h) for h in halves]), lambda h: (before2 < h) & (h <= 2 * F.col("cum")))
        picked = cumulative.filter(crosses | F.col("idx").isin(*seconds)).select("row_key", "cells", "cum", "idx").collect()
        by_idx = {int(r.idx): r for r in picked}
        refined, refined_stats = [], []
        for i, (rng, st) in enumerate(zip(ranges, stats)):
            if i not in splitting:
                refined.append(rng)
                refined_stats.append(st)
                continue
            half = 2 * st.base + st.cells
            hit = next(r for r in picked if 2 * (r.cum - r.cells) < half <= 2 * r.cum)
            if int(hit.idx) == st.first_idx:
                hit = by_idx[st.first_idx + 1]
            p, before, p_idx = bytes(hit.row_key), int(hit.cum - hit.cells), int(hit.idx)
            left = _Stats(before - st.base, p_idx - st.first_idx, st.base, st.first, st.first_idx)
            right = _Stats(st.cells - left.cells, st.rows - left.rows, before, p, p_idx)
            refined += [R.Region(rng.name, rng.start, p), R.Region(rng.name, p, rng.end)]
            refined_stats += [left, right]
        ranges, stats = refined, refined_stats
    return [(bytearray(r.start), bytearray(r.end), r.name, st.cells, st.rows) for r, st in zip(ranges, stats)]


def iterative_region_split(spark: SparkSession, tables: str, parts: int = 64, floor: int = 1000) -> DataFrame:
    """Source regions split repeatedly at their middle key until no range is too big or can be split.

    The limit is ``max(floor, ceil(N / parts))`` for ``N`` valid cells, repeats counted.
    """
    cells = src.source_cells(spark, tables)
    counts = cells.groupBy("row_key").agg(F.count("*").alias("cells"))
    cumulative = R.cumulative_counts(counts)
    total = cumulative.agg(F.sum("cells")).collect()[0][0] or 0
    limit = max(floor, math.ceil(total / parts))
    return spark.createDataFrame(iterative_split(cumulative, source_regions(spark, tables), limit), ITERATIVE_SCHEMA)
