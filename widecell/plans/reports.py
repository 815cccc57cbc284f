"""Reports over the source table: sizes, versions, duplicates, markers, hot rows.

All of them are aggregations with map-side partial aggregation, so a hot
row or family is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widecell.functions.keys import cell_crc32
from widecell.model import COLUMN_KEY, COORDINATE, MARKER_TYPES, PUT
from widecell.operators import scan as S
from widecell.plans.sql import DEDUP, LIVE, VALID_SOURCE
from widecell.sources import tables as src

FAMILY_STATISTICS_SQL = "WITH " + VALID_SOURCE + "," + DEDUP + """
SELECT family,
       count(*) FILTER (WHERE cell_type = 'Put') AS puts,
       count(*) FILTER (WHERE cell_type <> 'Put') AS markers,
       count(DISTINCT row_key) AS rows,
       count(DISTINCT qualifier) FILTER (WHERE cell_type = 'Put') AS qualifiers,
       coalesce(sum(octet_length(value)) FILTER (WHERE cell_type = 'Put'), 0) AS value_bytes
FROM dedup GROUP BY family
"""


def with_sizes(cells: DataFrame) -> DataFrame:
    """Cells with the length of each value in its place, so that no value is shuffled for a report on sizes."""
    return cells.withColumn("value", F.length("value"))


def family_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Per family: puts, markers, distinct rows, distinct put qualifiers and put value bytes."""
    cells = S.dedup_coordinates(with_sizes(src.source_cells(spark, tables)))
    is_put = F.col("cell_type") == PUT
    return cells.groupBy("family").agg(
        F.count_if(is_put).alias("puts"),
        F.count_if(~is_put).alias("markers"),
        F.count_distinct("row_key").alias("rows"),
        F.count_distinct(F.when(is_put, F.col("qualifier"))).alias("qualifiers"),
        F.coalesce(F.sum(F.when(is_put, F.col("value"))), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


DAILY_CELL_COUNTS_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE]) + """
SELECT family, epoch_ms(ts)::DATE AS day, count(*) AS cells, count(DISTINCT row_key) AS rows
FROM live GROUP BY family, day
"""


def daily_cell_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Live cells and distinct rows per family and UTC day of the version timestamp."""
    live = S.live_puts(src.source_cells(spark, tables))
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86_400_000).cast("int"))
    return live.groupBy("family", day.alias("day")).agg(
        F.count("*").alias("cells"), F.count_distinct("row_key").alias("rows")
    )


DUPLICATE_CELL_REPORT_SQL = "WITH " + VALID_SOURCE + """,
per_coordinate AS (
  SELECT family, count(*) AS cells,
         count(DISTINCT (value, seq)) AS whole_rows, count(DISTINCT seq) AS writes
  FROM valid GROUP BY row_key, family, qualifier, ts, cell_type)
SELECT family, sum(cells)::BIGINT AS cells, sum(cells - whole_rows)::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE writes >= 2) AS rewritten
FROM per_coordinate GROUP BY family
"""


def duplicate_cell_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per family: rows, exact repeated rows, and coordinates written with two or more ``seq``.

    A ``seq`` names one write, so rows of a coordinate that share it are copies and no value needs comparing.
    """
    cells = src.source_cells(spark, tables)
    per_coordinate = cells.groupBy(*COORDINATE).agg(
        F.count("*").alias("cells"),
        F.count_distinct("seq").alias("writes"),
    )
    return per_coordinate.groupBy("family").agg(
        F.sum("cells").alias("cells"),
        F.sum(F.col("cells") - F.col("writes")).alias("repeated_rows"),
        F.count_if(F.col("writes") >= 2).alias("rewritten"),
    )


LATE_WRITE_REPORT_SQL = "WITH " + VALID_SOURCE + """,
puts AS (
  SELECT row_key, family, qualifier, ts, max(seq) AS seq FROM valid
  WHERE cell_type = 'Put' GROUP BY row_key, family, qualifier, ts)
SELECT family, count(*) AS puts,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM puts q WHERE q.row_key = p.row_key AND q.family = p.family
           AND q.qualifier = p.qualifier AND q.ts > p.ts AND q.seq < p.seq)) AS late_puts
FROM puts p GROUP BY family
"""


# Versions of a column are cut into hourly chunks for the late-write test.
CHUNK_MS = 3_600_000


def late_write_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per family: puts, and puts written after a newer version of their column existed.

    A put is late when a put of its column with a larger ``ts`` has a smaller
    ``seq``.  The test is a running minimum of ``seq`` from the newest version
    down, done in two levels so a column with a deep history is never one
    window: within each hour of versions, and across the column's hourly
    minima (one row per hour).
    """
    cells = src.source_cells(spark, tables).filter(F.col("cell_type") == PUT)
    puts = cells.groupBy(*COLUMN_KEY, "ts").agg(F.max("seq").alias("seq"))
    puts = puts.withColumn("_chunk", F.floor(F.col("ts") / CHUNK_MS))
    chunk_key = [*COLUMN_KEY, "_chunk"]
    newer_here = Window.partitionBy(*chunk_key).orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    newer_chunks = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("_chunk").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    minima = puts.groupBy(*chunk_key).agg(F.min("seq").alias("_chunk_min"))
    after = minima.select(*chunk_key, F.min("_chunk_min").over(newer_chunks).alias("_after_min"))
    flagged = (
        puts.withColumn("_here_min", F.min("seq").over(newer_here))
        .join(after, chunk_key)
        .withColumn(
            "_late",
            F.coalesce(F.col("_here_min") < F.col("seq"), F.lit(False))
            | F.coalesce(F.col("_after_min") < F.col("seq"), F.lit(False)),
        )
    )
    return flagged.groupBy("family").agg(F.count("*").alias("puts"), F.count_if("_late").alias("late_puts"))


MARKER_EFFECT_REPORT_SQL = "WITH " + VALID_SOURCE + "," + DEDUP + """,
kinds(cell_type) AS (VALUES ('Delete'), ('DeleteColumn'), ('DeleteFamily')),
puts AS (SELECT * FROM dedup WHERE cell_type = 'Put'),
hidden AS (
  SELECT k.cell_type, count(*) AS hidden_puts FROM kinds k, puts p
  WHERE EXISTS (SELECT 1 FROM dedup m WHERE m.cell_type = k.cell_type
      AND m.row_key = p.row_key AND m.family = p.family AND (
        (m.cell_type = 'Delete' AND m.qualifier = p.qualifier AND m.ts = p.ts)
        OR (m.cell_type = 'DeleteColumn' AND m.qualifier = p.qualifier AND m.ts >= p.ts)
        OR (m.cell_type = 'DeleteFamily' AND m.ts >= p.ts)))
  GROUP BY k.cell_type),
markers AS (SELECT cell_type, count(*) AS markers FROM dedup WHERE cell_type <> 'Put' GROUP BY cell_type)
SELECT k.cell_type, coalesce(m.markers, 0) AS markers, coalesce(h.hidden_puts, 0) AS hidden_puts
FROM kinds k LEFT JOIN markers m USING (cell_type) LEFT JOIN hidden h USING (cell_type)
"""


def marker_effect_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per marker type: distinct markers, and distinct puts hidden by at least one of them."""
    cells = src.source_cells(spark, tables)
    no = F.lit(False)
    hidden = S.hidden_flags(cells).select(
        F.lit(None).cast("string").alias("marker"), "by_delete", "by_column", "by_family"
    )
    markers = (
        cells.filter(F.col("cell_type") != PUT)
        .select(*COORDINATE)
        .distinct()
        .select(F.col("cell_type").alias("marker"), no.alias("by_delete"), no.alias("by_column"), no.alias("by_family"))
    )
    totals = hidden.unionByName(markers).agg(
        *[F.count_if(F.col("marker") == t).alias(f"m{i}") for i, t in enumerate(MARKER_TYPES)],
        *[F.count_if(c).alias(f"h{i}") for i, c in enumerate(["by_delete", "by_column", "by_family"])],
    )
    rows = [
        F.struct(F.lit(t).alias("cell_type"), F.col(f"m{i}").alias("markers"), F.col(f"h{i}").alias("hidden_puts"))
        for i, t in enumerate(MARKER_TYPES)
    ]
    return totals.select(F.inline(F.array(*rows)))


HOT_ROWS_TOP_K_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE]) + """
SELECT (row_number() OVER (ORDER BY count(*) DESC, row_key))::INT AS rank, row_key, count(*) AS cells
FROM live GROUP BY row_key ORDER BY rank LIMIT 20
"""


def hot_rows_top_k(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the most live cells, ranked; ties go to the smaller key.

    The counts are a partial aggregation; the top ``k`` is taken per partition
    and merged, so only ``k`` rows per task reach the final step.
    """
    counts = S.live_puts(src.source_cells(spark, tables)).groupBy("row_key").agg(F.count("*").alias("cells"))
    top = counts.orderBy(F.col("cells").desc(), F.col("row_key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("cells").desc(), F.col("row_key").asc()))
    return top.select(rank.cast("int").alias("rank"), "row_key", "cells")


VERSION_DEPTH_HISTOGRAM_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE]) + """,
depth AS (SELECT family, count(*) AS versions FROM live GROUP BY row_key, family, qualifier)
SELECT family, versions, count(*) AS columns FROM depth GROUP BY family, versions
"""


def version_depth_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Per family and live-version count: how many columns hold that many live versions."""
    live = S.live_puts(src.source_cells(spark, tables))
    depth = live.groupBy(*COLUMN_KEY).agg(F.count("*").alias("versions"))
    return depth.groupBy("family", "versions").agg(F.count("*").alias("columns"))


WIDE_ROW_STATISTICS_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE]) + """,
per_column AS (
  SELECT row_key, family, count(*) AS cells, sum(octet_length(value)) AS value_bytes
  FROM live GROUP BY row_key, family, qualifier)
SELECT row_key, count(DISTINCT family) AS families, count(*) AS columns, sum(cells)::BIGINT AS cells,
       sum(value_bytes)::BIGINT AS value_bytes, max(cells) AS max_versions
FROM per_column GROUP BY row_key
"""


def wide_row_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Per row: families, columns, live cells, value bytes and the deepest column's versions."""
    live = S.live_puts(with_sizes(src.source_cells(spark, tables)))
    per_column = live.groupBy(*COLUMN_KEY).agg(
        F.count("*").alias("cells"), F.sum("value").alias("value_bytes")
    )
    return per_column.groupBy("row_key").agg(
        F.count_distinct("family").alias("families"),
        F.count("*").alias("columns"),
        F.sum("cells").alias("cells"),
        F.sum("value_bytes").cast("bigint").alias("value_bytes"),
        F.max("cells").alias("max_versions"),
    )


def approx_distinct_rows(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per family: a HyperLogLog++ estimate of its distinct rows (relative error ``rsd``)."""
    cells = src.source_cells(spark, tables)
    return cells.groupBy("family").agg(F.approx_count_distinct("row_key", rsd).cast("double").alias("rows_estimate"))


def approx_value_size_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Per family: approximate median, 90th and 99th percentile of visible value sizes."""
    visible = S.default_scan(with_sizes(src.source_cells(spark, tables)))
    q = F.percentile_approx(F.col("value").cast("bigint"), [0.5, 0.9, 0.99], accuracy)
    return visible.groupBy("family").agg(q.alias("_q")).select(
        "family", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_heavy_rows(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Rows holding at least ``share`` of all valid cells (repeats counted), with their cell counts.

    Counts per key are a partial aggregation; the total is a scalar subquery,
    so nothing is collected to the driver.
    """
    cells = src.source_cells(spark, tables)
    total = cells.agg(F.count("*")).scalar()
    counts = cells.groupBy("row_key").agg(F.count("*").alias("_n"))
    return counts.filter(F.col("_n") >= F.lit(share) * total).select(
        "row_key", F.col("_n").cast("double").alias("cells_estimate")
    )


def row_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """Per row of the default scan: visible cells, value bytes and an order-free CRC-32 digest."""
    return checksums_of(S.default_scan(src.source_cells(spark, tables)))


def checksums_of(visible: DataFrame) -> DataFrame:
    """Per row: ``cells``, ``value_bytes`` and ``digest`` = sum of cell CRC-32s modulo 2^32."""
    return visible.groupBy("row_key").agg(
        F.count("*").alias("cells"),
        F.sum(F.length("value")).cast("bigint").alias("value_bytes"),
        F.pmod(F.sum(cell_crc32()), F.lit(1 << 32)).cast("bigint").alias("digest"),
    )



def family_settings(spark: SparkSession, tables: str, table: str = "activity") -> dict[str, tuple]:
    """Family name to ``(max_versions, ttl_seconds)`` for one table of the family catalog."""
    rows = (
        src.read_families(spark, src.table_path(tables, "table_families"))
        .filter(F.col("table_name") == table)
        .select("family", "max_versions", "ttl_seconds")
        .collect()
    )
    return {r.family: (r.max_versions, r.ttl_seconds) for r in rows}


def _setting(settings: dict[str, tuple], index: int) -> F.Column:
    pairs = [(f, s[index]) for f, s in sorted(settings.items()) if s[index] is not None]
    if not pairs:
        return F.lit(None)
    return F.element_at(F.create_map(*[F.lit(x) for kv in pairs for x in kv]), F.col("family"))


TTL_EXPIRY_REPORT_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE]) + """,
fam AS (SELECT family, ttl_seconds FROM table_families WHERE table_name = 'activity'),
flagged AS (
  SELECT l.family, octet_length(l.value) AS size,
         f.ttl_seconds IS NOT NULL AND l.ts < 1735689600000 - 1000 * f.ttl_seconds AS expiring
  FROM live l LEFT JOIN fam f USING (family))
SELECT family, count(*) AS live_puts, count(*) FILTER (WHERE expiring) AS expiring_puts,
       coalesce(sum(size) FILTER (WHERE expiring), 0)::BIGINT AS expiring_bytes
FROM flagged GROUP BY family
"""


def ttl_expiry_report(spark: SparkSession, tables: str, now_ms: int = 1735689600000) -> DataFrame:
    """Per family: live puts, and the puts (and bytes) a compaction at ``now_ms`` would expire by TTL."""
    ttl = _setting(family_settings(spark, tables), 1).cast("bigint")
    live = S.live_puts(with_sizes(src.source_cells(spark, tables)))
    expiring = F.coalesce(F.col("ts") < F.lit(now_ms) - ttl * 1000, F.lit(False))
    return live.groupBy("family").agg(
        F.count("*").alias("live_puts"),
        F.count_if(expiring).alias("expiring_puts"),
        F.coalesce(F.sum(F.when(expiring, F.col("value"))), F.lit(0)).cast("bigint").alias("expiring_bytes"),
    )


VERSION_CAP_EXCESS_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE]) + """,
fam AS (SELECT family, max_versions FROM table_families WHERE table_name = 'activity'),
depth AS (SELECT family, count(*) AS versions FROM live GROUP BY row_key, family, qualifier)
SELECT d.family, count(*) AS columns,
       count(*) FILTER (WHERE f.max_versions IS NOT NULL AND d.versions > f.max_versions) AS columns_over_cap,
       coalesce(sum(greatest(d.versions - f.max_versions, 0)), 0)::BIGINT AS excess_versions
FROM depth d LEFT JOIN fam f USING (family) GROUP BY d.family
"""


def version_cap_excess(spark: SparkSession, tables: str) -> DataFrame:
    """Per family: columns, columns holding more live versions than the family keeps, and the excess."""
    cap = _setting(family_settings(spark, tables), 0)
    live = S.live_puts(src.source_cells(spark, tables))
    depth = live.groupBy(*COLUMN_KEY).agg(F.count("*").alias("versions"))
    over = F.coalesce(F.col("versions") > cap, F.lit(False))
    return depth.groupBy("family").agg(
        F.count("*").alias("columns"),
        F.count_if(over).alias("columns_over_cap"),
        F.coalesce(F.sum(F.greatest(F.col("versions") - cap, F.lit(0))), F.lit(0)).cast("bigint").alias("excess_versions"),
    )


# Row-key styles, told apart by the key's bytes written as upper-case hex: a user key is "u"
# and twelve ASCII digits; a host key is printable ASCII with at least one "."; anything else
# is treated as raw binary.
PRINTABLE_HEX = "(([2-6][0-9A-F])|(7[0-9A-E]))"
USER_KEY_HEX = "^75(3[0-9]){12}$"
HOST_KEY_HEX = f"^{PRINTABLE_HEX}*2E{PRINTABLE_HEX}*$"


def key_style() -> F.Column:
    """``user``, ``host`` or ``binary`` for the ``row_key`` column."""
    h = F.hex("row_key")
    return F.when(h.rlike(USER_KEY_HEX), F.lit("user")).when(h.rlike(HOST_KEY_HEX), F.lit("host")).otherwise(F.lit("binary"))


KEY_STYLE_COUNTS_SQL = "WITH " + VALID_SOURCE + f""",
styled AS (
  SELECT CASE WHEN regexp_full_match(hex(row_key), '{USER_KEY_HEX[1:-1]}') THEN 'user'
              WHEN regexp_full_match(hex(row_key), '{HOST_KEY_HEX[1:-1]}') THEN 'host'
              ELSE 'binary' END AS key_style, row_key, value
  FROM valid)
SELECT key_style, count(DISTINCT row_key) AS rows, count(*) AS cells, sum(octet_length(value))::BIGINT AS value_bytes
FROM styled GROUP BY key_style
"""


def key_style_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, cells and value bytes per row-key style, to check a salt or split plan fits each style."""
    cells = src.source_cells(spark, tables)
    return cells.groupBy(key_style().alias("key_style")).agg(
        F.count_distinct("row_key").alias("rows"),
        F.count("*").alias("cells"),
        F.sum(F.length("value")).cast("bigint").alias("value_bytes"),
    )
