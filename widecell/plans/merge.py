"""Jobs that write: merges into the destination, compaction and key-clustered table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.functions.keys import salted_key
from widecell.model import PUT, CopySpec
from widecell.operators import merge as M
from widecell.operators import ranges as R
from widecell.operators import scan as S
from widecell.plans.copy import STANDARD_FAMILIES, STANDARD_SPEC, plan_copy
from widecell.plans.sql import COPIED, DEDUP, LIVE, NEWEST, SCAN_CTES, VALID_SOURCE, crc32_sql
from widecell.session import checkpoint_root, new_work_folder
from widecell.sources import sink
from widecell.sources import tables as src
from widecell.sources.range_table import RangeTable

MERGED_COLUMNS = ["row_key", "family", "qualifier", "ts", "cell_type", "value"]


def merge_into(table: sink.VersionedTable, incoming: DataFrame) -> str:
    """Upsert ``incoming`` into the current version of ``table`` and commit the result."""
    return table.commit(M.upsert_cells(table.read(), incoming, in_order=True), in_order=True)


def destination_table(spark: SparkSession, tables: str, name: str) -> sink.VersionedTable:
    """A new versioned destination whose first version is the stored ``dest_cells``."""
    table = sink.VersionedTable(spark, new_work_folder(spark, name))
    table.adopt(src.table_path(tables, "dest_cells"))
    return table


DEST_DEDUP = """
dest_dedup AS (
  SELECT row_key, family, qualifier, ts, cell_type, arg_max(value, seq) AS value
  FROM dest_cells GROUP BY row_key, family, qualifier, ts, cell_type
)"""


def _merged_sql(incoming: str) -> str:
    return f"""
SELECT * FROM dest_dedup d WHERE NOT EXISTS (
  SELECT 1 FROM {incoming} c WHERE d.cell_type = 'Put' AND c.row_key = d.row_key AND c.family = d.family
     AND c.qualifier = d.qualifier AND c.ts = d.ts)
UNION ALL
SELECT row_key, family, qualifier, ts, 'Put' AS cell_type, value FROM {incoming}
"""


UPSERT_CELLS_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE, NEWEST, COPIED, DEST_DEDUP]) + _merged_sql("copied")


def upsert_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the standard copy into the destination; returns the destination's new cells."""
    table = destination_table(spark, tables, "upsert")
    incoming = plan_copy(src.source_cells(spark, tables), STANDARD_SPEC).withColumn("seq", F.lit(None).cast("bigint"))
    merge_into(table, incoming)
    return table.read().select(*MERGED_COLUMNS)


WINDOW_START, WINDOW_END = 1719792000000, 1735689600000

INCOMING_WINDOW = f"""
incoming AS (
  SELECT row_key, CASE WHEN family = 'tx' THEN 'orders' ELSE family END AS family, qualifier, ts, value
  FROM live WHERE family IN ('d', 'tx', 'ui', 'err') AND ts >= {WINDOW_START} AND ts < {WINDOW_END}
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1
)"""

COPY_INCREMENTAL_WINDOW_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE, INCOMING_WINDOW, DEST_DEDUP]) + _merged_sql(
    "incoming"
)


def copy_incremental_window(spark: SparkSession, tables: str, start: int = WINDOW_START, end: int = WINDOW_END) -> DataFrame:
    """Copy one time window of the source and merge it into the destination."""
    spec = CopySpec(families=STANDARD_FAMILIES, start_time=start, end_time=end)
    table = destination_table(spark, tables, "incremental")
    incoming = plan_copy(src.source_cells(spark, tables), spec).withColumn("seq", F.lit(None).cast("bigint"))
    merge_into(table, incoming)
    return table.read().select(*MERGED_COLUMNS)


LAST_MONTH = CopySpec(
    families=STANDARD_FAMILIES, start_row="com.", stop_row="org.", start_time=1733011200000, end_time=WINDOW_END
)

MERGE_WINDOW_BY_REGION_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE, DEST_DEDUP]) + """,
incoming AS (
  SELECT row_key, CASE WHEN family = 'tx' THEN 'orders' ELSE family END AS family, qualifier, ts, value
  FROM live WHERE family IN ('d', 'tx', 'ui', 'err') AND ts >= 1733011200000 AND ts < 1735689600000
    AND row_key >= 'com.'::BLOB AND row_key < 'org.'::BLOB
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1),
merged AS (""" + _merged_sql("incoming") + """),
placed AS (
  SELECT m.*, r.region_name, c.row_key IS NOT NULL AND d.value IS DISTINCT FROM c.value AS changed
  FROM merged m JOIN table_regions r ON r.table_name = 'activity' AND r.state = 'OPEN' AND m.row_key >= r.start_key
   AND (octet_length(r.end_key) = 0 OR m.row_key < r.end_key)
  LEFT JOIN incoming c ON m.cell_type = 'Put' AND c.row_key = m.row_key AND c.family = m.family
   AND c.qualifier = m.qualifier AND c.ts = m.ts
  LEFT JOIN dest_dedup d ON d.cell_type = 'Put' AND d.row_key = m.row_key AND d.family = m.family
   AND d.qualifier = m.qualifier AND d.ts = m.ts)
SELECT * EXCLUDE (changed), bool_or(changed) OVER (PARTITION BY region_name) AS rewritten FROM placed
"""


def merge_window_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the last month of some rows into a destination stored by region; unchanged regions keep their files."""
    checkpoint_root(spark)
    regions = R.collect_regions(src.open_regions(spark, tables, "activity"))
    table = RangeTable(spark, new_work_folder(spark, "by-region"), R.starts_of(regions))
    table.replace(S.dedup_coordinates(src.dest_cells(spark, tables)))
    incoming = plan_copy(src.source_cells(spark, tables), LAST_MONTH).withColumn("seq", F.lit(None).cast("bigint"))
    rewritten = table.merge(incoming)
    return table.read().select(
        *MERGED_COLUMNS, R.name_of_range(regions).alias("region_name"), F.col("range_id").isin(rewritten).alias("rewritten")
    )


COMPACT_CELLS_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE]) + """,
fam AS (SELECT family, max_versions, ttl_seconds FROM table_families WHERE table_name = 'activity'),
kept AS (
  SELECT l.row_key, l.family, l.qualifier, l.ts, l.value, f.max_versions FROM live l LEFT JOIN fam f USING (family)
  WHERE f.ttl_seconds IS NULL OR l.ts >= 1735689600000 - 1000 * f.ttl_seconds)
SELECT row_key, family, qualifier, ts, value FROM kept
QUALIFY max_versions IS NULL
     OR row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= max_versions
"""


def compact_cells(spark: SparkSession, tables: str, now_ms: int = 1735689600000) -> DataFrame:
    """Compact the source by its family settings into a new folder; returns the compacted cells."""
    settings = (
        src.read_families(spark, src.table_path(tables, "table_families"))
        .filter(F.col("table_name") == "activity")
        .select("family", "max_versions", "ttl_seconds")
        .collect()
    )
    compacted = M.compact(
        src.source_cells(spark, tables),
        {r.family: r.max_versions for r in settings if r.max_versions is not None},
        {r.family: r.ttl_seconds for r in settings},
        now_ms,
    )
    target = new_work_folder(spark, "compact")
    sink.write_table(compacted.withColumn("cell_type", F.lit(PUT)), target)
    return spark.read.parquet(target).select("row_key", "family", "qualifier", "ts", "value")


WRITE_TABLE_SQL = SCAN_CTES + " SELECT * FROM newest"


def write_table(spark: SparkSession, tables: str) -> DataFrame:
    """Write the default scan as a key-clustered table in a new folder and read it back."""
    target = new_work_folder(spark, "table")
    sink.write_table(S.default_scan(src.source_cells(spark, tables)), target)
    return spark.read.parquet(target).select("row_key", "family", "qualifier", "ts", "value")


WRITE_TABLE_BY_REGIONS_SQL = SCAN_CTES + """,
salted AS (
  SELECT unhex(right(printf('%08X', """ + crc32_sql("hex(row_key)") + """), 2) || hex(row_key)) AS row_key,
         family, qualifier, ts, value FROM newest)
SELECT s.*, r.region_name FROM salted s JOIN table_regions r
  ON r.table_name = 'activity_new' AND r.state = 'OPEN' AND s.row_key >= r.start_key
 AND (octet_length(r.end_key) = 0 OR s.row_key < r.end_key)
"""


def write_table_by_regions(spark: SparkSession, tables: str, n: int = 1) -> DataFrame:
    """Write the salted default scan so each file holds keys of one destination region; read it back."""
    regions = R.collect_regions(src.open_regions(spark, tables, "activity_new"))
    visible = S.default_scan(src.source_cells(spark, tables)).withColumn("row_key", salted_key(F.col("row_key"), n))
    target = new_work_folder(spark, "by-regions")
    sink.write_by_ranges(visible, target, R.starts_of(regions))
    return sink.read_by_ranges(spark, target, visible.schema).select(
        "row_key", "family", "qualifier", "ts", "value", R.name_of_range(regions).alias("region_name")
    )
