"""Scan jobs over the source table: validation, filters, versions and deletes.

Each job reads the stored tables under ``tables`` and returns a lazy
DataFrame.  Row-local restrictions (a key, a prefix, a key-hash sample, a
snapshot instant) are applied to puts and markers alike before delete
resolution: deletes never cross rows, so this gives the same result while
the pushed-down filter keeps the shuffle small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.functions.keys import has_prefix, key_lit
from widecell.model import CELL_COLUMNS, COORDINATE
from widecell.operators import scan as S
from widecell.operators import transform as X
from widecell.plans.sql import DEDUP, LIVE, NEWEST, SCAN_CTES, VALID_SOURCE, crc32_sql
from widecell.session import checkpoint_root, new_work_folder
from widecell.sources import tables as src

VALIDATE_SOURCE_CELLS_SQL = "WITH " + VALID_SOURCE + " SELECT * FROM valid"


def validate_source_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed source cells; malformed ones are written to a quarantine table first."""
    quarantine = new_work_folder(spark, "quarantine")
    return src.load_valid_cells(spark, src.table_path(tables, "source_cells"), quarantine_path=quarantine)


QUARANTINE_INVALID_CELLS_SQL = """
SELECT *, CASE
  WHEN row_key IS NULL OR octet_length(row_key) = 0 THEN 'empty_key'
  WHEN family IS NULL OR length(family) = 0 THEN 'no_family'
  WHEN ts IS NULL OR ts < 0 OR ts >= 9223372036854775807 THEN 'bad_ts'
  WHEN cell_type IS NULL OR cell_type NOT IN ('Put', 'Delete', 'DeleteColumn', 'DeleteFamily') THEN 'bad_type'
  WHEN value IS NULL THEN 'no_value' END AS reason
FROM source_cells
WHERE reason IS NOT NULL
"""


def quarantine_invalid_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed source rows, unchanged, each with the first rule it breaks."""
    return src.quarantined_cells(src.read_cells(spark, src.table_path(tables, "source_cells")))


DEDUP_COORDINATES_SQL = "WITH " + VALID_SOURCE + "," + DEDUP + " SELECT * FROM dedup"


def dedup_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """One row per coordinate of the valid source cells, from its latest write."""
    return S.dedup_coordinates(src.source_cells(spark, tables))


SCAN_TABLE_DEFAULT_SQL = SCAN_CTES + " SELECT * FROM newest"


def scan_table_default(spark: SparkSession, tables: str) -> DataFrame:
    """The newest live version of every column of the source table."""
    return S.default_scan(src.source_cells(spark, tables))


FILTER_ROW_RANGE_SQL = (
    "WITH " + VALID_SOURCE + " SELECT * FROM valid WHERE row_key >= 'com.'::BLOB AND row_key < 'org.'::BLOB"
)


def filter_row_range(spark: SparkSession, tables: str) -> DataFrame:
    """Source cells with keys from ``com.`` (inclusive) to ``org.`` (exclusive)."""
    return S.filter_row_range(src.source_cells(spark, tables), "com.", "org.").select(*CELL_COLUMNS)


FILTER_TIME_RANGE_SQL = (
    "WITH " + VALID_SOURCE + " SELECT * FROM valid WHERE ts >= 1717200000000 AND ts < 1719792000000"
)


def filter_time_range(spark: SparkSession, tables: str) -> DataFrame:
    """Source cells with versions in June 2024 (UTC)."""
    return S.filter_time_range(src.source_cells(spark, tables), 1717200000000, 1719792000000).select(*CELL_COLUMNS)


SELECT_FAMILIES_SQL = "WITH " + VALID_SOURCE + " SELECT * FROM valid WHERE family IN ('tx', 'ui')"


def select_families(spark: SparkSession, tables: str) -> DataFrame:
    """Source cells of families ``tx`` and ``ui``."""
    return S.select_families(src.source_cells(spark, tables), ["tx", "ui"]).select(*CELL_COLUMNS)


LATEST_VERSIONS_SQL = "WITH " + VALID_SOURCE + """,
puts AS (
  SELECT row_key, family, qualifier, ts, arg_max(value, seq) AS value FROM valid
  WHERE cell_type = 'Put' GROUP BY row_key, family, qualifier, ts)
SELECT * FROM puts
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= 3
"""


def latest_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The three newest puts of each column, ignoring delete markers."""
    return S.latest_versions(src.source_cells(spark, tables), 3)


APPLY_DELETES_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE]) + (
    " SELECT row_key, family, qualifier, ts, value FROM live"
)


def apply_deletes(spark: SparkSession, tables: str) -> DataFrame:
    """Every live put of the source table, all versions."""
    return S.apply_deletes(src.source_cells(spark, tables))


SCAN_RAW_SQL = "WITH " + VALID_SOURCE + "," + DEDUP + """
SELECT row_key, family, qualifier, ts, cell_type, value FROM dedup WHERE cell_type <> 'Put'
UNION ALL
SELECT row_key, family, qualifier, ts, cell_type, value FROM dedup WHERE cell_type = 'Put'
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1
"""


def scan_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Raw scan: every marker, and the newest put of each column whether hidden or not."""
    return S.scan_raw(src.source_cells(spark, tables), versions=1)


GET_ROW_SQL = SCAN_CTES + " SELECT * FROM newest WHERE row_key = 'u000000000007'::BLOB"


def get_row(spark: SparkSession, tables: str, row_key: str | bytes = "u000000000007") -> DataFrame:
    """Point read of one row: the newest live version of each of its columns."""
    cells = src.source_cells(spark, tables).filter(F.col("row_key") == key_lit(row_key))
    return S.default_scan(cells)


SCAN_KEY_PREFIX_SQL = SCAN_CTES + " SELECT * FROM newest WHERE starts_with(row_key::VARCHAR, 'com.')"


def scan_key_prefix(spark: SparkSession, tables: str, prefix: str | bytes = "com.") -> DataFrame:
    """Default scan of the rows whose key starts with ``prefix`` (exact bytes)."""
    cells = src.source_cells(spark, tables).filter(has_prefix(F.col("row_key"), prefix))
    return S.default_scan(cells)


SNAPSHOT_AS_OF_SQL = (
    "WITH before AS (SELECT * FROM source_cells WHERE ts < 1719792000000),"
    + VALID_SOURCE.replace("FROM source_cells", "FROM before")
    + ","
    + ",".join([DEDUP, LIVE, NEWEST])
    + " SELECT * FROM newest"
)


def snapshot_as_of(spark: SparkSession, tables: str, instant: int = 1719792000000) -> DataFrame:
    """The table as it read at ``instant``: cells and markers at or after it do not exist yet."""
    cells = src.source_cells(spark, tables).filter(F.col("ts") < F.lit(int(instant)))
    return S.default_scan(cells)


SAMPLE_ROWS_BY_KEY_HASH_SQL = SCAN_CTES + """,
keys AS (SELECT DISTINCT row_key FROM newest),
sampled AS (SELECT row_key FROM keys WHERE """ + crc32_sql("hex(row_key)") + """ % 100 = 0)
SELECT * FROM newest WHERE row_key IN (SELECT row_key FROM sampled)
"""


def sample_rows_by_key_hash(spark: SparkSession, tables: str, modulus: int = 100) -> DataFrame:
    """Whole rows whose key's CRC-32 is divisible by ``modulus``: a repeatable sample.

    The key test is row-local, so it runs before delete resolution and only
    the sampled rows are shuffled.
    """
    cells = src.source_cells(spark, tables).filter(F.pmod(F.crc32("row_key"), F.lit(modulus)) == 0)
    return S.default_scan(cells)


RENAME_FAMILIES_SQL = "WITH " + VALID_SOURCE + """
SELECT row_key, CASE family WHEN 'tx' THEN 'orders' WHEN 'd' THEN 'ui' WHEN 'ui' THEN 'd' ELSE family END AS family,
       qualifier, ts, cell_type, value, seq FROM valid
"""


def rename_families(spark: SparkSession, tables: str) -> DataFrame:
    """Source cells with ``tx`` renamed ``orders`` and ``d`` and ``ui`` swapped."""
    return X.rename_families(src.source_cells(spark, tables), {"tx": "orders", "d": "ui", "ui": "d"}).select(*CELL_COLUMNS)


RENAME_FAMILIES_MERGE_SQL = "WITH " + VALID_SOURCE + """,
renamed AS (
  SELECT row_key, CASE WHEN family IN ('tx', 'ui') THEN 'orders' ELSE family END AS family,
         qualifier, ts, cell_type, value, seq FROM valid)
SELECT row_key, family, qualifier, ts, cell_type, arg_max(value, seq) AS value, max(seq) AS seq
FROM renamed GROUP BY row_key, family, qualifier, ts, cell_type
"""


def rename_families_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Families ``tx`` and ``ui`` merged into ``orders``; colliding cells resolved by latest write."""
    return X.merge_families(src.source_cells(spark, tables), {"tx": "orders", "ui": "orders"})


SALT_ROW_KEYS_SQL = "WITH " + VALID_SOURCE + """,
keys AS (SELECT DISTINCT row_key FROM valid),
salts AS (SELECT row_key, unhex(right(printf('%08X', """ + crc32_sql("hex(row_key)") + """), 4) || hex(row_key)) AS salted
          FROM keys)
SELECT s.salted AS row_key, v.family, v.qualifier, v.ts, v.cell_type, v.value, v.seq
FROM valid v JOIN salts s USING (row_key)
"""


def salt_row_keys(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """Source cells with each key prefixed by ``n`` bytes of its own CRC-32."""
    return X.salt_row_keys(src.source_cells(spark, tables), n).select(*CELL_COLUMNS)


CELLS_TO_PUTS_SQL = "WITH " + VALID_SOURCE + "," + DEDUP + """
SELECT row_key, family, qualifier, ts,
       coalesce(max(CASE WHEN cell_type = 'Put' THEN value END), ''::BLOB) AS value
FROM dedup GROUP BY row_key, family, qualifier, ts
"""


def cells_to_puts(spark: SparkSession, tables: str) -> DataFrame:
    """Every cell of a raw, all-versions scan as a put; markers become empty puts."""
    return X.cells_to_puts(S.dedup_coordinates(src.source_cells(spark, tables)))


GROUP_ROWS_SQL = SCAN_CTES + """
SELECT row_key, list(struct_pack(family := family, qualifier := qualifier, ts := ts, value := value)
                     ORDER BY family, qualifier, ts DESC) AS cells
FROM newest GROUP BY row_key
"""


def group_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each row's visible cells as one record in the store's cell order."""
    return X.group_rows(S.default_scan(src.source_cells(spark, tables)))


VALID_EDITS = """
edits AS (
  SELECT DISTINCT ON (edit_id) * FROM edit_log
),
edit_cells AS (
  SELECT row_key, family, qualifier, ts, cell_type, value, edit_id AS seq FROM edits
  WHERE row_key IS NOT NULL AND octet_length(row_key) > 0
    AND family IS NOT NULL AND length(family) > 0
    AND ts IS NOT NULL AND ts >= 0 AND ts < 9223372036854775807
    AND cell_type IN ('Put', 'Delete', 'DeleteColumn', 'DeleteFamily')
    AND value IS NOT NULL
)"""

EDIT_LOG_TO_CELLS_SQL = "WITH " + VALID_EDITS + " SELECT * FROM edit_cells"


def edit_cells(edit_log: DataFrame) -> DataFrame:
    """Edits as cells: each ``edit_id`` once, malformed edits dropped, ``seq = edit_id``."""
    edits = edit_log.dropDuplicates(["edit_id"])
    return src.valid_cells(edits).select(
        "row_key", "family", "qualifier", "ts", "cell_type", "value", F.col("edit_id").alias("seq")
    )


def edit_log_to_cells(spark: SparkSession, tables: str) -> DataFrame:
    """The edit log as a cell dump, one row per edit, ``seq`` = its log sequence number."""
    return edit_cells(src.read_edit_log(spark, src.table_path(tables, "edit_log"))).orderBy("seq")


REPLAY_EDIT_LOG_SQL = "WITH " + VALID_SOURCE + "," + VALID_EDITS + """,
merged AS (
  SELECT row_key, family, qualifier, ts, cell_type, value, 0 AS prio, seq FROM valid
  UNION ALL
  SELECT row_key, family, qualifier, ts, cell_type, value, 1 AS prio, seq FROM edit_cells),
dedup AS (
  SELECT row_key, family, qualifier, ts, cell_type, arg_max(value, (prio, seq)) AS value, 0 AS seq
  FROM merged GROUP BY row_key, family, qualifier, ts, cell_type),""" + LIVE + "," + NEWEST + " SELECT * FROM newest"


def merge_edits(cells: DataFrame, edits: DataFrame, resolve: bool = True) -> DataFrame:
    """Cells with logged edits applied: at one coordinate the highest edit wins, then the highest ``seq``.

    ``edits`` are cells whose ``seq`` is the edit's log sequence number; every
    edit is later than every cell of ``cells``.  Returns one row per coordinate.
    Without ``resolve`` repeated coordinates stay, for a scan that resolves them
    itself, and ``seq`` is the order in which they were written.
    """
    both = cells.select(*CELL_COLUMNS, F.lit(0).alias("_prio")).unionByName(
        edits.select(*CELL_COLUMNS, F.lit(1).alias("_prio"))
    )
    order = F.struct("_prio", "seq")
    if not resolve:
        return both.withColumn("seq", order).select(*CELL_COLUMNS)
    return S.by_version(both).groupBy(*COORDINATE).agg(
        F.max_by("value", order).alias("value"), F.max(order)["seq"].alias("seq")
    ).select(*CELL_COLUMNS)


def replay_edit_log(spark: SparkSession, tables: str) -> DataFrame:
    """The source table as it reads after every logged edit is applied."""
    edits = edit_cells(src.read_edit_log(spark, src.table_path(tables, "edit_log")))
    checkpoint_root(spark)
    # The scan reads its input once per kind of marker; the merge runs once.
    merged = merge_edits(src.source_cells(spark, tables), edits).checkpoint()
    return S.default_scan(merged)


LATE_EDIT_DETECTION_SQL = """
WITH edits AS (SELECT DISTINCT ON (edit_id) * FROM edit_log),
lags AS (SELECT edit_id, write_time, ts, epoch_us(write_time) // 1000 - ts AS lag_ms FROM edits)
SELECT edit_id, write_time, ts, lag_ms, CASE WHEN lag_ms > 86400000 THEN 'late' ELSE 'ahead' END AS kind
FROM lags WHERE lag_ms > 86400000 OR lag_ms < -3600000
"""


def late_edit_detection(spark: SparkSession, tables: str, behind_ms: int = 86_400_000, ahead_ms: int = 3_600_000) -> DataFrame:
    """Edits whose cell version is more than a day behind, or an hour ahead of, their log time."""
    edits = src.read_edit_log(spark, src.table_path(tables, "edit_log")).dropDuplicates(["edit_id"])
    lag = F.unix_millis("write_time") - F.col("ts")
    return (
        edits.select("edit_id", "write_time", "ts", lag.alias("lag_ms"))
        .filter((F.col("lag_ms") > behind_ms) | (F.col("lag_ms") < -ahead_ms))
        .withColumn("kind", F.when(F.col("lag_ms") > behind_ms, F.lit("late")).otherwise(F.lit("ahead")))
    )

