"""The copy job: scan a source table under a copy request, rewrite, write, report.

``plan_copy`` is the lazy DataFrame of the cells a copy writes, in the
store's order of evaluation: key range and families; delete markers
(skipped for a raw copy); time window; version limit; family rename;
markers as puts (opt-in); key salt.  ``run_copy`` checks the destination's
families, writes the cells to a new folder and reports the rows and cells
copied once the write has committed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from widecell.functions.keys import salted_key, strip_prefix, uint_be_bytes
from widecell.model import COORDINATE, PUT, CopySpec
from widecell.operators import ranges as R
from widecell.operators import scan as S
from widecell.operators import transform as X
from widecell.plans.sql import COPIED, DEDUP, LIVE, NEWEST, VALID_SOURCE, crc32_sql
from widecell.session import new_work_folder
from widecell.sources import sink
from widecell.sources import tables as src

# The standard copy: families d, tx (written as orders), ui and err; newest live version.
STANDARD_FAMILIES = (("d", "d"), ("tx", "orders"), ("ui", "ui"), ("err", "err"))
STANDARD_SPEC = CopySpec(families=STANDARD_FAMILIES)

WRITTEN_COLUMNS = ["row_key", "family", "qualifier", "ts", "cell_type", "value"]


class UnknownFamily(ValueError):
    """A copy would write a family the destination table does not have."""


@dataclass(frozen=True)
class CopyResult:
    target: str
    rows_copied: int
    cells_copied: int


def resolve_deletes(cells: DataFrame) -> DataFrame:
    """The live puts of a table, written once in files sorted by key, for several copies of it to read.

    Deletes come before time windows and version limits, so they are the same for every copy that is not raw.
    """
    live = S.live_puts(cells, keep_seq=True)
    folder = new_work_folder(cells.sparkSession, "live")
    live.sortWithinPartitions("row_key", "family", "qualifier", F.col("ts").desc()).write.parquet(folder)
    return cells.sparkSession.read.schema(live.schema).parquet(folder)


def plan_copy(
    cells: DataFrame, spec: CopySpec, ranges: list[R.Region | R.SubRange] | None = None, live: DataFrame | None = None,
    resolve: bool = True,
) -> DataFrame:
    """The cells a copy writes: destination ``row_key`` and family, qualifier, ts, cell_type, value.

    ``cells`` are valid source cells.  ``ranges`` (source key ranges, by
    default those of ``spec.boundaries``, cut ``spec.region_split`` more times)
    are needed for the running salt, which restarts in every range.  A copy
    that is not raw reads ``live``, the result of :func:`resolve_deletes`, if
    given.  Also keeps ``source_key``, the key before salting.  Without
    ``resolve``, which needs a copy of every cell (``spec.every_cell``),
    repeated coordinates stay and ``seq`` is kept, for a writer that resolves them.
    """
    if ranges is None and spec.boundaries is not None:
        bounds = sorted({bytes(b) for b in spec.boundaries if b})
        starts = [b""] + bounds
        ranges = [R.Region(f"range-{i}", a, b) for i, (a, b) in enumerate(zip(starts, bounds + [b""]))]
    if ranges is not None and spec.region_split:
        # The row range bounds the regions before they are cut, so the cuts divide only what is copied.
        ranges = R.split_regions(R.clip_ranges(ranges, spec.start_row, spec.stop_row), spec.region_split)
    scope = (spec.start_row, spec.stop_row, spec.source_families, spec.start_time, spec.end_time, spec.versions)
    if not resolve:
        if not spec.every_cell:
            raise ValueError("only a copy of every cell can leave repeated coordinates to its writer")
        scoped = S.select_families(S.filter_row_range(cells, spec.start_row, spec.stop_row), spec.source_families)
        scanned = S.filter_time_range(scoped, spec.start_time, spec.end_time)
    elif live is not None and not spec.all_cells:
        scanned = S.scan_live(live, *scope)
    else:
        scanned = S.scan_table(cells, *scope, spec.all_cells)
    mapping = spec.rename_map
    targets = [d for _, d in spec.families or ()]
    if len(set(targets)) < len(targets):
        out = X.merge_families(scanned, mapping)
    else:
        out = X.rename_families(scanned, mapping)
    if spec.markers_as_puts:
        out = X.cells_to_puts(out).withColumn("cell_type", F.lit(PUT))
    out = out.withColumn("source_key", F.col("row_key"))
    if spec.salt_bytes is not None:
        if spec.salt_mode == "running":
            if ranges is None:
                raise ValueError("the running salt needs the source key ranges")
            out = running_salt(out, ranges, spec.salt_bytes)
        else:
            out = out.withColumn("row_key", salted_key(F.col("source_key"), spec.salt_bytes))
    return out.select(*WRITTEN_COLUMNS, "source_key", *([] if resolve else ["seq"]))


def running_salt(cells: DataFrame, ranges: list[R.Region | R.SubRange], n: int) -> DataFrame:
    """Prefix each key with ``n`` bytes of the CRC-32 over all earlier keys of its range.

    Only the distinct keys go through the sequential pass; the salts then
    join back to the cells on the key.
    """
    keys = R.tag_ranges(cells.select("source_key").distinct(), ranges, column="source_key")
    crcs = R.running_crc(keys.withColumnRenamed("source_key", "row_key"))
    salts = crcs.select(
        F.col("row_key").alias("source_key"), F.substring(uint_be_bytes(F.col("crc"), 4), 5 - n, n).alias("_salt")
    )
    return cells.join(salts, "source_key").withColumn("row_key", F.concat("_salt", "source_key")).drop("_salt")


def check_families(spec: CopySpec, families: DataFrame, source_table: str, target_table: str) -> None:
    """Fail unless every family read exists in the source and every family written in the target."""
    rows = families.filter(F.col("table_name").isin(source_table, target_table)).select("table_name", "family").collect()
    have = {(r.table_name, r.family) for r in rows}
    source = {f for t, f in have if t == source_table}
    target = {f for t, f in have if t == target_table}
    pairs = spec.families if spec.families is not None else tuple((f, f) for f in sorted(source))
    missing = [f"{s} (source)" for s, _ in pairs if s not in source] + [f"{d} (target)" for _, d in pairs if d not in target]
    if missing:
        raise UnknownFamily(f"unknown families: {', '.join(missing)}")


def count_copied(cells: DataFrame | GroupedData) -> DataFrame:
    """``rows_copied`` (distinct keys) and ``cells_copied``, as one row or one per group."""
    return cells.agg(F.count_distinct("row_key").alias("rows_copied"), F.count("*").alias("cells_copied"))


def run_copy(
    cells: DataFrame,
    spec: CopySpec,
    target: str,
    families: DataFrame | None = None,
    source_table: str = "activity",
    target_table: str = "activity_new",
    ranges: list[R.Region | R.SubRange] | None = None,
    live: DataFrame | None = None,
) -> CopyResult:
    """Check families, write the copy into the new folder ``target`` and count what was written."""
    spark = cells.sparkSession
    if families is not None:
        check_families(spec, families, source_table, target_table)
    if spec.every_cell:
        # A range of written keys holds all repeats of its cells, so they are resolved there, without a shuffle more.
        dealt = plan_copy(cells, spec, ranges, resolve=False).repartitionByRange("row_key")
        planned = dealt.groupBy(*COORDINATE).agg(F.max_by("value", "seq").alias("value"))
    else:
        planned = plan_copy(cells, spec, ranges, live).select(*WRITTEN_COLUMNS)
    sink.write_table(planned, target, clustered=spec.every_cell)
    counts = count_copied(spark.read.parquet(target)).collect()[0]
    return CopyResult(target, int(counts.rows_copied), int(counts.cells_copied))


def copy_between(
    spark: SparkSession,
    source: str,
    target: str,
    spec: CopySpec,
    families: str | None = None,
    quarantine: str | None = None,
) -> CopyResult:
    """Copy the cell dump at ``source`` into the new folder ``target`` under ``spec``.

    The dump is read with the cell schema; malformed rows go to ``quarantine``
    when given.  ``families`` is a family catalog checked before writing.
    """
    catalog = src.read_families(spark, families) if families else None
    if catalog is not None:
        check_families(spec, catalog, "activity", "activity_new")
    cells = src.load_valid_cells(spark, source, quarantine_path=quarantine)
    return run_copy(cells, spec, target, catalog)


def _families(spark: SparkSession, tables: str) -> DataFrame:
    return src.read_families(spark, src.table_path(tables, "table_families"))


COPY_TABLE_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE, NEWEST, COPIED]) + " SELECT * FROM copied"


def copy_table(spark: SparkSession, tables: str) -> DataFrame:
    """The standard copy into a new folder; returns the cells read back from it."""
    families = _families(spark, tables)
    check_families(STANDARD_SPEC, families, "activity", "activity_new")
    cells = src.load_valid_cells(
        spark, src.table_path(tables, "source_cells"), quarantine_path=new_work_folder(spark, "quarantine")
    )
    result = run_copy(cells, STANDARD_SPEC, new_work_folder(spark, "copy"), families)
    return spark.read.parquet(result.target).select("row_key", "family", "qualifier", "ts", "value")


COUNT_COPIED_ROWS_SQL = (
    "WITH " + ",".join([VALID_SOURCE, DEDUP, LIVE, NEWEST, COPIED])
    + " SELECT count(DISTINCT row_key) AS rows_copied, count(*) AS cells_copied FROM copied"
)


def count_copied_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows (distinct keys) and cells the standard copy sends to the destination."""
    return count_copied(plan_copy(src.source_cells(spark, tables), STANDARD_SPEC))


MINIMUM_SLICE_SPEC = CopySpec(
    start_row="u000000000000",
    stop_row="u000000005000",
    start_time=1704326400000,
    end_time=1705622400000,
    families=(("tx", "orders"), ("ui", "ui")),
    versions=2,
    salt_bytes=2,
)

COPY_TABLE_MINIMUM_SLICE_SQL = "WITH " + VALID_SOURCE.replace(
    "FROM source_cells", "FROM source_cells WHERE row_key >= 'u000000000000'::BLOB AND row_key < 'u000000005000'::BLOB "
    "AND family IN ('tx', 'ui') AND"
).replace("AND\n  WHERE", "AND") + "," + DEDUP + "," + LIVE + """,
windowed AS (SELECT * FROM live WHERE ts >= 1704326400000 AND ts < 1705622400000
             QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= 2)
SELECT unhex(right(printf('%08X', """ + crc32_sql("hex(row_key)") + """), 4) || hex(row_key)) AS row_key,
       CASE WHEN family = 'tx' THEN 'orders' ELSE family END AS family, qualifier, ts, value
FROM windowed
"""


def copy_table_minimum_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Two newest versions of tx (as orders) and ui, for a key range and 15-day window, 2-byte salt."""
    cells = src.source_cells(spark, tables)
    result = run_copy(cells, MINIMUM_SLICE_SPEC, new_work_folder(spark, "copy-slice"), _families(spark, tables))
    return spark.read.parquet(result.target).select("row_key", "family", "qualifier", "ts", "value")


RAW_SPEC = CopySpec(start_row="com.", stop_row="org.", families=STANDARD_FAMILIES, all_cells=True)

RAW_CELLS = VALID_SOURCE.replace(
    "FROM source_cells", "FROM source_cells WHERE row_key >= 'com.'::BLOB AND row_key < 'org.'::BLOB "
    "AND family IN ('d', 'tx', 'ui', 'err') AND"
).replace("AND\n  WHERE", "AND") + "," + DEDUP + """,
raw AS (
  SELECT row_key, CASE WHEN family = 'tx' THEN 'orders' ELSE family END AS family, qualifier, ts, cell_type, value
  FROM (SELECT * FROM dedup WHERE cell_type <> 'Put'
        UNION ALL
        SELECT * FROM dedup WHERE cell_type = 'Put'
        QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1)
)"""

COPY_TABLE_RAW_SQL = "WITH " + RAW_CELLS + " SELECT * FROM raw"


def copy_table_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Raw copy of keys ``com.`` to ``org.``: markers and hidden puts kept, with their types."""
    cells = src.source_cells(spark, tables)
    result = run_copy(cells, RAW_SPEC, new_work_folder(spark, "copy-raw"), _families(spark, tables))
    return spark.read.parquet(result.target).select(*WRITTEN_COLUMNS)


COPY_TABLE_RAW_AS_PUTS_SQL = "WITH " + RAW_CELLS + """
SELECT row_key, family, qualifier, ts, coalesce(max(CASE WHEN cell_type = 'Put' THEN value END), ''::BLOB) AS value
FROM raw GROUP BY row_key, family, qualifier, ts
"""


def copy_table_raw_as_puts(spark: SparkSession, tables: str) -> DataFrame:
    """The raw copy with markers written as empty puts, so hidden data reads as live again."""
    spec = CopySpec(
        start_row="com.", stop_row="org.", families=STANDARD_FAMILIES, all_cells=True, markers_as_puts=True
    )
    cells = src.source_cells(spark, tables)
    result = run_copy(cells, spec, new_work_folder(spark, "copy-raw-puts"), _families(spark, tables))
    return spark.read.parquet(result.target).select("row_key", "family", "qualifier", "ts", "value")


def copy_table_running_salt(spark: SparkSession, tables: str) -> DataFrame:
    """The standard copy with a 4-byte running salt over each half of every source region."""
    ranges = R.split_regions(R.collect_regions(src.open_regions(spark, tables, "activity")), 1)
    spec = CopySpec(families=STANDARD_FAMILIES, salt_bytes=4, salt_mode="running")
    cells = src.source_cells(spark, tables)
    result = run_copy(cells, spec, new_work_folder(spark, "copy-running"), _families(spark, tables), ranges=ranges)
    return spark.read.parquet(result.target).select(
        "row_key", strip_prefix(F.col("row_key"), 4).alias("source_key"), "family", "qualifier", "ts", "value"
    )
