"""Submitted copy requests: validation, and running every valid one."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.functions.keys import key_lit
from widecell.functions.ranges import range_index
from widecell.model import SALT_MODES, WHITE_SPACE, CopySpec
from widecell.operators import ranges as R
from widecell.plans.copy import plan_copy, resolve_deletes, run_copy
from widecell.session import new_work_folder
from widecell.sources import tables as src

COPY_SPECS_VALIDATION_SQL = """
WITH fam AS (SELECT table_name, list(family) AS fams FROM table_families GROUP BY table_name),
s AS (
  SELECT c.*, fs.fams AS src_f, ft.fams AS tgt_f,
         CASE WHEN families IS NULL THEN NULL ELSE list_transform(string_split(families, ','), lambda x: trim(x)) END AS items
  FROM copy_specs c LEFT JOIN fam fs ON fs.table_name = c.source_table LEFT JOIN fam ft ON ft.table_name = c.target_table),
r AS (
  SELECT spec_id, CASE
    WHEN trim(target_table) = '' THEN 'no_target'
    WHEN src_f IS NULL OR tgt_f IS NULL THEN 'unknown_table'
    WHEN start_time IS NOT NULL AND end_time IS NOT NULL AND start_time > end_time THEN 'bad_time_range'
    WHEN versions IS NOT NULL AND versions < 1 THEN 'bad_versions'
    WHEN salt_bytes IS NOT NULL AND (salt_bytes < 1 OR salt_bytes > 4) THEN 'bad_salt'
    WHEN salt_mode IS NOT NULL AND salt_mode NOT IN ('key', 'running') THEN 'bad_salt_mode'
    WHEN items IS NULL AND len(list_filter(src_f, lambda f: NOT list_contains(tgt_f, f))) > 0 THEN 'unknown_family'
    WHEN items IS NOT NULL AND (
         len(list_filter(items, lambda x: NOT list_contains(src_f, trim(split_part(x, ':', 1))))) > 0
      OR len(list_filter(items, lambda x: NOT list_contains(tgt_f,
             CASE WHEN strpos(x, ':') > 0 THEN trim(substr(x, strpos(x, ':') + 1)) ELSE trim(x) END))) > 0)
      THEN 'unknown_family'
  END AS reason FROM s)
SELECT spec_id, reason IS NULL AS valid, reason FROM r
"""


def _family_catalog(families: DataFrame) -> dict[str, list[str]]:
    rows = families.select("table_name", "family").distinct().collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r.table_name, []).append(r.family)
    return {t: sorted(fs) for t, fs in out.items()}


def _names(catalog: dict[str, list[str]], table: Column) -> Column:
    lookup = F.create_map(*[x for t, fs in sorted(catalog.items()) for x in (F.lit(t), F.array(*[F.lit(f) for f in fs]))])
    return F.element_at(lookup, table)


def _bare(text: Column) -> Column:
    """Text without white space around it, as :meth:`CopySpec.parse_families` reads it."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def refusal_reason(catalog: dict[str, list[str]]) -> Column:
    """The first rule a copy request breaks, or null when it is valid."""
    known = list(catalog)
    src_f = _names(catalog, F.col("source_table"))
    tgt_f = _names(catalog, F.col("target_table"))
    items = F.transform(F.split(F.col("families"), ","), _bare)
    reads = F.transform(items, lambda x: _bare(F.substring_index(x, ":", 1)))
    writes = F.transform(
        items, lambda x: F.when(F.instr(x, ":") > 0, _bare(F.substr(x, F.instr(x, ":") + 1))).otherwise(_bare(x))
    )
    bad_listed = F.exists(reads, lambda r: ~F.array_contains(src_f, r)) | F.exists(
        writes, lambda w: ~F.array_contains(tgt_f, w)
    )
    bad_all = F.exists(src_f, lambda f: ~F.array_contains(tgt_f, f))
    unknown_family = F.when(F.col("families").isNull(), bad_all).otherwise(bad_listed)
    return (
        F.when(_bare(F.col("target_table")) == "", F.lit("no_target"))
        .when(~F.col("source_table").isin(*known) | ~F.col("target_table").isin(*known), F.lit("unknown_table"))
        .when(
            F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("start_time") > F.col("end_time")),
            F.lit("bad_time_range"),
        )
        .when(F.col("versions").isNotNull() & (F.col("versions") < 1), F.lit("bad_versions"))
        .when(F.col("salt_bytes").isNotNull() & ~F.col("salt_bytes").between(1, 4), F.lit("bad_salt"))
        .when(F.col("salt_mode").isNotNull() & ~F.col("salt_mode").isin(*SALT_MODES), F.lit("bad_salt_mode"))
        .when(unknown_family, F.lit("unknown_family"))
    )


def validate_specs(specs: DataFrame, families: DataFrame) -> DataFrame:
    """Per request: ``valid`` and the first ``reason`` it is refused for."""
    reason = refusal_reason(_family_catalog(families))
    return specs.select("spec_id", reason.alias("reason")).select(
        "spec_id", F.col("reason").isNull().alias("valid"), "reason"
    )


def copy_specs_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the submitted copy requests against the family catalog."""
    specs = src.read_copy_specs(spark, src.table_path(tables, "copy_specs"))
    families = src.read_families(spark, src.table_path(tables, "table_families"))
    return validate_specs(specs, families)


def spec_of(row) -> CopySpec:
    """A validated request row as a :class:`CopySpec` (defaults filled in)."""
    return CopySpec(
        start_row=row.start_row,
        stop_row=row.stop_row,
        start_time=row.start_time,
        end_time=row.end_time,
        families=CopySpec.parse_families(row.families),
        versions=1 if row.versions is None else row.versions,
        all_cells=bool(row.all_cells),
        salt_bytes=row.salt_bytes,
        salt_mode=row.salt_mode or "key",
        region_split=row.region_split,
        markers_as_puts=bool(row.markers_as_puts),
    )


BATCH_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("rows_copied", T.LongType()),
        T.StructField("cells_copied", T.LongType()),
    ]
)


def copy_specs_batch(spark: SparkSession, tables: str, parallel: int = 4) -> DataFrame:
    """Run every valid copy request into its own folder and report what each wrote.

    Requests form a small control table; each valid one becomes one copy
    job over the source.  Invalid requests are skipped.
    """
    specs = src.read_copy_specs(spark, src.table_path(tables, "copy_specs"))
    families = src.read_families(spark, src.table_path(tables, "table_families"))
    checked = specs.join(validate_specs(specs, families).filter("valid").select("spec_id"), "spec_id")
    cells = src.source_cells(spark, tables)
    live = resolve_deletes(cells)
    regions = R.collect_regions(src.open_regions(spark, tables, "activity"))

    def run(row) -> tuple[int, int, int]:
        spec = spec_of(row)
        target = new_work_folder(spark, f"spec-{row.spec_id}")
        done = run_copy(cells, spec, target, families, row.source_table, row.target_table, regions, live)
        return row.spec_id, done.rows_copied, done.cells_copied

    # Requests are independent jobs; a few run at once so small ones fill idle executors.
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(run, checked.orderBy("spec_id").collect()))
    return spark.createDataFrame(results, BATCH_SCHEMA)


def region_of(key: Column, regions: list[R.Region]) -> Column:
    """The name of the region whose ``[start, end)`` holds ``key`` (an empty end is unbounded); null when none does.

    The region list is inlined as a binary search over the start keys, so the
    lookup stays in generated code.  Two regions with one start key are an
    overlap the catalog validation reports; they are refused here.
    """
    ordered = sorted(regions, key=lambda r: r.start)
    starts = [r.start for r in ordered]
    if len(set(starts)) < len(starts):
        raise ValueError("two open regions share a start key; the region catalog overlaps")
    if not ordered:
        return F.lit(None).cast("string")
    position = F.greatest(range_index(key, starts), F.lit(1))
    found = range_index(key, starts) > 0
    end = F.element_at(F.array(*[key_lit(r.end) for r in ordered]), position)
    names = F.array(*[F.lit(r.name) for r in ordered])
    return F.when(found & ((F.octet_length(end) == 0) | (key < end)), F.element_at(names, position))


def estimate_copy(
    cells: DataFrame, spec: CopySpec, source_regions: list[R.Region], target_regions: list[R.Region], live: DataFrame | None = None
) -> DataFrame:
    """Per destination region: the rows, cells and value bytes one copy would write.

    The copy is planned exactly as it would run (same scan, deletes,
    versions, renames and salt) and aggregated where the cells are, without
    writing.  A key maps to one region, so rows per region add up to the
    copy's rows.
    """
    planned = plan_copy(cells, spec, source_regions, live)
    return (
        planned.select("row_key", "value", region_of(F.col("row_key"), target_regions).alias("region_name"))
        .groupBy("region_name")
        .agg(
            F.count_distinct("row_key").alias("rows"),
            F.count("*").alias("cells"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        )
    )


def copy_plan_estimate(spark: SparkSession, tables: str, parallel: int = 4) -> DataFrame:
    """For every valid copy request, what it would write to each destination region, without writing.

    Columns: ``spec_id``, ``region_name`` (null for keys no open region of
    the target holds), ``rows``, ``cells``, ``value_bytes`` and
    ``cell_share``, the region's part of the request's cells.  Requests that
    would write nothing have no rows.  Sizing a batch this way shows which
    destination regions a salt or split plan would load before any copy runs.

    Each request is one aggregation job; a few run at once.  A job returns at
    most one row per destination region (a catalog small enough to inline),
    so only those summaries reach the driver.
    """
    specs = src.read_copy_specs(spark, src.table_path(tables, "copy_specs"))
    families = src.read_families(spark, src.table_path(tables, "table_families"))
    checked = specs.join(validate_specs(specs, families).filter("valid").select("spec_id"), "spec_id")
    cells = src.source_cells(spark, tables)
    live = resolve_deletes(cells)
    requests = checked.orderBy("spec_id").collect()
    tables_used = sorted({r.source_table for r in requests} | {r.target_table for r in requests})
    regions = {t: R.collect_regions(src.open_regions(spark, tables, t)) for t in tables_used}

    def run(row) -> list[tuple]:
        per_region = estimate_copy(cells, spec_of(row), regions[row.source_table], regions[row.target_table], live).collect()
        total = sum(r.cells for r in per_region)
        return [(row.spec_id, r.region_name, r.rows, r.cells, r.value_bytes, r.cells / total) for r in per_region]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = [r for part in pool.map(run, requests) for r in part]
    return spark.createDataFrame(results, ESTIMATE_SCHEMA)


ESTIMATE_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("cells", T.LongType()),
        T.StructField("value_bytes", T.LongType()),
        T.StructField("cell_share", T.DoubleType()),
    ]
)
