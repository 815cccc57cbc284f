"""Migrate a table that is still being written: bulk copy, catch-up from the edit log, comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.model import TYPED_COLUMNS, VISIBLE_COLUMNS, CopySpec
from widecell.operators import merge as M
from widecell.operators import scan as S
from widecell.plans.copy import STANDARD_FAMILIES, plan_copy, run_copy
from widecell.plans.scans import REPLAY_EDIT_LOG_SQL, edit_cells, merge_edits
from widecell.plans.sql import crc32_sql
from widecell.plans.verify import verify_rows
from widecell.session import new_work_folder
from widecell.sources import sink
from widecell.sources import tables as src

# Everything is copied, hidden puts and markers too: a later edit may uncover an older version, and an older marker
# may hide a put that is logged after the copy.
MIGRATION_SPEC = CopySpec(families=STANDARD_FAMILIES, versions=None, all_cells=True, salt_bytes=1)
# How the source reads, in the destination's families and keys.
READ_SPEC = CopySpec(families=STANDARD_FAMILIES, salt_bytes=1)

MIGRATE_LIVE_TABLE_SQL = REPLAY_EDIT_LOG_SQL.removesuffix(" SELECT * FROM newest") + """,
salts AS (SELECT row_key, right(printf('%08X', """ + crc32_sql("hex(row_key)") + """), 2) AS salt
          FROM (SELECT DISTINCT row_key FROM newest))
SELECT unhex(salt || hex(row_key)) AS row_key, CASE WHEN family = 'tx' THEN 'orders' ELSE family END AS family,
       qualifier, ts, value
FROM newest JOIN salts USING (row_key) WHERE family IN ('d', 'tx', 'ui', 'err')
"""


def _unordered(cells: DataFrame) -> DataFrame:
    """Cells without a write order of their own; each coordinate occurs once on either side of a merge."""
    return cells.select(*TYPED_COLUMNS, F.lit(0).cast("bigint").alias("seq"))


def _stored(cells: DataFrame, folder: str) -> DataFrame:
    """Cells written to a new folder, for several steps to read."""
    cells.write.parquet(folder)
    return cells.sparkSession.read.schema(cells.schema).parquet(folder)


def apply_edits(table: sink.VersionedTable, edits: DataFrame, spec: CopySpec = MIGRATION_SPEC) -> None:
    """Merge logged edits into a migrated table as a new version; the same edits again change nothing."""
    incoming = plan_copy(edits, spec, resolve=False) if spec.every_cell else _unordered(plan_copy(edits, spec))
    merged = M.upsert_cells(_unordered(table.read()), incoming, in_order=True)
    table.commit(merged.select(*TYPED_COLUMNS), in_order=True)


def migrate(cells: DataFrame, edits: DataFrame, root: str, families: DataFrame | None = None) -> DataFrame:
    """Copy ``cells`` to a new table under ``root``, apply ``edits`` to it and return how it reads.

    Rows that read otherwise than the source with the same edits are listed in ``root/differences``, which is empty
    after a sound migration.
    """
    spark = cells.sparkSession
    edits = _stored(edits, f"{root}/edits")
    bulk = run_copy(cells, MIGRATION_SPEC, f"{root}/bulk", families)
    table = sink.VersionedTable(spark, f"{root}/table")
    table.adopt(bulk.target)
    apply_edits(table, edits)

    finished = _stored(S.default_scan(_unordered(table.read())), f"{root}/finished")
    source = merge_edits(S.select_families(cells, MIGRATION_SPEC.source_families), edits, resolve=False)
    expected = plan_copy(source, READ_SPEC).select(*VISIBLE_COLUMNS)
    verify_rows(expected, finished).filter("status <> 'ok'").write.parquet(f"{root}/differences")
    return finished


def migrate_live_table(spark: SparkSession, tables: str) -> DataFrame:
    """Migrate the source with the edits logged since its export; one-byte key salt, tx written as orders."""
    edits = edit_cells(src.read_edit_log(spark, src.table_path(tables, "edit_log")))
    families = src.read_families(spark, src.table_path(tables, "table_families"))
    return migrate(src.source_cells(spark, tables), edits, new_work_folder(spark, "migration"), families)
