"""A lookup table from order reference to row key that follows the edit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.functions.keys import key_lit
from widecell.model import DELETE_FAMILY
from widecell.operators import scan as S
from widecell.plans.changes import visible_changes
from widecell.plans.scans import REPLAY_EDIT_LOG_SQL, SCAN_TABLE_DEFAULT_SQL, edit_cells
from widecell.session import checkpoint_root, new_work_folder
from widecell.sources import sink
from widecell.sources import tables as src

FAMILY, QUALIFIER = "tx", "order_ref"
ENTRY = ["order_ref", "row_key"]

_ENTRIES = "SELECT value AS order_ref, row_key FROM {} WHERE family = 'tx' AND qualifier = 'order_ref'::BLOB AND octet_length(value) > 0"

REFRESH_ORDER_INDEX_SQL = (
    f"WITH before AS ({SCAN_TABLE_DEFAULT_SQL}), after AS ({REPLAY_EDIT_LOG_SQL}),"
    f" old_index AS ({_ENTRIES.format('before')}), new_index AS ({_ENTRIES.format('after')})"
) + """
SELECT coalesce(o.order_ref, n.order_ref) AS order_ref, coalesce(o.row_key, n.row_key) AS row_key,
       CASE WHEN n.row_key IS NULL THEN 'removed' WHEN o.row_key IS NULL THEN 'added' ELSE 'kept' END AS change
FROM old_index o FULL JOIN new_index n ON o.order_ref = n.order_ref AND o.row_key = n.row_key
"""


def indexed_column(cells: DataFrame) -> DataFrame:
    """The cells that decide what the indexed column of a row shows: its own and the markers of its family."""
    own = (F.col("qualifier") == key_lit(QUALIFIER)) | (F.col("cell_type") == DELETE_FAMILY)
    return cells.filter((F.col("family") == FAMILY) & own)


def index_entries(cells: DataFrame) -> DataFrame:
    """An entry ``(order_ref, row_key)`` for every row that shows a reference, which is not empty."""
    shown = S.default_scan(indexed_column(cells)).filter(F.octet_length("value") > 0)
    return shown.select(F.col("value").alias("order_ref"), "row_key")


def update_index(index: sink.VersionedTable, changes: DataFrame) -> DataFrame:
    """Bring a stored index in line with a feed of visible changes, and tell what became of each entry.

    ``changes`` are those of the indexed column.  Returns every entry of the index before or after with ``change``:
    ``kept``, ``added`` or ``removed``.  The same changes again keep everything, and no new version is written then.
    """
    per_row = changes.groupBy("row_key").agg(F.max_by(F.struct("new_value"), "edit_id")["new_value"].alias("now"))
    held = index.read()
    # A row has one entry at most on either side, so its newest change alone decides.
    told = held.join(per_row.withColumn("changed", F.lit(True)), "row_key", "full")
    now = F.when(F.octet_length("now") > 0, F.col("now"))
    after = F.when(F.col("changed"), now).otherwise(F.col("order_ref"))
    sides = told.select("row_key", F.col("order_ref").alias("old"), after.alias("new"))
    same = F.col("old").eqNullSafe(F.col("new"))
    entries = F.when(same, F.array(F.struct(F.col("old").alias("order_ref"), F.lit("kept").alias("change")))).otherwise(
        F.array(
            F.struct(F.col("old").alias("order_ref"), F.lit("removed").alias("change")),
            F.struct(F.col("new").alias("order_ref"), F.lit("added").alias("change")),
        )
    )
    found = sides.select("row_key", F.inline(entries)).filter("order_ref IS NOT NULL").select(*ENTRY, "change").checkpoint()
    if not found.filter("change <> 'kept'").isEmpty():
        index.commit(found.filter("change <> 'removed'").select(*ENTRY))
    return found


def refresh_order_index(spark: SparkSession, tables: str) -> DataFrame:
    """Build the index of the source, store it, and update it from the edits logged since."""
    checkpoint_root(spark)
    cells = src.source_cells(spark, tables)
    index = sink.VersionedTable(spark, new_work_folder(spark, "order-index"))
    index.commit(index_entries(cells))
    edits = edit_cells(src.read_edit_log(spark, src.table_path(tables, "edit_log")))
    return update_index(index, visible_changes(indexed_column(cells), indexed_column(edits)))
