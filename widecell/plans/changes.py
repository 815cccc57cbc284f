"""What every logged edit changed for readers, column by column.

A put is live from the edit that wrote it until another put replaces it at
its coordinate or a marker hides it.  These spans of edits come from windows;
one pass over a column's spans in edit order then follows its newest live put.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.functions.tasks import BEFORE_EDITS, NEVER, follow_newest_live
from widecell.model import COLUMN_KEY, DELETE, DELETE_COLUMN, DELETE_FAMILY, PUT
from widecell.plans.scans import VALID_EDITS, edit_cells
from widecell.plans.sql import DEDUP, VALID_SOURCE
from widecell.sources import tables as src

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.BinaryType()),
        T.StructField("change", T.StringType()),
        T.StructField("old_ts", T.LongType()),
        T.StructField("old_value", T.BinaryType()),
        T.StructField("new_ts", T.LongType()),
        T.StructField("new_value", T.BinaryType()),
    ]
)

VISIBLE_CHANGE_FEED_SQL = "WITH " + ",".join([VALID_SOURCE, DEDUP, VALID_EDITS]) + """,
written AS (
  SELECT row_key, family, qualifier, ts, cell_type, value, -1 AS since FROM dedup
  UNION ALL SELECT row_key, family, qualifier, ts, cell_type, value, seq FROM edit_cells),
puts AS (
  SELECT *, lead(since) OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY since) AS replaced
  FROM written WHERE cell_type = 'Put'),
hidden AS (
  SELECT p.row_key, p.family, p.qualifier, p.ts, min(m.since) AS hidden
  FROM (SELECT DISTINCT row_key, family, qualifier, ts FROM puts) p JOIN written m
    ON m.cell_type <> 'Put' AND m.row_key = p.row_key AND m.family = p.family AND m.ts >= p.ts AND (
      m.cell_type = 'DeleteFamily'
      OR (m.qualifier = p.qualifier AND (m.cell_type = 'DeleteColumn' OR m.ts = p.ts)))
  GROUP BY ALL),
spans AS (
  SELECT p.*, coalesce(least(replaced, hidden), 9223372036854775807) AS until
  FROM puts p LEFT JOIN hidden USING (row_key, family, qualifier, ts)),
times AS (
  SELECT row_key, family, qualifier, since AS edit_id FROM spans WHERE until > since
  UNION SELECT row_key, family, qualifier, until FROM spans WHERE until > since),
states AS (
  SELECT t.row_key, t.family, t.qualifier, edit_id,
    arg_max({'ts': ts, 'value': value}, ts) FILTER (since < edit_id AND edit_id <= until) AS old,
    arg_max({'ts': ts, 'value': value}, ts) FILTER (since <= edit_id AND edit_id < until) AS new
  FROM times t JOIN spans s USING (row_key, family, qualifier)
  WHERE until > since AND edit_id BETWEEN 0 AND 9223372036854775806 GROUP BY ALL)
SELECT edit_id, row_key, family, qualifier,
  CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change,
  old.ts AS old_ts, old.value AS old_value, new.ts AS new_ts, new.value AS new_value
FROM states WHERE old IS DISTINCT FROM new
"""


def live_spans(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Every put that was ever live with the edits ``since`` and ``until`` (exclusive) which it was.

    Returns ``row_key, family, qualifier, ts, value, since, until``; a put of the table itself is live since
    ``BEFORE_EDITS``, and ``until`` is ``NEVER`` where nothing ended it.  Markers hide puts at once and for good,
    whether they are written before or after them.
    """
    written = cells.withColumn("since", F.lit(BEFORE_EDITS)).unionByName(edits.withColumn("since", F.col("seq")))

    # Of the family markers of a row only those matter that took effect before every marker with a later ts.
    family_markers = (
        written.filter(F.col("cell_type") == DELETE_FAMILY).groupBy("row_key", "family", "ts").agg(F.min("since").alias("since"))
    )
    later = Window.partitionBy("row_key", "family").orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        family_markers.withColumn("before", F.min("since").over(later))
        .filter("before IS NULL OR since < before")
        .groupBy("row_key", "family")
        .agg(F.collect_list(F.struct("ts", "since")).alias("markers"))
    )

    version = Window.partitionBy(*COLUMN_KEY, "ts")
    column = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("ts").desc()).rangeBetween(Window.unboundedPreceding, 0)
    in_order = version.orderBy("since", "seq")
    is_put = F.col("cell_type") == PUT
    rows = (
        written.filter(F.col("cell_type") != DELETE_FAMILY)
        .repartition(*COLUMN_KEY)
        .withColumn("by_column", F.min(F.when(F.col("cell_type") == DELETE_COLUMN, F.col("since"))).over(column))
        .withColumn("by_delete", F.min(F.when(F.col("cell_type") == DELETE, F.col("since"))).over(version))
        .withColumn("replaced", F.min(F.when(is_put, F.col("since"))).over(in_order.rowsBetween(1, Window.unboundedFollowing)))
        .filter(is_put)
    )
    by_family = F.array_min(
        F.transform(F.filter("markers", lambda m: m.ts >= F.col("ts")), lambda m: m.since)
    )
    until = F.least("by_column", "by_delete", "replaced", by_family, F.lit(NEVER))
    spans = rows.join(steps, ["row_key", "family"], "left").withColumn("until", until)
    return spans.filter("until > since").select(*COLUMN_KEY, "ts", "value", "since", "until")


def visible_changes(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per edit and column whose newest live put it changed, with ``ts`` and value before and after.

    ``edits`` are cells whose ``seq`` is their log sequence number; they take effect one after another in that order,
    after all of ``cells``.  A marker can change many columns, and an edit that changes nothing visible has no row.
    One column's history is followed in one task, which holds only the puts that may still be shown.
    """
    ordered = live_spans(cells, edits).repartition(*COLUMN_KEY).sortWithinPartitions(*COLUMN_KEY, "since")
    return ordered.mapInArrow(follow_newest_live, CHANGE_SCHEMA)


def visible_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """What each edit logged since the export of the source changed for readers of the source."""
    edits = edit_cells(src.read_edit_log(spark, src.table_path(tables, "edit_log")))
    return visible_changes(src.source_cells(spark, tables), edits)
