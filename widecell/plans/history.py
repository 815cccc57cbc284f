"""What every column has shown to readers, and for how long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widecell.model import COLUMN_KEY, DELETE_COLUMN, DELETE_FAMILY, PUT
from widecell.operators import scan as S
from widecell.plans.sql import DEDUP, VALID_SOURCE
from widecell.sources import tables as src

COLUMN_VALUE_HISTORY_SQL = "WITH " + VALID_SOURCE + "," + DEDUP + """,
cover AS (SELECT row_key, family, qualifier, ts, cell_type FROM dedup WHERE cell_type <> 'Put'),
shown AS (
  SELECT * FROM dedup p WHERE cell_type = 'Put' AND NOT EXISTS (
    SELECT 1 FROM cover m WHERE m.row_key = p.row_key AND m.family = p.family AND m.ts = p.ts
      AND (m.cell_type = 'DeleteFamily' OR m.qualifier = p.qualifier))),
ends AS (
  SELECT p.row_key, p.family, p.qualifier, p.ts, min(m.ts) AS marker_ts
  FROM shown p JOIN cover m ON m.row_key = p.row_key AND m.family = p.family AND m.ts > p.ts
    AND (m.cell_type = 'DeleteFamily' OR (m.cell_type = 'DeleteColumn' AND m.qualifier = p.qualifier))
  GROUP BY ALL)
SELECT row_key, family, qualifier, ts AS shown_from,
       least(lead(ts) OVER (PARTITION BY row_key, family, qualifier ORDER BY ts), marker_ts) AS shown_until, value
FROM shown LEFT JOIN ends USING (row_key, family, qualifier, ts)
"""


def with_next_event(rows: DataFrame, keys: list[str], event: Column, name: str, include_own: bool = False) -> DataFrame:
    """Add ``name``: the smallest later ``ts`` among the rows with equal ``keys`` for which ``event`` holds.

    With ``include_own`` an event at the row's own ``ts`` counts too.  The search has two levels, within each hour
    and then over the first events of all later hours, so a long history is spread over many tasks.
    """
    marked = rows.withColumn("_hour", F.expr("ts div 3600000")).withColumn("_event", F.when(event, F.col("ts")))
    in_hour = (
        Window.partitionBy(*keys, "_hour")
        .orderBy(F.col("ts").desc())
        .rangeBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    later_hours = Window.partitionBy(*keys).orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        marked.groupBy(*keys, "_hour")
        .agg(F.min("_event").alias("_first"))
        .select(*keys, "_hour", F.min("_first").over(later_hours).alias("_later"))
    )
    found = marked.withColumn("_near", F.min("_event").over(in_hour)).join(hours, [*keys, "_hour"])
    return found.select(*rows.columns, F.coalesce("_near", "_later").alias(name))


def value_history(cells: DataFrame) -> DataFrame:
    """Every put that a reader could ever see, with the period in which it was visible.

    A reader at instant T sees the cells with ``ts < T``, delete markers included.  A put is visible after
    ``shown_from``, its own ``ts``, up to and including ``shown_until``: the ``ts`` of the column's next visible put or
    of the next column or family marker, whichever comes first; null while nothing ended it.  A put that a marker
    covers at its own ``ts`` was never visible.
    """
    is_put = F.col("cell_type") == PUT
    versions = (
        S.by_version(cells.filter(F.col("cell_type") != DELETE_FAMILY))
        .groupBy(*COLUMN_KEY, "ts")
        .agg(
            F.max_by("value", F.when(is_put, F.col("seq"))).alias("value"),
            F.bool_and(is_put).alias("only_put"),
            F.bool_or(F.col("cell_type") == DELETE_COLUMN).alias("ends_column"),
        )
        .withColumn("ends_family", F.lit(False))
    )
    family_markers = cells.filter(F.col("cell_type") == DELETE_FAMILY).select("row_key", "family", "ts").distinct()
    rows = versions.unionByName(family_markers.withColumn("ends_family", F.lit(True)), allowMissingColumns=True)
    rows = with_next_event(rows, ["row_key", "family"], F.col("ends_family"), "family_end", include_own=True)

    shown = F.col("only_put") & ~F.col("family_end").eqNullSafe(F.col("ts"))
    points = rows.filter(~F.col("ends_family")).withColumn("shown", shown).filter("shown OR ends_column")
    ended = with_next_event(points, COLUMN_KEY, F.lit(True), "column_end")
    return ended.filter("shown").select(
        *COLUMN_KEY,
        F.col("ts").alias("shown_from"),
        F.least("column_end", "family_end").alias("shown_until"),
        "value",
    )


def column_value_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every value each source column has shown, with its period, for time-travel joins and audits."""
    return value_history(src.source_cells(spark, tables))
