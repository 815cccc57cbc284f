"""Split points of a growing table that follow every load without reading earlier loads again.

Each load saves a summary of its keys: the keys at which its running cell count
passes each of 400 equal steps.  A summary tells how many cells of its load lie
below any key to within one step, and the errors of several loads add up to one
step of all cells together.  So the summaries alone give balanced split points
within a quarter of a percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widecell.operators import ranges as R
from widecell.plans.scans import edit_cells
from widecell.session import checkpoint_root, new_work_folder
from widecell.sources import tables as src

STEPS = 400
SUMMARY_SCHEMA = "load int, row_key binary, cells double"


def save_load(keys: DataFrame, load: int, summaries: str) -> None:
    """Add the summary of one load to the folder ``summaries``; ``keys`` has one row per cell with its ``row_key``."""
    checkpoint_root(keys.sparkSession)
    counted = R.cumulative_counts(keys.groupBy("row_key").agg(F.count("*").alias("cells")))
    steps = R.quantile_boundaries(counted, STEPS).groupBy(F.col("boundary_key").alias("row_key")).agg(F.count("*").alias("steps"))
    step = counted.agg(F.sum("cells")).scalar() / STEPS
    rows = steps.select(F.lit(load).alias("load"), "row_key", (F.col("steps") * step).alias("cells"))
    rows.coalesce(1).write.mode("append").parquet(summaries)


def split_points(summaries: DataFrame, parts: int = 16) -> DataFrame:
    """The keys that cut all summarised loads into ``parts`` ranges of about equal cell count.

    Returns ``boundary_index`` from 1 and ``boundary_key``; a very large row may hold several.  Summaries have 400 rows
    per load at most, so they are ordered in one task.
    """
    keys = summaries.groupBy("row_key").agg(F.sum("cells").alias("cells"))
    # The last step of a load ends above its last summarised key and counts for the whole only.
    total = summaries.groupBy("load").agg((F.sum("cells") * STEPS / (STEPS - 1)).alias("n")).agg(F.sum("n")).scalar()
    reached = F.sum("cells").over(Window.orderBy("row_key"))
    place = keys.select("row_key", reached.alias("upto")).select(
        "row_key", F.least(F.floor(F.col("upto") * parts / total + 1e-9), F.lit(parts - 1)).cast("int").alias("place")
    )
    before = F.coalesce(F.lag("place").over(Window.orderBy("row_key")), F.lit(0))
    new = place.withColumn("first", before + 1).filter("first <= place")
    return new.select(F.explode(F.sequence("first", "place")).alias("boundary_index"), F.col("row_key").alias("boundary_key"))


def split_points_per_load(spark: SparkSession, tables: str, parts: int = 16) -> DataFrame:
    """The split points after the export of the source (load 0) and after each month of logged edits (as 202407)."""
    summaries = new_work_folder(spark, "key-summaries")
    log = src.read_edit_log(spark, src.table_path(tables, "edit_log"))
    month = (F.year("write_time") * 100 + F.month("write_time")).alias("month")
    loads = [(0, src.source_cells(spark, tables))]
    for row in log.select(month).distinct().orderBy("month").collect():
        since = F.make_timestamp(F.lit(row.month // 100), F.lit(row.month % 100), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        written = (F.col("write_time") >= since) & (F.col("write_time") < F.add_months(since, 1).cast("timestamp"))
        loads.append((row.month, edit_cells(log.filter(written))))

    found = None
    for load, cells in loads:
        save_load(cells.select("row_key"), load, summaries)
        known = spark.read.schema(SUMMARY_SCHEMA).parquet(summaries).filter(F.col("load") <= load)
        points = split_points(known, parts).select(F.lit(load).alias("load"), "boundary_index", "boundary_key")
        found = points if found is None else found.unionByName(points)
    return found
