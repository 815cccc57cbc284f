"""How far a replicated site can be trusted after each shipped file of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widecell.sources import tables as src

REPLICATION_SAFE_POINT_SQL = """
WITH edits AS (SELECT edit_id, min(arrived_at) AS arrived_at, arg_min(write_time, arrived_at) AS write_time
               FROM edit_arrivals GROUP BY edit_id),
files AS (SELECT DISTINCT arrived_at AS a FROM edit_arrivals),
points AS (SELECT a, min(write_time) FILTER (arrived_at > a) AS complete_until FROM files, edits GROUP BY a)
SELECT a AS arrived_at, count(*) FILTER (e.arrived_at <= a) AS arrived, complete_until,
       count(*) FILTER (e.arrived_at > a AND write_time <= a) AS missing,
       count(*) FILTER (e.arrived_at <= a AND write_time >= complete_until) AS ahead
FROM points, edits e GROUP BY a, complete_until
"""


def count_until(times: DataFrame, points: DataFrame, inclusive: bool = True) -> DataFrame:
    """For every row ``(id, t)`` of ``points``, how many ``t`` of ``times`` are not later: ``(id, n)``.

    With ``inclusive`` off only earlier ones count.  Whole minutes are added up first, one row each; only the minute
    of a point itself is compared time by time.
    """
    minute = F.date_trunc("minute", "t").alias("minute")
    minutes = times.groupBy(minute).agg(F.count("*").alias("n")).unionByName(points.select(minute, F.lit(0).alias("n")))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    whole = minutes.groupBy("minute").agg(F.sum("n").alias("n")).select("minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = times.select(F.col("t").alias("time"), minute)
    reached = (F.col("time") <= F.col("t")) if inclusive else (F.col("time") < F.col("t"))
    asked = points.select("id", "t", minute).join(whole, "minute")
    return asked.join(own, "minute", "left").groupBy("id", "before").agg(F.count_if(reached).alias("n")).select(
        "id", (F.col("before") + F.col("n")).alias("n")
    )


def safe_points(arrivals: DataFrame) -> DataFrame:
    """After each file, ``complete_until``, the instant before which every logged edit has arrived, and the gaps.

    An edit arrives with the first file that holds it.  Per ``arrived_at``: ``arrived`` edits so far; ``missing``,
    those logged by then that arrive later and would be lost by a failover; ``ahead``, those that arrived although an
    earlier one had not.  ``complete_until`` is null when nothing arrives later.
    """
    first = arrivals.groupBy("edit_id").agg(F.min(F.struct("arrived_at", "write_time")).alias("e")).select("e.*")
    per_file = first.groupBy("arrived_at").agg(F.count("*").alias("n"), F.min("write_time").alias("earliest"))
    files = arrivals.select("arrived_at").distinct().join(per_file, "arrived_at", "left")
    # One row per file from here on.
    order = Window.orderBy("arrived_at")
    files = files.select(
        F.col("arrived_at").alias("id"),
        F.coalesce(F.sum("n").over(order), F.lit(0)).alias("arrived"),
        F.min("earliest").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("complete_until"),
    )
    instants = files.select("id", F.col("id").alias("t"))
    logged = count_until(first.select(F.col("write_time").alias("t")), instants).withColumnRenamed("n", "logged")
    both = count_until(first.select(F.greatest("arrived_at", "write_time").alias("t")), instants).withColumnRenamed("n", "both")
    # Every edit logged before complete_until has arrived, so those that are ahead are the others that arrived.
    complete = files.filter("complete_until IS NOT NULL").select("id", F.col("complete_until").alias("t"))
    gapless = count_until(first.select(F.col("write_time").alias("t")), complete, inclusive=False).withColumnRenamed("n", "gapless")
    return files.join(logged, "id").join(both, "id").join(gapless, "id", "left").select(
        F.col("id").alias("arrived_at"),
        "arrived",
        "complete_until",
        (F.col("logged") - F.col("both")).alias("missing"),
        F.coalesce(F.col("arrived") - F.col("gapless"), F.lit(0)).alias("ahead"),
    )


def replication_safe_point(spark: SparkSession, tables: str) -> DataFrame:
    """What a failover to the destination site would lose after each shipped file."""
    return safe_points(src.read_edit_arrivals(spark, src.table_path(tables, "edit_arrivals")))
