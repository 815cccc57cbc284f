"""Regions for a new salted destination, sized by the data that will be copied into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.model import CopySpec
from widecell.operators import ranges as R
from widecell.plans.copy import STANDARD_FAMILIES, WRITTEN_COLUMNS, plan_copy
from widecell.plans.sql import COPIED, SCAN_CTES, crc32_sql
from widecell.session import checkpoint_root, new_work_folder
from widecell.sources import sink
from widecell.sources import tables as src

SALTED_SPEC = CopySpec(families=STANDARD_FAMILIES, salt_bytes=2)

PRESPLIT_DESTINATION_SQL = SCAN_CTES + "," + COPIED + """,
keys AS (SELECT row_key, count(*) AS cells FROM copied GROUP BY row_key),
salted AS (SELECT unhex(right(printf('%08X', """ + crc32_sql("hex(row_key)") + """), 4) || hex(row_key)) AS row_key, cells FROM keys),
placed AS (SELECT *, (sum(cells) OVER (ORDER BY row_key) - cells) // 100 AS place FROM salted),
regions AS (SELECT place, min(row_key) AS start_key, count(*) AS rows, sum(cells)::BIGINT AS cells FROM placed GROUP BY place),
numbered AS (SELECT *, row_number() OVER (ORDER BY place) - 1 AS region,
                    lead(start_key) OVER (ORDER BY place) AS next_key FROM regions)
SELECT region, CASE WHEN region = 0 THEN ''::BLOB ELSE start_key END AS start_key, coalesce(next_key, ''::BLOB) AS end_key, rows, cells
FROM numbered
UNION ALL SELECT 0, ''::BLOB, ''::BLOB, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM regions)
"""


def key_regions(cells: DataFrame, region_cells: int) -> tuple[DataFrame, DataFrame]:
    """Cut the key space so that every region but for its last row holds fewer than ``region_cells`` cells.

    Returns the catalog (``region`` from 0 in key order, ``start_key``, ``end_key``, ``rows``, ``cells``; an empty bound
    is open) and the region of every ``row_key``.  Rows are never split.  Any number of regions is numbered in
    parallel; a table without cells has one open region.
    """
    spark = cells.sparkSession
    checkpoint_root(spark)
    counts = R.cumulative_counts(cells.groupBy("row_key").agg(F.count("*").alias("cells")))
    placed = counts.select("row_key", "cells", F.expr(f"(cum - cells) div {region_cells}").alias("place"))
    filled = placed.groupBy("place").agg(F.min("row_key").alias("row_key"), F.count("*").alias("rows"), F.sum("cells").alias("cells"))
    # The position of a region is that of its first key among all first keys.
    order = R.cumulative_counts(filled.select("row_key", "cells")).select("row_key", (F.col("idx") - 1).alias("region"))
    regions = filled.join(order, "row_key").checkpoint()
    ends = regions.select((F.col("region") - 1).alias("region"), F.col("row_key").alias("end_key"))
    open_end = F.lit(bytearray())
    catalog = regions.join(ends, "region", "left").select(
        "region",
        F.when(F.col("region") == 0, open_end).otherwise(F.col("row_key")).alias("start_key"),
        F.coalesce("end_key", open_end).alias("end_key"),
        "rows",
        "cells",
    )
    if regions.isEmpty():
        catalog = spark.createDataFrame([(0, bytearray(), bytearray(), 0, 0)], catalog.schema)
    return catalog, placed.join(regions.select("place", "region"), "place").select("row_key", "region")


def presplit_destination(spark: SparkSession, tables: str, region_cells: int = 100) -> DataFrame:
    """Write the region catalog for the salted standard copy, load the copy region by region, and return the catalog."""
    cells = plan_copy(src.source_cells(spark, tables), SALTED_SPEC).select(*WRITTEN_COLUMNS)
    root = new_work_folder(spark, "presplit")
    sink.write_table(cells, f"{root}/unsplit")
    cells = spark.read.schema(cells.schema).parquet(f"{root}/unsplit")
    catalog, region_of = key_regions(cells, region_cells)
    catalog.write.parquet(f"{root}/regions")
    tagged = sink.cluster_by_cell(cells.join(region_of, "row_key"), ["region"])
    tagged.write.partitionBy("region").parquet(f"{root}/cells")
    return spark.read.schema(catalog.schema).parquet(f"{root}/regions")
