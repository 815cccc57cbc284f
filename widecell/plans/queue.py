"""Run a queue of copy requests into an existing catalog table.

The target is never rewritten: every request appends its cells with a write
order above all earlier ones, and readers take the latest write of each
coordinate, as in the store itself.  Running a request again so appends cells
that read the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.model import CELL_COLUMNS, TYPED_COLUMNS
from widecell.operators import ranges as R
from widecell.operators import scan as S
from widecell.plans.copy import check_families, plan_copy, resolve_deletes
from widecell.plans.specs import spec_of, validate_specs
from widecell.session import checkpoint_root
from widecell.sources import tables as src

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("write_order", T.LongType()),
        T.StructField("rows_copied", T.LongType()),
        T.StructField("cells_copied", T.LongType()),
    ]
)


def copy_request(
    spark: SparkSession, request, source: str, target: str, regions: list[R.Region], live: DataFrame | None = None
) -> None:
    """Append one request's cells to the catalog table ``target`` and then its counts to ``<target>_copies``."""
    last = spark.table(target).agg(F.max("seq")).first()[0]
    order = 0 if last is None else last + 1
    planned = plan_copy(spark.table(source), spec_of(request), regions, live).select(*TYPED_COLUMNS)
    planned.withColumn("seq", F.lit(order).cast("bigint")).select(*CELL_COLUMNS).write.insertInto(target)
    # Files of other requests are skipped by their write order.
    written = spark.table(target).filter(F.col("seq") == order)
    counts = written.agg(F.count_distinct("row_key"), F.count("*")).first()
    report = spark.createDataFrame([(request.spec_id, order, *counts)], REPORT_SCHEMA)
    report.write.mode("append").saveAsTable(f"{target}_copies")


def run_queue(
    spark: SparkSession, specs: DataFrame, families: DataFrame, regions: DataFrame, source: str, target: str,
    source_name: str = "activity", target_name: str = "activity_new",
) -> None:
    """Run the valid requests from ``source_name`` to ``target_name`` one after another, in the order of submission.

    ``source`` and ``target`` are the catalog tables that hold the cells of these two; both must exist.  What each
    request copied is added to the table ``<target>_copies`` after its cells are committed.
    """
    valid = validate_specs(specs, families).filter("valid").select("spec_id")
    queue = specs.join(valid, "spec_id").filter(
        (F.col("source_table") == source_name) & (F.btrim("target_table") == target_name)
    )
    ranges, live = R.collect_regions(regions), resolve_deletes(spark.table(source))
    for request in queue.orderBy("submitted_at", "spec_id").collect():
        check_families(spec_of(request), families, source_name, target_name)
        copy_request(spark, request, source, target, ranges, live)


def copy_requests_into_table(spark: SparkSession, tables: str) -> DataFrame:
    """Run all submitted requests into the existing destination; returns its cells after the last one.

    Source and destination become catalog tables of their own for each run.
    """
    checkpoint_root(spark)
    run = uuid.uuid4().hex[:12]
    source, target = f"activity_{run}", f"activity_new_{run}"
    src.source_cells(spark, tables).write.saveAsTable(source)
    src.dest_cells(spark, tables).select(*CELL_COLUMNS).write.saveAsTable(target)
    run_queue(
        spark,
        src.read_copy_specs(spark, src.table_path(tables, "copy_specs")),
        src.read_families(spark, src.table_path(tables, "table_families")),
        src.open_regions(spark, tables, "activity"),
        source,
        target,
    )
    return S.dedup_coordinates(spark.table(target)).select(*TYPED_COLUMNS)
