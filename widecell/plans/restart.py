"""A copy that can be stopped and restarted without losing or repeating cells.

The source key ranges (regions) are the units of work.  The units of one wave
are written together, each to a folder of its own, counted there, and then
recorded by a small marker file each.  The destination is exactly the set of
folders named by markers: a folder from a stopped attempt has no marker, so a
restart neither reads it nor counts it, and writes that unit again into a fresh
folder.  Rows are counted per unit; a row lies in one unit, so the report adds
them up once the last unit is committed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.functions.ranges import range_index
from widecell.model import CELL_SCHEMA, CopySpec
from widecell.operators import ranges as R
from widecell.plans.copy import (
    STANDARD_SPEC,
    WRITTEN_COLUMNS,
    CopyResult,
    check_families,
    count_copied,
    plan_copy,
)
from widecell.plans.regions import range_table
from widecell.session import new_work_folder
from widecell.operators.scan import filter_row_range
from widecell.sources import sink
from widecell.sources import tables as src


WRITTEN_SCHEMA = T.StructType([*(CELL_SCHEMA[c] for c in WRITTEN_COLUMNS), T.StructField("source_key", T.BinaryType())])


class ResumableCopy:
    """Copy ``cells`` under ``spec`` into ``target``, one key range at a time."""

    COMMITTED = "_committed"
    REPORT = "_REPORT.json"

    def __init__(self, spark: SparkSession, target: str, units: list[R.Region]):
        self.spark = spark
        self.target = target.rstrip("/")
        self.units = units
        self.fs = sink.FileSystem(spark, self.target)

    def committed(self) -> dict[int, dict]:
        """Unit number to what its marker records: ``folder`` (null without cells), ``rows_copied``, ``cells_copied``."""
        out = {}
        for name in self.fs.list(f"{self.target}/{self.COMMITTED}"):
            text = self.fs.read_text(f"{self.target}/{self.COMMITTED}/{name}")
            if text:
                out[int(name[len("unit-"):].partition(".")[0])] = json.loads(text)
        return out

    def read(self) -> DataFrame:
        """The cells of all committed units, with the number of their ``unit``."""
        reader, none = self.spark.read.schema(WRITTEN_SCHEMA), self.spark.createDataFrame([], WRITTEN_SCHEMA)
        folders = [f"{self.target}/{m['folder']}" for _, m in sorted(self.committed().items()) if m["folder"]]
        cells = reader.parquet(*folders) if folders else none
        return cells.withColumn("unit", range_index(F.col("source_key"), R.starts_of(self.units)))

    def report(self) -> CopyResult | None:
        text = self.fs.read_text(f"{self.target}/{self.REPORT}")
        if not text:
            return None
        data = json.loads(text)
        return CopyResult(self.target, data["rows_copied"], data["cells_copied"])

    def run(
        self, cells: DataFrame, spec: CopySpec, max_units: int | None = None, units_at_once: int = 8
    ) -> CopyResult | None:
        """Copy the units not yet committed (at most ``max_units`` of them in this run).

        Units are copied and committed ``units_at_once`` at a time, so a stopped run loses one such wave at most.
        Returns the report once every unit is committed, else ``None``.
        """
        done = self.committed()
        todo = [i for i in range(len(self.units)) if i not in done]
        if max_units is not None:
            todo = todo[:max_units]
        for at in range(0, len(todo), units_at_once):
            self._copy_units(cells, spec, todo[at : at + units_at_once])
        units = self.committed()
        if len(units) < len(self.units):
            return None
        if self.report() is None:
            counts = {c: sum(m[c] for m in units.values()) for c in ("rows_copied", "cells_copied")}
            self.fs.write_text(f"{self.target}/{self.REPORT}", json.dumps(counts))
        return self.report()

    def _copy_units(self, cells: DataFrame, spec: CopySpec, todo: list[int]) -> None:
        starts = R.starts_of(self.units)
        unit = range_index(F.col("row_key"), starts)
        # The bounds of the wave reach the scan; the units between them may be done already.
        within = filter_row_range(cells, self.units[todo[0]].start, self.units[todo[-1]].end)
        planned = plan_copy(within.filter(unit.isin(*todo)), spec)
        planned = planned.withColumn("_unit", range_index(F.col("source_key"), starts))
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        staged = f"{self.target}/{attempt}"
        sink.cluster_by_cell(planned).write.mode("errorifexists").partitionBy("_unit").parquet(staged)
        written = self.spark.read.schema(T.StructType([*WRITTEN_SCHEMA, T.StructField("_unit", T.IntegerType())])).parquet(staged)
        counts = {r["_unit"]: r for r in count_copied(written.groupBy("_unit")).collect()}
        for i in todo:
            found = counts.get(i)
            marker = {
                "folder": f"{attempt}/_unit={i}" if found else None,
                "rows_copied": found.rows_copied if found else 0,
                "cells_copied": found.cells_copied if found else 0,
            }
            self.fs.write_text(f"{self.target}/{self.COMMITTED}/unit-{i}", json.dumps(marker))


def resumable_copy(
    cells: DataFrame,
    spec: CopySpec,
    target: str,
    units: list[R.Region],
    families: DataFrame | None = None,
    max_units: int | None = None,
) -> CopyResult | None:
    """Run or resume a unit-by-unit copy; see :class:`ResumableCopy`."""
    if families is not None:
        check_families(spec, families, "activity", "activity_new")
    return ResumableCopy(cells.sparkSession, target, units).run(cells, spec, max_units)



def copy_table_region_split(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """The standard copy with every source region cut into ``n + 1`` key ranges, each committed and counted by itself."""
    units = R.split_regions(R.collect_regions(src.open_regions(spark, tables, "activity")), n)
    families = src.read_families(spark, src.table_path(tables, "table_families"))
    check_families(STANDARD_SPEC, families, "activity", "activity_new")
    job = ResumableCopy(spark, new_work_folder(spark, "copy-split"), units)
    job.run(src.source_cells(spark, tables), STANDARD_SPEC, units_at_once=len(units))
    bounds = range_table(spark, units).select(
        F.col("range_id").alias("unit"), F.col("start_key").alias("range_start"), F.col("end_key").alias("range_end")
    )
    return job.read().join(bounds, "unit").select(
        "row_key", "family", "qualifier", "ts", "value", "range_start", "range_end"
    )
