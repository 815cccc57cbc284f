"""The key ranges that copy requests run as, and how much each of them copies."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.functions.ranges import range_index
from widecell.model import CopySpec
from widecell.operators import ranges as R
from widecell.plans.copy import plan_copy, resolve_deletes
from widecell.plans.specs import spec_of, validate_specs
from widecell.sources import tables as src

UNIT_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("start_key", T.BinaryType()),
        T.StructField("end_key", T.BinaryType()),
        T.StructField("server", T.StringType()),
        T.StructField("rows_copied", T.LongType()),
        T.StructField("cells_copied", T.LongType()),
    ]
)


def work_units(spec: CopySpec, regions: list[R.Region]) -> list[R.SubRange]:
    """The regions inside the request's row range, each cut as the request asks, in key order."""
    return R.split_regions(R.clip_ranges(regions, spec.start_row, spec.stop_row), spec.region_split or 0)


def unit_loads(cells: DataFrame, spec: CopySpec, units: list[R.SubRange], live: DataFrame | None = None) -> DataFrame:
    """``unit``, ``rows_copied`` and ``cells_copied`` of the units that copy anything.

    A salt changes keys but no count, so the copy is planned without one.
    """
    planned = plan_copy(cells, replace(spec, salt_bytes=None, region_split=None), live=live)
    before_first = 1 if units[0].start else 0
    unit = range_index(F.col("source_key"), R.starts_of(units)) - before_first
    return planned.groupBy(unit.alias("unit")).agg(
        F.count_distinct("source_key").alias("rows_copied"), F.count("*").alias("cells_copied")
    )


def copy_request_work_units(spark: SparkSession, tables: str, parallel: int = 4) -> DataFrame:
    """For every valid copy request, the key ranges it runs as and the load of each, to find uneven requests.

    Each request is one aggregation; only its counts per unit, bounded by the region catalog, reach the driver.
    """
    specs = src.read_copy_specs(spark, src.table_path(tables, "copy_specs"))
    families = src.read_families(spark, src.table_path(tables, "table_families"))
    checked = specs.join(validate_specs(specs, families).filter("valid").select("spec_id"), "spec_id")
    cells = src.source_cells(spark, tables)
    live = resolve_deletes(cells)
    open_regions = src.open_regions(spark, tables, "activity")
    regions = R.collect_regions(open_regions)
    servers = {r.region_name: r.server for r in open_regions.select("region_name", "server").collect()}

    def run(row) -> list[tuple]:
        spec = spec_of(row)
        units = work_units(spec, regions)
        if not units:
            return []
        loads = {r.unit: (r.rows_copied, r.cells_copied) for r in unit_loads(cells, spec, units, live).collect()}
        return [
            (row.spec_id, i, bytearray(u.start), bytearray(u.end), servers[u.region_name], *loads.get(i, (0, 0)))
            for i, u in enumerate(units)
        ]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = [r for part in pool.map(run, checked.orderBy("spec_id").collect()) for r in part]
    return spark.createDataFrame(results, UNIT_SCHEMA)
