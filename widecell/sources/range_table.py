"""A table kept by key range, so that a change rewrites only the ranges it touches.

Each range has a folder of its own.  A small numbered pointer file names the
current folder of every range; a change writes new folders for some ranges and
adds a pointer that keeps the others, whose files stay as they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.functions.ranges import range_index
from widecell.model import CELL_COLUMNS, CELL_SCHEMA, COORDINATE
from widecell.operators.merge import upsert_cells
from widecell.session import checkpoint_root
from widecell.sources import sink

STORED_SCHEMA = T.StructType([CELL_SCHEMA[c] for c in CELL_COLUMNS])


class RangeTable:
    """Cells stored by the ranges that ``boundaries``, the sorted non-empty start keys of a tiling, cut."""

    def __init__(self, spark: SparkSession, root: str, boundaries: Sequence[bytes]):
        checkpoint_root(spark)
        self.spark = spark
        self.boundaries = [bytes(b) for b in boundaries]
        self.pointers = sink.VersionedTable(spark, root)
        self.root = self.pointers.root

    def folders(self) -> dict[int, str]:
        """The current folder of every range that has cells."""
        current = self.pointers.current()
        return {int(k): v for k, v in json.loads(current).items()} if current else {}

    def range_of(self, key: str = "row_key") -> F.Column:
        return range_index(F.col(key), self.boundaries)

    def read(self, ranges: Iterable[int] | None = None) -> DataFrame:
        """The cells of some ranges, or of all, with their ``range_id``."""
        folders = self.folders()
        chosen = [folders[r] for r in sorted(folders if ranges is None else set(ranges) & set(folders))]
        paths = [f"{self.root}/{f}" for f in chosen]
        cells = self.spark.read.schema(STORED_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], STORED_SCHEMA)
        return cells.withColumn("range_id", self.range_of())

    def replace(self, cells: DataFrame, ranges: Iterable[int] | None = None) -> None:
        """Make ``cells`` the whole content of ``ranges``, or of the table; every other range keeps its files."""
        number, before = self.pointers.next_number(), self.folders()
        written = f"data-{uuid.uuid4().hex[:12]}"
        tagged = cells.select(*CELL_COLUMNS).withColumn("range_id", self.range_of())
        clustered = sink.cluster_by_cell(tagged, ["range_id"])
        clustered.write.mode("errorifexists").partitionBy("range_id").parquet(f"{self.root}/{written}")
        kept = {} if ranges is None else {r: f for r, f in before.items() if r not in set(ranges)}
        names = self.pointers.fs.list(f"{self.root}/{written}")
        new = {int(n.partition("=")[2]): f"{written}/{n}" for n in names if n.startswith("range_id=")}
        self.pointers.point(json.dumps({**kept, **new}), number=number)

    def merge(self, incoming: DataFrame) -> list[int]:
        """Upsert cells and return the ranges that this changed, the only ones to be rewritten.

        A cell that the table holds already, with the same value, changes nothing.  Only ranges that incoming cells
        fall into are read.
        """
        arriving = incoming.select(*CELL_COLUMNS).withColumn("range_id", self.range_of()).checkpoint()
        touched = [r.range_id for r in arriving.select("range_id").distinct().collect()]
        held = self.read(touched).select(*COORDINATE, F.col("value").alias("held"))
        changed = arriving.join(held, COORDINATE, "left").filter(~F.col("held").eqNullSafe(F.col("value"))).checkpoint()
        ranges = sorted(r.range_id for r in changed.select("range_id").distinct().collect())
        if ranges:
            self.replace(upsert_cells(self.read(ranges), changed), ranges)
        return ranges
