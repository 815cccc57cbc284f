"""Table sinks: key-clustered writes, region-routed writes and versioned tables.

Writes go to a staging folder next to the target and are renamed into
place once Spark's output commit has finished, so a reader sees the whole
folder or nothing.  An existing target is refused before any work starts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.functions.ranges import range_index


class TargetExists(FileExistsError):
    """The destination folder already exists."""


class FileSystem:
    """The Hadoop file system behind a path, as Spark itself sees it."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def is_directory(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)) and self._fs.getFileStatus(self._Path(path)).isDirectory())

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete(self, path: str) -> None:
        self._fs.delete(self._Path(path), True)

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def list(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]

    def write_text(self, path: str, text: str) -> None:
        """Write a new small file; of two writers that claim one name, one gets ``FileExistsError``.

        The claim is the creation itself, so readers may find the file still empty, or left so by a crash.
        """
        try:
            out = self._fs.create(self._Path(path), False)
        except Py4JJavaError as error:
            if self.exists(path):
                raise FileExistsError(path) from error
            raise
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs.open(self._Path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()


def _staging(target: str) -> str:
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, df_writer_fn, target: str) -> None:
    """Run ``df_writer_fn(staging_path)``, then move the finished folder to ``target``."""
    fs = FileSystem(spark, target)
    if fs.exists(target):
        raise TargetExists(target)
    staging = _staging(target)
    try:
        df_writer_fn(staging)
        if fs.exists(target):
            raise TargetExists(target)
        fs.rename(staging, target)
    finally:
        if fs.exists(staging):
            fs.delete(staging)


def _cell_order(cells: DataFrame) -> list:
    order = [F.col(c).asc() for c in ("row_key", "family", "qualifier") if c in cells.columns]
    if "ts" in cells.columns:
        order.append(F.col("ts").desc())
    return order


def cluster_by_key(cells: DataFrame) -> DataFrame:
    """Range-partition on ``row_key`` and sort each partition, newest version first.

    Each partition holds a contiguous key range and all cells of its keys,
    so every written file covers a disjoint key range and one row never
    spans files.  The ranges come from Spark's sampled range bounds, which
    spread keys evenly; a single very large row stays in one task.
    """
    return cells.repartitionByRange("row_key").sortWithinPartitions(*_cell_order(cells))


def cluster_by_cell(cells: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """Range-partition on ``first`` and the whole cell order, so files stay sorted and disjoint
    while a very large row is split over several tasks and files."""
    order = [*map(F.col, first), *_cell_order(cells)]
    return cells.repartitionByRange(*order).sortWithinPartitions(*order)


def write_table(cells: DataFrame, target: str, clustered: bool = False) -> None:
    """Write cells as a key-clustered Parquet table into a new folder ``target``.

    ``clustered`` says that the partitions of ``cells`` are key ranges already.
    """
    spark = cells.sparkSession
    ordered = cells.sortWithinPartitions(*_cell_order(cells)) if clustered else cluster_by_key(cells)
    publish(spark, lambda path: ordered.write.mode("errorifexists").parquet(path), target)


def write_by_ranges(cells: DataFrame, target: str, boundaries: Sequence[bytes]) -> None:
    """Write cells so that every file holds keys of one range only.

    ``boundaries`` are the sorted non-empty start keys of a tiling; each range
    gets its own ``range_id=<n>`` folder, and within a file rows are sorted
    by key.  Partitioning is by sampled ranges of the cell order, so a large
    range, or a single very large row, is written by several tasks in parallel.
    """
    spark = cells.sparkSession
    tagged = cells.withColumn("range_id", range_index(F.col("row_key"), boundaries))
    # Spark writes one folder per range in the order of range_id; leading with it keeps the key order in each file.
    tagged = cluster_by_cell(tagged, ["range_id"])
    publish(spark, lambda path: tagged.write.mode("errorifexists").partitionBy("range_id").parquet(path), target)


def read_by_ranges(spark: SparkSession, target: str, columns: T.StructType) -> DataFrame:
    """The cells that :func:`write_by_ranges` wrote, with ``range_id``; ``columns`` is the schema of the written cells.

    A table without cells has no file to take a schema from, so the schema is given.
    """
    return spark.read.schema(T.StructType([*columns, T.StructField("range_id", T.IntegerType())])).parquet(target)


class VersionedTable:
    """A table folder whose current contents are one immutable version.

    Each change writes a complete new version folder, then adds a small
    numbered pointer file naming it; the highest-numbered pointer is the
    current version.  Pointers are only ever added, after their data, and no
    data is moved, so readers never see a half-written version and a failed
    writer leaves the old one current.  Of two writers that claim one number,
    one fails with ``FileExistsError``.
    """

    POINTERS = "_versions"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def _numbers(self) -> list[int]:
        names = self.fs.list(f"{self.root}/{self.POINTERS}")
        return sorted(int(n) for n in names if n.isdigit())

    def next_number(self) -> int:
        """The number that the next version would take."""
        return max(self._numbers(), default=0) + 1

    def point(self, version: str, batch_id: int | None = None, number: int | None = None) -> None:
        """Make ``version`` the current one, under ``number`` if a change has chosen it before it read the table."""
        nxt = self.next_number() if number is None else number
        pointer = json.dumps({"version": version, "batch_id": batch_id})
        self.fs.write_text(f"{self.root}/{self.POINTERS}/{nxt:012d}", pointer)

    def _pointer(self) -> dict:
        for number in reversed(self._numbers()):
            text = self.fs.read_text(f"{self.root}/{self.POINTERS}/{number:012d}")
            if text:
                return json.loads(text)
        return {}

    def current(self) -> str | None:
        return self._pointer().get("version")

    def location(self) -> str:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"{self.root} has no committed version")
        return version if "/" in version else f"{self.root}/{version}"

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.location())

    def adopt(self, location: str) -> None:
        """Make existing data at ``location`` the first version, without copying it."""
        if self.current() is not None:
            raise FileExistsError(f"{self.root} already has a version")
        self.point(location)

    def last_batch(self) -> int:
        """The streaming batch id recorded with the current version, or -1."""
        batch_id = self._pointer().get("batch_id")
        return -1 if batch_id is None else batch_id

    def commit(self, cells: DataFrame, batch_id: int | None = None, in_order: bool = False) -> str:
        """Write ``cells`` as a new version and make it current; returns its name.

        With a ``batch_id`` (from ``foreachBatch``) the id is recorded in the
        pointer file, so a batch replayed after a restart can be recognised.
        Tables with a ``row_key`` are written key-clustered; ``in_order`` says that
        the partitions of ``cells`` are ranges of the cell order already.
        """
        # Claimed once the data is there: a writer that read an older version than the current one fails.
        number = self.next_number()
        version = f"v-{number:08d}-{uuid.uuid4().hex[:8]}"
        if in_order:
            out = cells.sortWithinPartitions(*_cell_order(cells))
        else:
            out = cluster_by_cell(cells) if "row_key" in cells.columns else cells
        out.write.mode("errorifexists").parquet(f"{self.root}/{version}")
        self.point(version, batch_id, number)
        return version
