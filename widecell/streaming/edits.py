"""The edit log as a stream: dedup, hourly counts, replication and latest values.

Every query reads the log with Structured Streaming and keeps its progress
in a checkpoint folder, so a stopped query restarts where it left off.
Sinks are exactly-once: the Parquet file sink records its commits in the
checkpoint, and the ``foreachBatch`` sinks write a new table version per
micro-batch tagged with the batch id, so a batch replayed after a restart
is recognised and skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from widecell.model import COORDINATE, EDIT_LOG_SCHEMA, PUT
from widecell.operators import scan as S
from widecell.operators import transform as X
from widecell.plans.scans import VALID_EDITS, edit_cells
from widecell.plans.sql import scan_ctes
from widecell.session import new_work_folder
from widecell.sources import sink
from widecell.sources import tables as src

# Stateful streaming operators keep their state in RocksDB, so state larger
# than memory (every edit id seen, for instance) spills to local disk and is
# snapshotted into the checkpoint.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_edit_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The edit log at ``path`` (a folder of Parquet files, or one file) as a stream."""
    reader = spark.readStream.schema(EDIT_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs = sink.FileSystem(spark, path)
    if fs.is_directory(path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


# Deduplicated edits -------------------------------------------------------


def dedup_edits(edits: DataFrame) -> DataFrame:
    """Each ``edit_id`` once, however often and however late it arrives (state keeps every id)."""
    return edits.dropDuplicates(["edit_id"])


def start_dedup(spark: SparkSession, log: str, out: str, checkpoint: str) -> StreamingQuery:
    _use_rocksdb(spark)
    stream = dedup_edits(read_edit_stream(spark, log))
    return (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_dedup_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Replayed edits dropped from the log stream; returns what the sink received."""
    work = new_work_folder(spark, "stream-dedup")
    run_until_caught_up(start_dedup(spark, src.table_path(tables, "edit_log"), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(EDIT_LOG_SCHEMA).parquet(f"{work}/out")


# Hourly counts ----------------------------------------------------------------


def hourly_counts(edits: DataFrame) -> DataFrame:
    """Distinct edits and markers per family in tumbling UTC hours of ``write_time``."""
    window = F.window("write_time", "1 hour")
    return (
        dedup_edits(edits)
        .groupBy(window.alias("w"), "family")
        .agg(F.count("*").alias("edits"), F.count_if(F.col("cell_type") != PUT).alias("markers"))
        .select(F.col("w.start").alias("window_start"), "family", "edits", "markers")
    )


def _replace_by_key(table: sink.VersionedTable, keys: list[str]):
    def apply(updates: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch():
            return
        updates = updates.persist()  # read twice below; the stateful part of the batch runs once
        current = table.read() if table.current() else updates.limit(0)
        kept = current.join(updates.select(*keys), keys, "left_anti")
        table.commit(kept.unionByName(updates), batch_id)
        updates.unpersist()

    return apply


def start_hourly(spark: SparkSession, log: str, table: sink.VersionedTable, checkpoint: str) -> StreamingQuery:
    _use_rocksdb(spark)
    counts = hourly_counts(read_edit_stream(spark, log))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_replace_by_key(table, ["window_start", "family"]))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_edit_counts_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly edit counts per family, late edits included, kept up to date by the stream."""
    work = new_work_folder(spark, "stream-hourly")
    table = sink.VersionedTable(spark, f"{work}/counts")
    run_until_caught_up(start_hourly(spark, src.table_path(tables, "edit_log"), table, f"{work}/checkpoint"))
    return table.read()


def watermarked_counts(edits: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly counts emitted once per window, after the watermark passes its end.

    Edits later than ``delay`` behind the newest log time seen are dropped,
    which bounds both the dedup state and the window state.
    """
    window = F.window("write_time", "1 hour")
    timed = edits.withWatermark("write_time", delay).dropDuplicatesWithinWatermark(["edit_id"])
    return (
        timed.groupBy(window.alias("w"), "family")
        .agg(F.count("*").alias("edits"), F.count_if(F.col("cell_type") != PUT).alias("markers"))
        .select(F.col("w.start").alias("window_start"), "family", "edits", "markers")
    )


def stream_edit_counts_watermarked(spark: SparkSession, tables: str, delay: str = "2 hours") -> DataFrame:
    """Hourly counts closed by a watermark; each window is written once, when it closes."""
    _use_rocksdb(spark)
    work = new_work_folder(spark, "stream-watermarked")
    query = (
        watermarked_counts(read_edit_stream(spark, src.table_path(tables, "edit_log")), delay)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work}/out")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(f"{work}/out")


# Applying edits to a table -------------------------------------------------------

TABLE_COLUMNS = ["row_key", "family", "qualifier", "ts", "cell_type", "value", "seq", "edit_id"]


def apply_edits(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to a cell table: at each coordinate the highest ``edit_id`` wins.

    Cells without an ``edit_id`` (the table's starting contents) lose to any
    edit and among themselves the highest ``seq`` wins.  Applying an edit
    twice, or late, gives the same table.
    """
    both = current.select(*TABLE_COLUMNS).unionByName(edits.select(*TABLE_COLUMNS))
    order = F.struct(F.col("edit_id").isNotNull(), "edit_id", "seq")
    best = S.by_version(both).groupBy(*COORDINATE).agg(F.max_by(F.struct("value", "seq", "edit_id"), order).alias("_b"))
    return best.select(*COORDINATE, "_b.value", "_b.seq", "_b.edit_id")


CELL_TABLE_SCHEMA = (
    "row_key binary, family string, qualifier binary, ts bigint, cell_type string, value binary, "
    "seq bigint, edit_id bigint"
)


class EditTable:
    """A cell table kept as a resolved base plus the edit batches received since.

    Every micro-batch writes its edits once, to a folder of its own
    (``deltas/batch=<id>``), moved into place after Spark's commit; a batch
    replayed after a restart finds its folder and is skipped.  A micro-batch
    therefore costs what its own edits cost, not what the table costs.
    Reads resolve the base and the deltas with :func:`apply_edits`; since
    applying an edit twice changes nothing, :meth:`compact` can fold the
    deltas into a new base version at any time, recording the last batch it
    holds so later reads skip those deltas.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = sink.VersionedTable(spark, f"{self.root}/base")
        self.deltas = f"{self.root}/deltas"
        self.fs = sink.FileSystem(spark, self.root)

    def start(self, cells: DataFrame) -> None:
        """Make ``cells`` (with ``edit_id`` null) the starting contents, repeats resolved."""
        self.base.commit(apply_edits(cells.limit(0), cells))

    def batches(self) -> list[int]:
        names = self.fs.list(self.deltas)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch=") and n.split("=", 1)[1].isdigit())

    def append(self, edits: DataFrame, batch_id: int) -> None:
        target = f"{self.deltas}/batch={batch_id:012d}"
        if batch_id <= self.base.last_batch() or self.fs.exists(target):
            return
        out = edits.select(*TABLE_COLUMNS)
        sink.publish(self.spark, lambda path: out.write.mode("errorifexists").parquet(path), target)

    def _pending(self) -> list[int]:
        through = self.base.last_batch()
        return [b for b in self.batches() if b > through]

    def read(self) -> DataFrame:
        pending = self._pending()
        base = self.base.read().select(*TABLE_COLUMNS)
        if not pending:
            return base
        paths = [f"{self.deltas}/batch={b:012d}" for b in pending]
        return apply_edits(base, self.spark.read.schema(CELL_TABLE_SCHEMA).parquet(*paths))

    def compact(self) -> None:
        pending = self._pending()
        if pending:
            self.base.commit(self.read(), batch_id=pending[-1])


def _append_batches(table: EditTable, prepare, compact_every: int | None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append(prepare(batch), batch_id)
        if compact_every and len(table._pending()) >= compact_every:
            table.compact()

    return apply


def _replicated(batch: DataFrame) -> DataFrame:
    edits = batch.dropDuplicates(["edit_id"]).filter(F.col("family") != "meta")
    edits = X.rename_families(edits, {"tx": "orders"})
    return edits.select(*COORDINATE, "value", F.col("edit_id").alias("seq"), "edit_id")


def start_replication(spark: SparkSession, log: str, table: EditTable, checkpoint: str,
                      max_files_per_trigger: int | None = None, compact_every: int | None = None) -> StreamingQuery:
    """Apply the edit log to ``table``: tx becomes orders, meta is skipped, markers stay markers."""
    return (
        read_edit_stream(spark, log, max_files_per_trigger)
        .writeStream.foreachBatch(_append_batches(table, _replicated, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_replicate_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Replicate the edit stream into the destination; returns the destination's cells."""
    work = new_work_folder(spark, "stream-replicate")
    table = EditTable(spark, f"{work}/table")
    start = src.read_cells(spark, src.table_path(tables, "dest_cells")).withColumn("edit_id", F.lit(None).cast("bigint"))
    table.start(start)
    run_until_caught_up(start_replication(spark, src.table_path(tables, "edit_log"), table, f"{work}/checkpoint"))
    return table.read().select("row_key", "family", "qualifier", "ts", "cell_type", "value")


def _edit_table_cells(batch: DataFrame) -> DataFrame:
    return edit_cells(batch).withColumn("edit_id", F.col("seq"))


def start_latest(spark: SparkSession, log: str, table: EditTable, checkpoint: str,
                 max_files_per_trigger: int | None = None, compact_every: int | None = None) -> StreamingQuery:
    """Keep the well-formed edits of the log in ``table``, each coordinate at its highest edit."""
    return (
        read_edit_stream(spark, log, max_files_per_trigger)
        .writeStream.foreachBatch(_append_batches(table, _edit_table_cells, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_values(cells: DataFrame) -> DataFrame:
    """The newest live put of every column, with the edit that wrote it."""
    live = S.live_puts(cells, keep_seq=True)
    return S.newest_versions(live, 1).select(
        "row_key", "family", "qualifier", "ts", "value", F.col("seq").alias("edit_id")
    )


def stream_latest_values(spark: SparkSession, tables: str) -> DataFrame:
    """The newest live value of every column, kept from the edit stream alone."""
    work = new_work_folder(spark, "stream-latest")
    table = EditTable(spark, f"{work}/table")
    table.start(spark.createDataFrame([], CELL_TABLE_SCHEMA))
    run_until_caught_up(start_latest(spark, src.table_path(tables, "edit_log"), table, f"{work}/checkpoint"))
    # Delete resolution reads its input once per kind of marker; base and edits are resolved once.
    return latest_values(table.read().checkpoint())


# Reference SQL over the whole log, stating what each stream converges to.

STREAM_DEDUP_EDITS_SQL = "SELECT DISTINCT ON (edit_id) * FROM edit_log"

STREAM_EDIT_COUNTS_HOURLY_SQL = """
WITH edits AS (SELECT DISTINCT ON (edit_id) * FROM edit_log)
SELECT time_bucket(INTERVAL 1 HOUR, write_time) AS window_start, family,
       count(*) AS edits, count(*) FILTER (WHERE cell_type <> 'Put') AS markers
FROM edits GROUP BY window_start, family
"""

STREAM_REPLICATE_EDITS_SQL = """
WITH dest AS (
  SELECT row_key, family, qualifier, ts, cell_type, arg_max(value, seq) AS value
  FROM dest_cells GROUP BY row_key, family, qualifier, ts, cell_type),
edits AS (
  SELECT row_key, CASE WHEN family = 'tx' THEN 'orders' ELSE family END AS family, qualifier, ts, cell_type,
         arg_max(value, edit_id) AS value
  FROM (SELECT DISTINCT ON (edit_id) * FROM edit_log) WHERE family <> 'meta'
  GROUP BY row_key, CASE WHEN family = 'tx' THEN 'orders' ELSE family END, qualifier, ts, cell_type)
SELECT * FROM dest d WHERE NOT EXISTS (
  SELECT 1 FROM edits e WHERE e.row_key = d.row_key AND e.family = d.family AND e.qualifier = d.qualifier
     AND e.ts = d.ts AND e.cell_type = d.cell_type)
UNION ALL SELECT * FROM edits
"""


STREAM_LATEST_VALUES_SQL = (
    "WITH "
    + VALID_EDITS
    + ","
    + scan_ctes("e", "edit_cells").replace(
        "SELECT row_key, family, qualifier, ts, value FROM e_live",
        "SELECT row_key, family, qualifier, ts, value, seq FROM e_live",
    )
    + " SELECT row_key, family, qualifier, ts, value, seq AS edit_id FROM e_newest"
)
