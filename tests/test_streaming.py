"""Streams over the edit log stop and restart from their checkpoints without loss or repeats."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.oracle import rows_of_spark, rows_of_sql
from widecell.sources import sink
from widecell.streaming import edits as E


@pytest.fixture()
def split_log(sf, tmp_path):
    """The edit log cut into three files that arrive one after another, replays included."""
    table = pq.read_table(os.path.join(sf, "edit_log.parquet"))
    n = table.num_rows
    parts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    folder = tmp_path / "log"
    folder.mkdir()

    def arrive(i):
        pq.write_table(parts[i], str(folder / f"part-{i}.parquet"))

    return str(folder), arrive


def _sql(sf, sql):
    return rows_of_sql(sf, sql)


def test_dedup_restarts_without_emitting_twice(spark, sf, tmp_path, split_log):
    log, arrive = split_log
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    arrive(0)
    E.run_until_caught_up(E.start_dedup(spark, log, out, ck))
    arrive(1)
    arrive(2)
    E.run_until_caught_up(E.start_dedup(spark, log, out, ck))
    E.run_until_caught_up(E.start_dedup(spark, log, out, ck))
    got = spark.read.schema(E.EDIT_LOG_SCHEMA).parquet(out)
    assert got.count() == got.select("edit_id").distinct().count()
    assert rows_of_spark(got) == _sql(sf, E.STREAM_DEDUP_EDITS_SQL)


def test_hourly_counts_restart_without_double_counting(spark, sf, tmp_path, split_log):
    log, arrive = split_log
    table = sink.VersionedTable(spark, str(tmp_path / "counts"))
    ck = str(tmp_path / "ck")
    arrive(0)
    E.run_until_caught_up(E.start_hourly(spark, log, table, ck))
    arrive(2)
    E.run_until_caught_up(E.start_hourly(spark, log, table, ck))
    arrive(1)
    E.run_until_caught_up(E.start_hourly(spark, log, table, ck))
    assert rows_of_spark(table.read()) == _sql(sf, E.STREAM_EDIT_COUNTS_HOURLY_SQL)


def test_replication_restarts_without_losing_or_reapplying(spark, sf, tmp_path, split_log):
    from pyspark.sql import functions as F

    from widecell.sources import tables as src

    log, arrive = split_log
    table = E.EditTable(spark, str(tmp_path / "dest"))
    table.start(src.read_cells(spark, src.table_path(sf, "dest_cells")).withColumn("edit_id", F.lit(None).cast("bigint")))
    ck = str(tmp_path / "ck")
    arrive(2)
    E.run_until_caught_up(E.start_replication(spark, log, table, ck))
    arrive(0)
    arrive(1)
    E.run_until_caught_up(E.start_replication(spark, log, table, ck, max_files_per_trigger=1, compact_every=2))
    E.run_until_caught_up(E.start_replication(spark, log, table, ck))
    got = table.read().select("row_key", "family", "qualifier", "ts", "cell_type", "value")
    assert rows_of_spark(got) == _sql(sf, E.STREAM_REPLICATE_EDITS_SQL)


def test_latest_values_restart_with_the_same_result(spark, sf, tmp_path, split_log):
    log, arrive = split_log
    table = E.EditTable(spark, str(tmp_path / "latest"))
    table.start(spark.createDataFrame([], E.CELL_TABLE_SCHEMA))
    ck = str(tmp_path / "ck")
    arrive(1)
    E.run_until_caught_up(E.start_latest(spark, log, table, ck))
    arrive(0)
    arrive(2)
    E.run_until_caught_up(E.start_latest(spark, log, table, ck))
    E.run_until_caught_up(E.start_latest(spark, log, table, ck))
    assert rows_of_spark(E.latest_values(table.read())) == _sql(sf, E.STREAM_LATEST_VALUES_SQL)
    table.compact()
    assert rows_of_spark(E.latest_values(table.read())) == _sql(sf, E.STREAM_LATEST_VALUES_SQL)


def test_watermark_drops_edits_that_arrive_too_late(spark, sf, tmp_path, split_log):
    log, arrive = split_log
    arrive(2)
    out, ck = str(tmp_path / "wm"), str(tmp_path / "ck")
    query = (
        E.watermarked_counts(E.read_edit_stream(spark, log), "2 hours")
        .writeStream.outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", ck).trigger(availableNow=True).start()
    )
    E.run_until_caught_up(query)
    arrive(0)
    query = (
        E.watermarked_counts(E.read_edit_stream(spark, log), "2 hours")
        .writeStream.outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", ck).trigger(availableNow=True).start()
    )
    E.run_until_caught_up(query)
    got = spark.read.parquet(out)
    # Each window is written once, and the early third of the log arrived after the watermark had passed it.
    assert got.count() == got.select("window_start", "family").distinct().count()
    full = duckdb.connect().execute(f"SELECT count(DISTINCT edit_id) FROM '{sf}/edit_log.parquet'").fetchall()[0][0]
    assert 0 < got.agg({"edits": "sum"}).first()[0] < full
