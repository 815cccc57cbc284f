"""Table writes: refusal of existing targets, key clustering, region routing, versions, merges."""

import glob
import os
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.cells import F4, cells_df, value_shuffles
from widecell.functions.ranges import range_index
from widecell.operators import merge as M
from widecell.operators import scan as S
from widecell.plans import copy, merge
from widecell.sources import sink
from widecell.sources import tables as src


def _files(folder):
    return sorted(glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True))


def test_write_table_refuses_an_existing_target(spark, tmp_path):
    target = str(tmp_path / "t")
    os.makedirs(target)
    marker = os.path.join(target, "keep.txt")
    open(marker, "w").write("untouched")
    with pytest.raises(sink.TargetExists):
        sink.write_table(cells_df(spark, F4), target)
    assert open(marker).read() == "untouched" and os.listdir(target) == ["keep.txt"]


def test_written_files_are_sorted_and_cover_disjoint_key_ranges(spark, sf, tmp_path):
    target = str(tmp_path / "clustered")
    cells = S.default_scan(src.source_cells(spark, sf))
    sink.write_table(cells, target)
    spans = []
    for path in _files(target):
        keys = pq.read_table(path, columns=["row_key"]).column("row_key").to_pylist()
        if not keys:
            continue
        assert keys == sorted(keys)
        spans.append((keys[0], keys[-1]))
    spans.sort()
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert not any(name.startswith("_staging") for name in os.listdir(tmp_path))


def test_write_by_ranges_keeps_each_file_inside_one_range(spark, tmp_path):
    rows = [(i, bytes([b]) + b"k", "d", "q", 1, "Put", "v") for i, b in enumerate(range(0, 256, 7))]
    cells = cells_df(spark, rows)
    bounds = [b"\x40", b"\x80", b"\xc0"]
    target = str(tmp_path / "routed")
    sink.write_by_ranges(cells, target, bounds)
    for path in _files(target):
        rid = int(path.split("range_id=")[1].split("/")[0])
        keys = pq.read_table(path, columns=["row_key"]).column("row_key").to_pylist()
        lo = bounds[rid - 1] if rid > 0 else b""
        hi = bounds[rid] if rid < len(bounds) else None
        assert all(k >= lo and (hi is None or k < hi) for k in keys)
    back = spark.read.parquet(target)
    assert back.count() == len(rows)
    assert back.filter(F.col("range_id") != range_index(F.col("row_key"), bounds)).count() == 0


def test_upsert_is_idempotent_and_keeps_other_cells(spark):
    dest = cells_df(spark, [(1, "k", "d", "q", 5, "Put", "old"), (2, "k", "d", "q", 5, "Delete", ""),
                            (3, "k", "d", "r", 5, "Put", "keep"), (4, "k", "d", "r", 5, "Put", "keep2")])
    incoming = cells_df(spark, [(99, "k", "d", "q", 5, "Put", "new"), (98, "j", "d", "q", 1, "Put", "added")])
    once = M.upsert_cells(dest, incoming)
    twice = M.upsert_cells(once, incoming)
    cols = ["row_key", "family", "qualifier", "ts", "cell_type", "value"]
    assert sorted(map(tuple, once.select(*cols).collect())) == sorted(map(tuple, twice.select(*cols).collect()))
    got = {(bytes(r.row_key), bytes(r.qualifier), r.cell_type): bytes(r.value) for r in once.collect()}
    assert got == {(b"k", b"q", "Put"): b"new", (b"k", b"q", "Delete"): b"", (b"k", b"r", "Put"): b"keep2",
                   (b"j", b"q", "Put"): b"added"}


def test_versioned_table_commits_whole_versions(spark, tmp_path):
    table = sink.VersionedTable(spark, str(tmp_path / "vt"))
    assert table.current() is None
    first = table.commit(cells_df(spark, F4))
    second = table.commit(cells_df(spark, F4[:3]), batch_id=7)
    assert table.current() == second != first
    assert table.last_batch() == 7 and table.read().count() == 3


def test_merging_the_same_window_again_changes_nothing(spark, sf):
    from widecell.model import CopySpec

    spec = CopySpec(families=copy.STANDARD_FAMILIES, start_time=merge.WINDOW_START, end_time=merge.WINDOW_END)
    table = merge.destination_table(spark, sf, "rerun")
    incoming = copy.plan_copy(src.source_cells(spark, sf), spec).withColumn("seq", F.lit(None).cast("bigint"))
    merge.merge_into(table, incoming)
    first = table.read().select(*merge.MERGED_COLUMNS)
    rows = sorted(map(tuple, first.collect()))
    merge.merge_into(table, incoming)
    assert sorted(map(tuple, table.read().select(*merge.MERGED_COLUMNS).collect())) == rows


def test_copy_rejects_unknown_destination_family(spark, sf, tmp_path):
    from widecell.model import CopySpec

    families = src.read_families(spark, src.table_path(sf, "table_families"))
    target = str(tmp_path / "never")
    with pytest.raises(copy.UnknownFamily):
        copy.run_copy(src.source_cells(spark, sf), CopySpec(families=(("tx", "tx"),)), target, families)
    assert not os.path.exists(target)


def test_copying_twice_gives_the_same_cells(spark, sf, tmp_path):
    cells = src.source_cells(spark, sf)
    a = copy.run_copy(cells, copy.STANDARD_SPEC, str(tmp_path / "a"))
    b = copy.run_copy(cells, copy.STANDARD_SPEC, str(tmp_path / "b"))
    assert (a.rows_copied, a.cells_copied) == (b.rows_copied, b.cells_copied)
    ra = sorted(map(tuple, spark.read.parquet(a.target).collect()))
    assert ra == sorted(map(tuple, spark.read.parquet(b.target).collect()))


def test_a_raw_all_versions_copy_scans_like_its_source(spark, sf, tmp_path):
    from tests.oracle import rows_of_spark
    from widecell.model import CopySpec

    target = str(tmp_path / "raw")
    copy.copy_between(spark, src.table_path(sf, "source_cells"), target, CopySpec(versions=None, all_cells=True))
    copied = spark.read.parquet(target).withColumn("seq", F.lit(0).cast("bigint"))
    assert rows_of_spark(S.default_scan(copied)) == rows_of_spark(S.default_scan(src.source_cells(spark, sf)))


def test_running_salt_follows_the_spec_boundaries(spark):
    from widecell.model import CopySpec

    cells = cells_df(spark, [(1, "a", "d", "q", 1, "Put", "x"), (2, "b", "d", "q", 1, "Put", "y"),
                             (3, "c", "d", "q", 1, "Put", "z")])
    spec = CopySpec(versions=None, salt_bytes=4, salt_mode="running", boundaries=(b"b",))
    got = {bytes(r.source_key): bytes(r.row_key)[:4].hex().upper() for r in copy.plan_copy(cells, spec).collect()}
    # Keys a | b, c: the second range restarts, so b gets its own plain checksum.
    assert got == {b"a": "E8B7BE43", b"b": "71BEEFF9", b"c": "%08X" % zlib.crc32(b"bc")}


def test_a_merge_in_cell_order_needs_no_further_shuffle(spark, tmp_path):
    dest, incoming = cells_df(spark, F4), cells_df(spark, [(1, "r1", "a", "x", 100, "Put", "later"), (2, "r0", "a", "x", 1, "Put", "n")])
    merged = M.upsert_cells(dest, incoming, in_order=True)
    assert value_shuffles(merged) == 1
    table = sink.VersionedTable(spark, str(tmp_path / "t"))
    table.commit(merged, in_order=True)
    assert sorted(map(str, table.read().collect())) == sorted(map(str, M.upsert_cells(dest, incoming).collect()))
    keys = [[(r["row_key"], r["family"], r["qualifier"], -r["ts"]) for r in pq.read_table(f).to_pylist()] for f in _files(table.location())]
    assert all(k == sorted(k) for k in keys)
    spans = sorted((k[0], k[-1]) for k in keys if k)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_a_copy_of_every_cell_resolves_repeats_where_it_writes(spark, tmp_path):
    spec = copy.CopySpec(versions=None, all_cells=True, salt_bytes=1)
    cells = cells_df(spark, F4 + [(0, "r1", "a", "x", 100, "Put", "earlier")])
    assert value_shuffles(copy.plan_copy(cells, spec, resolve=False)) == 0
    done = copy.run_copy(cells, spec, str(tmp_path / "t"))
    written = spark.read.parquet(done.target).select(*copy.WRITTEN_COLUMNS)
    expected = copy.plan_copy(cells, spec).select(*copy.WRITTEN_COLUMNS)
    assert sorted(map(str, written.collect())) == sorted(map(str, expected.collect()))
    assert done.cells_copied == len(F4) - 1
