"""Cases that once lost data, order or settings: kept here so they stay mended."""

import glob
import os
import types
import zlib

import pyarrow.parquet as pq
import pytest

from tests.cells import F4, cells_df
from widecell.model import CopySpec
from widecell.operators import ranges as R
from widecell.plans import copy, specs
from widecell.plans.restart import ResumableCopy
from widecell.sources import sink
from widecell.streaming.edits import CELL_TABLE_SCHEMA, EditTable


def test_a_version_name_never_passes_for_a_batch_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sink.uuid, "uuid4", lambda: types.SimpleNamespace(hex="b1234567" * 4))
    table = EditTable(spark, str(tmp_path / "edits"))
    table.start(spark.createDataFrame([], CELL_TABLE_SCHEMA))
    assert table.base.last_batch() == -1
    edit = (bytearray(b"k"), "d", bytearray(b"q"), 1, "Put", bytearray(b"v"), 1, 1)
    table.append(spark.createDataFrame([edit], CELL_TABLE_SCHEMA), 0)
    assert table.read().count() == 1


def test_region_files_are_in_key_order(spark, tmp_path):
    data = [(i, f"k{i * 37 % 200:03d}", "d", f"q{i % 3}", i, "Put", "v") for i in range(400)]
    target = str(tmp_path / "t")
    sink.write_by_ranges(cells_df(spark, data).repartition(5), target, [b"k050", b"k120"])
    files = glob.glob(os.path.join(target, "range_id=*", "*.parquet"))
    assert len(files) >= 3
    for file in files:
        keys = pq.ParquetFile(file).read(["row_key"])["row_key"].to_pylist()
        assert keys == sorted(keys)


def test_an_empty_table_routed_by_range_reads_back_empty(spark, tmp_path):
    cells = cells_df(spark, F4).limit(0)
    sink.write_by_ranges(cells, str(tmp_path / "none"), [b"m"])
    back = sink.read_by_ranges(spark, str(tmp_path / "none"), cells.schema)
    assert back.columns == [*cells.columns, "range_id"] and back.count() == 0


def test_requests_ignore_all_white_space_around_names(spark):
    columns = """spec_id long, source_table string, target_table string, families string, start_time long,
        end_time long, versions int, salt_bytes int, salt_mode string"""
    asked = [(1, "a", "\t", None), (2, "a", "b", "d,\tx :\n d"), (3, "a", "b", "d,nope")]
    requests = spark.createDataFrame([(*r, None, None, None, None, None) for r in asked], columns)
    families = spark.createDataFrame([("a", "d"), ("a", "x"), ("b", "d")], "table_name string, family string")
    found = {r.spec_id: r.reason for r in specs.validate_specs(requests, families).collect()}
    assert found == {1: "no_target", 2: None, 3: "unknown_family"}
    assert CopySpec.parse_families("d,\tx :\n d") == (("d", "d"), ("x", "d"))


def test_regions_are_clipped_to_the_row_range_before_they_are_cut(spark):
    regions = [R.Region("a", b"", b"\x40"), R.Region("b", b"\x40", b"")]
    assert R.clip_ranges(regions, b"\x10", b"\x30") == [R.Region("a", b"\x10", b"\x30")]
    assert R.clip_ranges(regions, None, b"\x50") == [regions[0], R.Region("b", b"\x40", b"\x50")]
    keys = [bytes([k]) for k in range(0x10, 0x30, 4)]
    cells = spark.createDataFrame(
        [(bytearray(k), "d", bytearray(b"q"), 1, "Put", bytearray(b"v"), i) for i, k in enumerate(keys)],
        "row_key binary, family string, qualifier binary, ts long, cell_type string, value binary, seq long",
    )
    spec = CopySpec(start_row=b"\x10", stop_row=b"\x30", salt_bytes=4, salt_mode="running", region_split=1)
    found = {bytes(r.source_key): bytes(r.row_key)[:4] for r in copy.plan_copy(cells, spec, regions).collect()}
    halves = [[k for k in keys if k < b"\x20"], [k for k in keys if k >= b"\x20"]]
    expected = {k: zlib.crc32(b"".join(h[: i + 1])).to_bytes(4, "big") for h in halves for i, k in enumerate(h)}
    assert found == expected


def test_an_unknown_family_stops_a_copy_before_anything_is_written(spark, sf, tmp_path):
    spec = CopySpec(families=(("tx", "nowhere"),))
    with pytest.raises(copy.UnknownFamily):
        copy.copy_between(
            spark, f"{sf}/source_cells.parquet", str(tmp_path / "out"), spec,
            f"{sf}/table_families.parquet", str(tmp_path / "rejected"),
        )
    assert os.listdir(tmp_path) == []


def test_a_stopped_copy_keeps_the_units_it_had_finished(spark, tmp_path, monkeypatch):
    data = [(i, f"{i % 6}key{i}", "d", "q", i, "Put", "v") for i in range(60)]
    cells, bounds = cells_df(spark, data), [b"", b"1", b"2", b"3", b"4", b"5", b""]
    units = [R.Region(f"u{i}", a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    job, calls = ResumableCopy(spark, str(tmp_path / "copy"), units), []
    whole = job._copy_units

    def stops(*args):
        calls.append(args[-1])
        if len(calls) == 3:
            raise KeyboardInterrupt
        whole(*args)

    monkeypatch.setattr(job, "_copy_units", stops)
    with pytest.raises(KeyboardInterrupt):
        job.run(cells, CopySpec(), units_at_once=2)
    before = job.committed()
    assert sorted(before) == [0, 1, 2, 3]
    result = ResumableCopy(spark, str(tmp_path / "copy"), units).run(cells, CopySpec(), units_at_once=2)
    assert result.rows_copied == 60 and before.items() <= job.committed().items()
