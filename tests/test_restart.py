"""Copies by unit: what is recorded, what a wave reads, and tables without cells."""

from dataclasses import replace

import pytest

from tests.cells import cells_df
from widecell.model import CopySpec
from widecell.operators import ranges as R
from widecell.plans.copy import STANDARD_SPEC, plan_copy, resolve_deletes
from widecell.plans.restart import ResumableCopy
from widecell.plans.specs import estimate_copy
from widecell.sources import sink
from widecell.sources import tables as src

UNITS = [R.Region("a", b"", b"3"), R.Region("b", b"3", b"6"), R.Region("c", b"6", b"")]


def test_every_unit_records_its_own_counts(spark, tmp_path):
    cells = cells_df(spark, [(i, f"{i % 5}", "d", f"q{i}", i, "Put", "v") for i in range(20)])
    job = ResumableCopy(spark, str(tmp_path / "copy"), UNITS)
    result = job.run(cells, CopySpec())
    assert (result.rows_copied, result.cells_copied) == (5, 20)
    assert [(m["rows_copied"], m["cells_copied"]) for _, m in sorted(job.committed().items())] == [(3, 12), (2, 8), (0, 0)]
    assert {(bytes(r.row_key), r.unit) for r in job.read().collect()} == {(b"0", 0), (b"1", 0), (b"2", 0), (b"3", 1), (b"4", 1)}


def test_a_copy_without_cells_finishes(spark, tmp_path):
    job = ResumableCopy(spark, str(tmp_path / "copy"), UNITS)
    result = job.run(cells_df(spark, []), CopySpec())
    assert (result.rows_copied, result.cells_copied, job.read().count()) == (0, 0, 0)


def test_a_wave_reads_only_its_key_range(spark, sf, tmp_path, monkeypatch):
    plans = []
    clustered = sink.cluster_by_cell

    def seen(cells, *rest):
        plans.append(cells._jdf.queryExecution().executedPlan().toString())
        return clustered(cells, *rest)

    monkeypatch.setattr(sink, "cluster_by_cell", seen)
    cells = src.read_cells(spark, src.table_path(sf, "source_cells"))
    ResumableCopy(spark, str(tmp_path / "copy"), UNITS).run(cells, STANDARD_SPEC, max_units=2, units_at_once=1)
    assert "LessThan(row_key" in plans[0] and "GreaterThanOrEqual(row_key" in plans[1]


def test_of_two_writers_of_one_version_one_fails(spark, tmp_path, monkeypatch):
    first, second = (sink.VersionedTable(spark, str(tmp_path / "table")) for _ in range(2))
    first.commit(cells_df(spark, [(1, "r", "d", "q", 1, "Put", "old")]))
    # The second writer looks for the next number before the first one takes it.
    taken = second.next_number()
    first.commit(cells_df(spark, [(1, "r", "d", "q", 1, "Put", "new")]))
    monkeypatch.setattr(second, "next_number", lambda: taken)
    with pytest.raises(FileExistsError):
        second.commit(cells_df(spark, [(1, "r", "d", "q", 1, "Put", "lost")]))
    assert [bytes(r.value) for r in second.read().collect()] == [b"new"]


def test_estimate_equals_the_copy_region_by_region(spark, sf):
    """A running salt depends on how regions are clipped and cut, so any difference would move cells."""
    cells, regions = src.source_cells(spark, sf), R.collect_regions(src.open_regions(spark, sf, "activity"))
    targets = R.collect_regions(src.open_regions(spark, sf, "activity_new"))
    spec = replace(STANDARD_SPEC, start_row="com.", salt_bytes=1, salt_mode="running", region_split=2)
    found = {r.region_name: (r.rows, r.cells) for r in estimate_copy(cells, spec, regions, targets, resolve_deletes(cells)).collect()}
    expected = {}
    for r in plan_copy(cells, spec, regions).select("row_key").collect():
        key = bytes(r.row_key)
        name = next(t.name for t in targets if t.start <= key and (not t.end or key < t.end))
        expected.setdefault(name, []).append(key)
    assert found == {name: (len(set(keys)), len(keys)) for name, keys in expected.items()}
