"""Tables kept by key range: merges and repairs leave other ranges alone."""

import os

from tests.cells import cells_df
from tests.oracle import assert_same
from widecell.plans import merge
from widecell.plans.resync import balanced_boundaries, resync
from widecell.sources.range_table import RangeTable


def cells(spark, values):
    return cells_df(spark, [(1, key, "d", "q", 1, "Put", value) for key, value in values.items()])


def content(table):
    return {bytes(r.row_key).decode(): bytes(r.value).decode() for r in table.read().collect()}


def modified(table):
    return {r: sorted(os.stat(os.path.join(table.root, f, n)).st_mtime_ns for n in os.listdir(os.path.join(table.root, f)))
            for r, f in table.folders().items()}


def test_merge_rewrites_only_the_ranges_it_changes(spark, tmp_path):
    table = RangeTable(spark, str(tmp_path / "table"), [b"c", b"f", b"m"])
    table.replace(cells(spark, {"a": "1", "c": "1", "g": "1"}))
    files = modified(table)
    # "a" is held already with this value, "h" and "z" are new, and "z" opens a range without cells.
    assert table.merge(cells(spark, {"a": "1", "h": "2", "z": "2"})) == [2, 3]
    assert content(table) == {"a": "1", "c": "1", "g": "1", "h": "2", "z": "2"}
    assert {r: m for r, m in modified(table).items() if r < 2} == {r: files[r] for r in (0, 1)}
    again = table.folders()
    assert table.merge(cells(spark, {"a": "1", "h": "2", "z": "2"})) == []
    assert table.folders() == again


def test_resync_writes_differing_ranges_and_lists_changed_rows(spark, tmp_path):
    table = RangeTable(spark, str(tmp_path / "table"), [b"c", b"f", b"m"])
    table.replace(cells(spark, {"a": "1", "c": "old", "d": "1", "n": "gone"}))
    before = table.folders()
    expected = {"a": "1", "c": "new", "d": "1", "g": "1"}
    found = {bytes(r.row_key).decode(): tuple(r)[1:] for r in resync(cells(spark, expected), table).collect()}
    assert found == {"c": ("differs", 1, 0), "g": ("missing", 1, 0), "n": ("extra", 0, 1)}
    assert content(table) == expected and table.folders()[0] == before[0] and 3 not in table.folders()
    assert resync(cells(spark, expected), table).count() == 0
    assert resync(cells(spark, {}), table).count() == 4 and content(table) == {}


def test_balanced_boundaries_halve_the_cells(spark):
    assert balanced_boundaries(cells(spark, {f"k{i:02}": "v" for i in range(20)}), 2) == [b"k09"]


def test_merge_of_a_window_equals_its_sql(spark, sf, data_dir):
    for tables in (sf, os.path.join(data_dir, "odd")):
        if os.path.isdir(tables):
            assert_same(merge.merge_window_by_region(spark, tables), tables, merge.MERGE_WINDOW_BY_REGION_SQL)
