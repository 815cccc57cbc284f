"""Value periods, typed exports, live migrations and work units on small hand-built tables."""

import datetime as dt

from tests.cells import F4, cells_df, model_live, model_newest
from widecell.model import CopySpec
from widecell.operators.ranges import Region
from widecell.plans import export, history, migrate, units
from widecell.sources.sink import VersionedTable

HOUR = 3_600_000


def test_periods_agree_with_a_snapshot_at_every_instant(spark):
    # The same rows twice, the second time with versions hours apart.
    rows = F4 + [(s, "far-" + k, f, q, ts * HOUR // 50, t, v) for s, k, f, q, ts, t, v in F4]
    periods = history.value_history(cells_df(spark, rows)).collect()
    instants = sorted({r[4] + step for r in rows for step in (0, 1)})
    for t in instants:
        seen = {
            (bytes(p.row_key).decode(), p.family, bytes(p.qualifier).decode(), p.shown_from, bytes(p.value).decode())
            for p in periods
            if p.shown_from < t and (p.shown_until is None or t <= p.shown_until)
        }
        assert seen == model_newest(model_live([r for r in rows if r[4] < t])), t


def test_orders_set_unreadable_cells_aside(spark, tmp_path):
    rows = [
        (1, "a", "tx", "amount", 10, "Put", " 12.5\n"),
        (2, "a", "tx", "status", 30, "Put", "paid "),
        (3, "b", "tx", "amount", 10, "Put", "12"),
        (4, "b", "tx", "amount", 20, "Put", "12.345"),
        (5, "b", "tx", "currency", 10, "Put", b"\xff\xfe"),
        (6, "c", "tx", "items", 10, "Put", "gone"),
        (7, "c", "tx", "", 10, "DeleteFamily", ""),
        (8, "d", "tx", "note", 10, "Put", "another column"),
    ]
    export.export_orders(cells_df(spark, rows), f"{tmp_path}/orders", f"{tmp_path}/unreadable")
    orders = {bytes(r.row_key).decode(): r for r in spark.read.parquet(f"{tmp_path}/orders").collect()}
    assert sorted(orders) == ["a", "b"]
    a, b = orders["a"], orders["b"]
    assert (str(a.amount), a.status, a.currency, a.unreadable, a.last_ts) == ("12.50", "PAID", None, 0, 30)
    assert (b.amount, b.status, b.unreadable, b.last_ts) == (None, None, 2, 20)
    unreadable = spark.read.parquet(f"{tmp_path}/unreadable").collect()
    assert sorted(bytes(r.value) for r in unreadable) == [b"12.345", b"\xff\xfe"]


def test_migration_follows_edits_and_can_repeat_them(spark, tmp_path):
    cells = cells_df(spark, [
        (1, "a", "tx", "q", 10, "Put", "old"),
        (2, "a", "tx", "q", 20, "Put", "new"),
        (3, "b", "d", "q", 50, "DeleteColumn", ""),
    ])
    # The first edit uncovers an older version; the second puts a value that an older marker hides.
    edits = cells_df(spark, [(1, "a", "tx", "q", 20, "Delete", ""), (2, "b", "d", "q", 40, "Put", "hidden")])
    finished = migrate.migrate(cells, edits, str(tmp_path))
    assert [(bytes(r.row_key)[1:], r.family, r.ts, bytes(r.value)) for r in finished.collect()] == [(b"a", "orders", 10, b"old")]
    assert spark.read.parquet(f"{tmp_path}/differences").count() == 0

    table = VersionedTable(spark, f"{tmp_path}/table")
    before = sorted(table.read().collect())
    migrate.apply_edits(table, edits)
    assert sorted(table.read().collect()) == before


def test_work_units_cut_the_clipped_range(spark):
    regions = [Region("one", b"", b"m"), Region("two", b"m", b"")]
    cells = cells_df(spark, [(i, k, "d", "q", 1, "Put", "v") for i, k in enumerate("abcdefnz")])
    spec = CopySpec(start_row="b", stop_row="p", region_split=1, salt_bytes=2)
    found = units.work_units(spec, regions)
    assert [(u.start, u.end) for u in found] == [(b"b", b"g"), (b"g", b"m"), (b"m", b"n"), (b"n", b"p")]
    loads = {r.unit: (r.rows_copied, r.cells_copied) for r in units.unit_loads(cells, spec, found).collect()}
    assert loads == {0: (5, 5), 3: (1, 1)}
    assert units.work_units(CopySpec(start_row="c", stop_row="c"), regions) == []
