"""Schedules of work units, split points that follow loads, and reads of salted key ranges."""

import bisect
import itertools
import random

import pytest

from tests.cells import cells_df
from widecell.operators import scan as S
from widecell.operators import transform as X
from widecell.plans.load_splits import SUMMARY_SCHEMA, save_load, split_points
from widecell.plans.schedule import schedule_units


def test_two_lanes_are_nearly_as_short_as_possible(spark):
    """Made-up units: every split of a server's units over two lanes is tried."""
    rng = random.Random(4)
    units = [(spec, unit, rng.choice(["a", "b", None]), rng.choice([0, 5, 5, rng.randrange(100)])) for spec in range(6) for unit in range(18)]
    planned = schedule_units(spark.createDataFrame(units, "spec_id long, unit int, server string, cells_copied long")).collect()
    assert sorted((r.spec_id, r.unit) for r in planned) == sorted(u[:2] for u in units)
    for (_, _), group in itertools.groupby(sorted(planned, key=lambda r: (r.spec_id, r.server or "")), key=lambda r: (r.spec_id, r.server or "")):
        group = list(group)
        ends = []
        for lane in (1, 2):
            rows = sorted((r for r in group if r.lane == lane), key=lambda r: r.wave)
            assert [r.wave for r in rows] == list(range(len(rows)))
            assert [r.starts_after for r in rows] == [sum(x.cells_copied for x in rows[:i]) for i in range(len(rows))]
            ends.append(sum(r.cells_copied for r in rows))
        sums = {0}
        for r in group:
            sums |= {s + r.cells_copied for s in sums}
        best = min(max(s, sum(ends) - s) for s in sums)
        assert 6 * max(ends) <= 7 * best


@pytest.mark.parametrize("loads", [[5000, 3000, 10, 9000], [1, 2], [0, 700]])
def test_split_points_hold_after_every_load(spark, tmp_path, loads):
    """Made-up keys: later loads bring other keys, and one row holds a quarter of the cells."""
    rng, seen, summaries = random.Random(2), [], str(tmp_path / "summaries")
    for load, size in enumerate(loads):
        keys = [b"hot" if rng.random() < 0.25 else b"%c%05d" % (97 + load * 5, rng.randrange(4000)) for _ in range(size)]
        seen = sorted(seen + keys)
        save_load(spark.createDataFrame([(bytearray(k),) for k in keys], "row_key binary"), load, summaries)
        found = split_points(spark.read.schema(SUMMARY_SCHEMA).parquet(summaries)).orderBy("boundary_index").collect()
        assert [r.boundary_index for r in found] == (list(range(1, 16)) if seen else [])
        for r in found:
            key, aim = bytes(r.boundary_key), r.boundary_index * len(seen) / 16
            below, upto = bisect.bisect_left(seen, key), bisect.bisect_right(seen, key)
            assert below < upto and below - 0.01 * len(seen) <= aim <= upto + 0.01 * len(seen)


@pytest.mark.parametrize("bounds", [("b", "d"), (None, "c"), ("c", None), (None, None), (b"\xff", None)])
@pytest.mark.parametrize("salt_bytes", [1, 2])
def test_a_salted_range_reads_like_the_range_before_salting(spark, bounds, salt_bytes):
    keys = [b"a", b"b", b"b\x00", b"c", b"cc", b"d", b"\xff", b"\xff\xff"]
    data = [(i, k, "d", "q", ts, "Put", f"{ts}") for i, k in enumerate(keys) for ts in (1, 2)]
    cells = cells_df(spark, [*data, (99, b"c", "d", "q", 2, "Delete", "")])
    salted = S.scan_salted(X.salt_row_keys(cells, salt_bytes), salt_bytes, *bounds)
    assert all(bytes(r.stored_key)[salt_bytes:] == bytes(r.row_key) for r in salted.collect())
    plain = S.default_scan(S.filter_row_range(cells, *bounds))
    assert sorted(map(tuple, salted.drop("stored_key").collect())) == sorted(map(tuple, plain.collect()))


def test_one_range_per_salt_value_reaches_the_scan(spark, tmp_path):
    X.salt_row_keys(cells_df(spark, [(1, "c", "d", "q", 1, "Put", "v")]), 1).write.parquet(str(tmp_path / "salted"))
    found = S.scan_salted(spark.read.parquet(str(tmp_path / "salted")), 1, "b", "d")
    assert "PushedFilters: [Or(" in found._jdf.queryExecution().executedPlan().toString()
