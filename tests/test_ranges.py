"""Key-range arithmetic, tagging, running salts and balanced splits."""

import bisect
import math
import zlib
from collections import Counter

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.cells import cells_df, value_shuffles
from widecell.functions import tasks
from widecell.functions.ranges import cut_points, range_index, sub_ranges
from widecell.operators import ranges as R
from widecell.plans import copy, regions, restart


@pytest.mark.parametrize(
    "start,end,n,cuts",
    [
        ("00", "80", 1, ["40"]),
        ("00", "80", 3, ["20", "40", "60"]),
        ("", "40", 1, ["20"]),
        ("80", "", 1, ["BF"]),
        ("61", "6363", 2, ["61CB", "6296"]),
        ("", "", 1, ["7F"]),
        ("10", "11", 3, []),
        ("10", "20", 0, []),
        ("10", "20", -2, []),
    ],
)
def test_cut_points(start, end, n, cuts):
    assert [c.hex().upper() for c in cut_points(bytes.fromhex(start), bytes.fromhex(end), n)] == cuts


def test_sub_ranges_keep_the_original_ends():
    assert sub_ranges(b"\x80", b"", 1) == [(b"\x80", b"\xbf"), (b"\xbf", b"")]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.binary(min_size=1, max_size=3), min_size=1, max_size=40, unique=True),
    st.lists(st.binary(min_size=0, max_size=4), min_size=1, max_size=30),
)
def test_range_index_is_a_binary_search(spark, boundaries, probe_keys):
    bounds = sorted(boundaries)
    df = spark.createDataFrame([(bytearray(k),) for k in probe_keys], "k binary")
    got = [r.i for r in df.select(range_index(F.col("k"), bounds).alias("i")).collect()]
    assert got == [bisect.bisect_right(bounds, k) for k in probe_keys]


def _valid_keys(sf):
    con = duckdb.connect()
    sql = f"""SELECT row_key FROM '{sf}/source_cells.parquet' WHERE row_key IS NOT NULL AND octet_length(row_key) > 0
      AND family IS NOT NULL AND length(family) > 0 AND ts IS NOT NULL AND ts >= 0 AND ts < 9223372036854775807
      AND cell_type IN ('Put', 'Delete', 'DeleteColumn', 'DeleteFamily') AND value IS NOT NULL"""
    keys = [bytes(r[0]) for r in con.execute(sql).fetchall()]
    regs = con.execute(
        f"SELECT region_name, start_key, end_key FROM '{sf}/table_regions.parquet' "
        "WHERE table_name = 'activity' AND state = 'OPEN'"
    ).fetchall()
    return keys, sorted(((n, bytes(s), bytes(e)) for n, s, e in regs), key=lambda r: r[1])


def _inside(k, s, e):
    return k >= s and (not e or k < e)


def test_split_ranges_counts_cells_per_cut(spark, sf):
    keys, regs = _valid_keys(sf)
    got = sorted((r.region_name, r.sub_index, bytes(r.start_key), bytes(r.end_key), r.cells)
                 for r in regions.split_ranges(spark, sf).collect())
    want = sorted(
        (name, i, a, b, sum(1 for k in keys if _inside(k, a, b)))
        for name, s, e in regs
        for i, (a, b) in enumerate(sub_ranges(s, e, 3))
    )
    assert got == want


def test_partition_by_range_gives_each_range_its_own_partition(spark, sf):
    df = regions.partition_by_range(spark, sf)
    per_partition = df.select(F.spark_partition_id().alias("p"), "range_id").distinct().groupBy("p").count()
    assert per_partition.filter("count > 1").count() == 0


def test_iterative_split_matches_a_plain_model(spark, sf):
    keys, regs = _valid_keys(sf)
    cnt = Counter(keys)
    limit = max(1000, math.ceil(len(keys) / 64))
    ranges = [(s, e, n) for n, s, e in regs]
    changed = True
    while changed:
        changed, out = False, []
        for s, e, n in ranges:
            ks = sorted(k for k in cnt if _inside(k, s, e))
            c = sum(cnt[k] for k in ks)
            if c > limit and len(ks) >= 2:
                run, p = 0, None
                for k in ks:
                    run += cnt[k]
                    if 2 * run >= c:
                        p = k
                        break
                p = ks[1] if p == ks[0] else p
                out += [(s, p, n), (p, e, n)]
                changed = True
            else:
                out.append((s, e, n))
        ranges = out
    want = sorted((s, e, n, sum(cnt[k] for k in cnt if _inside(k, s, e)), sum(1 for k in cnt if _inside(k, s, e)))
                  for s, e, n in ranges)
    got = sorted((bytes(r.start_key), bytes(r.end_key), r.region_name, r.cells, r.rows)
                 for r in regions.iterative_region_split(spark, sf).collect())
    assert got == want
    assert all(rows == 1 for _, _, _, cells, rows in got if cells > limit)


def test_running_salt_copy_matches_zlib(spark, sf):
    from tests.oracle import rows_of_sql

    copied = [tuple(x[1] for x in row) for row in rows_of_sql(sf, copy.COPY_TABLE_SQL)]
    _, regs = _valid_keys(sf)
    salt = {}
    for _, s, e in regs:
        for a, b in sub_ranges(s, e, 1):
            state = 0
            for k in sorted({c[0] for c in copied if _inside(c[0], a, b)}):
                state = zlib.crc32(k, state)
                salt[k] = state.to_bytes(4, "big")
    want = sorted((salt[c[0]] + c[0], c[0], c[1], c[2], c[3], c[4]) for c in copied)
    got = sorted((bytes(r.row_key), bytes(r.source_key), r.family, bytes(r.qualifier), r.ts, bytes(r.value))
                 for r in copy.copy_table_running_salt(spark, sf).collect())
    assert got == want


def test_region_split_copy_tags_each_cell_with_its_range(spark, sf):
    df = restart.copy_table_region_split(spark, sf)
    rows = df.collect()
    assert all(_inside(bytes(r.row_key), bytes(r.range_start), bytes(r.range_end)) for r in rows)
    assert len(rows) == copy.count_copied_rows(spark, sf).first().cells_copied


def test_running_crc_restarts_per_range(spark):
    keys = spark.createDataFrame([(0, bytearray(b"a")), (0, bytearray(b"b")), (0, bytearray(b"c")), (1, bytearray(b"b"))],
                                 "range_id int, row_key binary")
    got = {(r.range_id, bytes(r.row_key)): r.crc for r in R.running_crc(keys).collect()}
    assert got == {(0, b"a"): 0xE8B7BE43, (0, b"b"): 0x9E83486D, (0, b"c"): 0x352441C2, (1, b"b"): 0x71BEEFF9}


def test_split_points_bracket_their_targets(spark, sf):
    df = regions.approx_balanced_split_points(spark, sf)
    from tests.oracle import rows_of_sql
    from widecell.plans.sql import DEDUP, VALID_SOURCE

    per_key = rows_of_sql(sf, "WITH " + VALID_SOURCE + "," + DEDUP + " SELECT row_key, count(*) FROM dedup GROUP BY row_key")
    counts = sorted((k[1], n[1]) for k, n in per_key)
    total = sum(n for _, n in counts)
    got = sorted((r.boundary_index, bytes(r.boundary_key)) for r in df.collect())
    assert [i for i, _ in got] == list(range(1, 16))
    for i, b in got:
        lo = sum(n for k, n in counts if k < b)
        hi = sum(n for k, n in counts if k <= b)
        assert lo - 0.01 * total <= i * total / 16 <= hi + 0.01 * total


def test_running_crc_carries_a_range_across_partitions(spark):
    import random

    rng = random.Random(7)
    keys = sorted({rng.randbytes(rng.randint(1, 12)) for _ in range(600)})
    rows = [(0 if k < b"\x40" else 1 if k < b"\xc0" else 2, bytearray(k)) for k in keys]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        df = spark.createDataFrame(rows, "range_id int, row_key binary")
        got = {(r.range_id, bytes(r.row_key)): r.crc for r in R.running_crc(df).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want, state, current = {}, 0, None
    for rid, key in rows:
        state = 0 if rid != current else state
        current = rid
        state = zlib.crc32(bytes(key), state)
        want[(rid, bytes(key))] = state
    assert got == want


def test_any_number_of_ranges_can_be_looked_up(spark):
    """Made-up catalog of 200,000 ranges, twenty times more than a plan holds inline."""
    ranges = [R.Region(f"r{i}", i.to_bytes(3, "big") if i else b"", b"") for i in range(200_000)]
    keys = [b"\x00", b"\x00\x00\x01", b"\x00\x00\x01\x05", b"\x01", b"\x02\xff", b"\xff\xff\xff\xff"]
    cells = spark.createDataFrame([(bytearray(k),) for k in keys for _ in range(2)], "row_key binary")
    found = sorted((bytes(r.row_key), r.range_id) for r in R.tag_ranges(cells, ranges).collect())
    starts = R.starts_of(ranges)
    assert found == sorted((k, sum(s <= k for s in starts)) for k in keys for _ in range(2))


def test_cells_of_a_range_travel_packed_and_arrive_unchanged(spark):
    value = "a value that many cells share, " * 3
    made = [(i, f"k{i % 700:04d}", "d", f"q{i % 3}", i, "Put", "" if i % 11 == 0 else value) for i in range(5000)]
    cells = cells_df(spark, made)
    ranges = [R.Region("a", b"", b"k0100"), R.Region("b", b"k0100", b"k0101"), R.Region("c", b"k0101", b"")]
    found = R.partition_by_range(cells, ranges)
    tagged = R.tag_ranges(cells, ranges)
    assert found.schema == tagged.schema
    assert Counter(map(str, found.collect())) == Counter(map(str, tagged.collect()))
    places = found.select(F.spark_partition_id().alias("p"), "range_id").distinct().collect()
    assert len(places) == 3 and len({r.p for r in places}) == 3

    batches = tagged.toArrow().to_batches()
    packed = list(tasks.pack_by_id("range_id", iter(batches)))
    assert sum(b.nbytes for b in packed) < sum(b.nbytes for b in batches) / 4
    assert value_shuffles(found) == 0
