"""Approximate reports stay inside their error bounds; checksums equal a plain zlib computation."""

import zlib
from collections import Counter

import pytest

from tests.oracle import rows_of_sql
from widecell.plans import reports, verify
from widecell.plans.sql import SCAN_CTES, VALID_SOURCE


@pytest.fixture(scope="module")
def valid_rows(sf):
    return [tuple(v for _, v in r) for r in rows_of_sql(sf, "WITH " + VALID_SOURCE + " SELECT row_key, family, value FROM valid")]


def test_distinct_rows_estimate_within_five_percent(spark, sf, valid_rows):
    exact = {}
    for key, family, _ in valid_rows:
        exact.setdefault(family, set()).add(key)
    got = {r.family: r.rows_estimate for r in reports.approx_distinct_rows(spark, sf).collect()}
    assert set(got) == set(exact)
    for family, keys in exact.items():
        assert abs(got[family] - len(keys)) <= 0.05 * len(keys)


def test_value_size_quantiles_within_bounds(spark, sf):
    sizes = {}
    for (_, k), (_, f), (_, q), (_, ts), (_, v) in rows_of_sql(sf, SCAN_CTES + " SELECT * FROM newest"):
        sizes.setdefault(f, []).append(len(v))
    for r in reports.approx_value_size_quantiles(spark, sf).collect():
        s = sizes[r.family]
        m = len(s)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in s
            assert sum(x <= v for x in s) >= (q - 0.01) * m
            assert sum(x >= v for x in s) >= (0.99 - q) * m


def test_heavy_rows_are_all_found_and_only_they(spark, sf, valid_rows):
    counts = Counter(k for k, _, _ in valid_rows)
    n = len(valid_rows)
    got = {bytes(r.row_key): r.cells_estimate for r in reports.approx_heavy_rows(spark, sf).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(est - counts[k]) <= 0.005 * n for k, est in got.items())


def _digests(rows):
    out = {}
    for key, family, qualifier, ts, value in rows:
        data = family.encode() + b"\x00" + qualifier + b"\x00" + ts.to_bytes(8, "big", signed=True) + value
        cells, size, digest = out.get(key, (0, 0, 0))
        out[key] = (cells + 1, size + len(value), (digest + zlib.crc32(data)) % (1 << 32))
    return out


def _visible(sf, sql):
    return [tuple(v for _, v in r) for r in rows_of_sql(sf, sql)]


def test_row_checksums_equal_zlib(spark, sf):
    want = _digests(_visible(sf, SCAN_CTES + " SELECT * FROM newest"))
    got = {bytes(r.row_key): (r.cells, r.value_bytes, r.digest) for r in reports.row_checksums(spark, sf).collect()}
    assert got == want


def test_compare_row_checksums_lists_exactly_the_disagreeing_rows(spark, sf):
    from widecell.plans.sql import EXPECTED_AND_ACTUAL

    expected = _digests(_visible(sf, EXPECTED_AND_ACTUAL + " SELECT * FROM copied"))
    actual = _digests(_visible(sf, EXPECTED_AND_ACTUAL + " SELECT * FROM actual"))
    want = {}
    for key in set(expected) | set(actual):
        e, a = expected.get(key), actual.get(key)
        if e is None or a is None or (e[0], e[2]) != (a[0], a[2]):
            want[key] = (e and e[0], e and e[2], a and a[0], a and a[2])
    got = {bytes(r.row_key): (r.expected_cells, r.expected_digest, r.actual_cells, r.actual_digest)
           for r in verify.compare_row_checksums(spark, sf).collect()}
    assert got == want
