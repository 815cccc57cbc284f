"""Scan, version, delete and key operators on hand-built cells."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.cells import F4, cells_df, model_live, model_newest, value_shuffles
from widecell.model import CopySpec
from widecell.operators import scan as S
from widecell.operators import transform as X
from widecell.sources import tables as src


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def visible(df):
    return {(bytes(r.row_key).decode(), r.family, bytes(r.qualifier).decode(), r.ts, bytes(r.value).decode()) for r in df.collect()}


@pytest.fixture(scope="module")
def f4(spark):
    return cells_df(spark, F4)


def test_default_scan_applies_deletes_before_the_version_limit(f4):
    assert seqs(S.scan_table(f4)) == [2, 5, 6, 10, 14]


def test_two_versions_hide_later_writes_and_count_duplicates_once(f4):
    assert seqs(S.scan_table(f4, versions=2)) == [1, 2, 5, 6, 10, 14]


def test_time_window_comes_before_the_limit_and_outside_markers_still_hide(f4):
    assert seqs(S.scan_table(f4, start_time=100, end_time=200)) == [1, 5, 6, 14]


def test_raw_scan_all_versions_keeps_markers_and_hidden_puts(f4):
    assert seqs(S.scan_table(f4, versions=None, all_cells=True)) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14]


def test_raw_scan_one_version_does_not_count_markers(f4):
    assert seqs(S.scan_table(f4, versions=1, all_cells=True)) == [3, 4, 5, 6, 8, 10, 11, 12, 14]


def test_markers_as_puts_lose_to_real_puts(f4):
    raw = S.scan_table(f4, versions=None, all_cells=True)
    got = visible(X.cells_to_puts(raw))
    by_seq = {s: (k, f, q, ts, v) for s, k, f, q, ts, t, v in F4}
    want = {by_seq[s] for s in [1, 2, 3, 5, 6, 7, 9, 10, 11, 14]} | {("r3", "a", "", 150, "")}
    assert got == want


def test_apply_deletes_keeps_every_live_version(f4):
    by_seq = {s: (k, f, q, ts, v) for s, k, f, q, ts, t, v in F4}
    assert visible(S.apply_deletes(f4)) == {by_seq[s] for s in [1, 2, 5, 6, 10, 14]}


def test_filters(f4):
    assert seqs(S.filter_row_range(f4, "r2", "r3")) == [7, 8, 9, 10]
    assert seqs(S.filter_row_range(f4, "r2", "r2")) == []
    assert seqs(S.filter_row_range(f4, "", None)) == list(range(1, 15))
    assert seqs(S.filter_time_range(f4, 200, 300)) == [2, 8, 9, 10]
    assert seqs(S.select_families(f4, ["b"])) == [6, 13, 14]
    assert seqs(S.select_families(f4, None)) == list(range(1, 15))
    with pytest.raises(ValueError):
        S.filter_time_range(f4, 300, 200)
    with pytest.raises(ValueError):
        S.newest_versions(f4, 0)


def test_rename_swaps_families_at_once(f4):
    renamed = X.rename_families(f4, {"a": "b", "b": "a"})
    got = {r.seq: r.family for r in renamed.collect()}
    assert got[1] == "b" and got[6] == "a" and got[13] == "a"


def test_merge_families_resolves_collisions_by_latest_write(spark):
    cells = cells_df(spark, [(1, "k", "a", "q", 5, "Put", "one"), (2, "k", "b", "q", 5, "Put", "two")])
    merged = X.merge_families(cells, {"a": "m", "b": "m"}).collect()
    assert [(r.family, bytes(r.value), r.seq) for r in merged] == [("m", b"two", 2)]


@pytest.mark.parametrize(
    "key,n,salted",
    [(b"a", 2, "BE4361"), (b"c", 2, "DF6F63"), (b"123456789", 2, "3926313233343536373839"), (b"a", 4, "E8B7BE4361")],
)
def test_salt_vectors(spark, key, n, salted):
    df = spark.createDataFrame([(bytearray(key),)], "row_key binary")
    got = X.salt_row_keys(df, n).select(F.hex("row_key")).first()[0]
    assert got == salted
    back = X.unsalt_row_keys(X.salt_row_keys(df, n).withColumnRenamed("row_key", "salted_key"), n).first()
    assert bytes(back.row_key) == key and back.salt_ok


@pytest.mark.parametrize("n", [0, 5, -1])
def test_salt_width_is_checked(spark, n):
    df = spark.createDataFrame([(bytearray(b"a"),)], "row_key binary")
    with pytest.raises(ValueError):
        X.salt_row_keys(df, n)
    with pytest.raises(ValueError):
        CopySpec(salt_bytes=n)


def test_group_and_explode_round_trip(f4):
    deduped = S.dedup_coordinates(f4)
    fields = ("family", "qualifier", "ts", "cell_type", "value", "seq")
    rows = X.group_rows(deduped, fields=fields)
    back = X.explode_rows(rows).select(*deduped.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, deduped.collect()))
    first = X.group_rows(S.scan_table(f4).select("row_key", "family", "qualifier", "ts", "value")).filter(
        F.col("row_key") == F.lit(bytearray(b"r1"))
    ).first()
    assert [(c.family, bytes(c.qualifier), c.ts) for c in first.cells] == [("a", b"x", 200), ("a", b"y", 100), ("b", b"z", 150)]


def test_validation_rules_and_their_order(spark):
    rows = [
        # made up for the test: one malformed row per rule, and one valid row with an empty qualifier
        (b"", "d", b"q", 1, "Put", b"v", 1),
        (None, None, b"q", 1, "Put", b"v", 2),
        (b"k", None, b"q", -1, "Put", b"v", 3),
        (b"k", "", b"q", 1, "Put", b"v", 4),
        (b"k", "d", b"q", -1, "Put", b"v", 5),
        (b"k", "d", b"q", 9223372036854775807, "Put", b"v", 6),
        (b"k", "d", b"q", None, "Put", b"v", 7),
        (b"k", "d", b"q", 1, "put", b"v", 8),
        (b"k", "d", b"q", 1, "DeleteFamilyVersion", b"", 9),
        (b"k", "d", b"q", 1, None, b"", 10),
        (b"k", "d", b"q", 1, "Put", None, 11),
        (b"k", "meta", b"", 0, "Put", b"v", 12),
    ]
    from widecell.model import CELL_SCHEMA

    df = spark.createDataFrame([tuple(bytearray(x) if isinstance(x, bytes) else x for x in r) for r in rows], CELL_SCHEMA)
    reasons = {r.seq: r.reason for r in src.quarantined_cells(df).collect()}
    assert reasons == {
        1: "empty_key", 2: "empty_key", 3: "no_family", 4: "no_family", 5: "bad_ts", 6: "bad_ts", 7: "bad_ts",
        8: "bad_type", 9: "bad_type", 10: "bad_type", 11: "no_value",
    }
    assert [r.seq for r in src.valid_cells(df).collect()] == [12]


def test_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "cells")
    spark.createDataFrame([(1, "d")], "row_key bigint, family string").write.parquet(path)
    with pytest.raises(src.SchemaMismatch):
        src.read_cells(spark, path)


def test_parse_families():
    assert CopySpec.parse_families(" d , tx:orders,ui ") == (("d", "d"), ("tx", "orders"), ("ui", "ui"))
    assert CopySpec.parse_families(None) is None


keys = st.sampled_from(["r1", "r2", "r3"])
fams = st.sampled_from(["a", "b"])
quals = st.sampled_from(["x", "y", ""])
types = st.sampled_from(["Put", "Put", "Put", "Delete", "DeleteColumn", "DeleteFamily"])
cells = st.lists(
    st.tuples(keys, fams, quals, st.integers(0, 6), types, st.sampled_from(["v", "w", ""])), min_size=1, max_size=25
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells)
def test_deletes_and_versions_match_a_plain_model(spark, generated):
    rows = [(i + 1, k, f, q, ts, t, v if t == "Put" else "") for i, (k, f, q, ts, t, v) in enumerate(generated)]
    df = cells_df(spark, rows)
    live = model_live(rows)
    assert visible(S.apply_deletes(df)) == live
    assert visible(S.default_scan(df.repartition(3))) == model_newest(live)
    assert visible(S.default_scan(df, versions=2)) == model_newest(live, 2)
    # Split every group of two or more cells into buckets, as hot groups are split at scale.
    assert visible(S.live_puts(df, bucket_cells=2)) == live


def test_hot_groups_are_split_into_buckets(spark):
    rows = [(i, "hot", "a", f"q{i % 5}", i, "Put", "v") for i in range(1, 41)]
    rows += [(100, "hot", "a", "", 17, "DeleteFamily", ""), (101, "hot", "a", "q1", 30, "DeleteColumn", ""),
             (102, "hot", "a", "q2", 32, "Delete", ""), (103, "cold", "a", "q", 1, "Put", "v")]
    df = cells_df(spark, rows)
    hot = {(bytes(r.row_key), r.family): r._buckets for r in S.hot_groups(df, bucket_cells=8).collect()}
    assert hot == {(b"hot", "a"): 6}
    assert visible(S.live_puts(df, bucket_cells=8)) == model_live(rows)


def test_deletes_are_resolved_with_one_shuffle_of_the_values(spark, f4):
    names = ["spark.sql.requireAllClusterKeysForCoPartition", "spark.sql.autoBroadcastJoinThreshold"]
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, ["true", "-1"]):
            spark.conf.set(name, value)
        live = S.live_puts(f4)
        assert value_shuffles(live) == 1
        assert visible(live) == model_live(F4)
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
