"""Each valid copy request copies what a plain model of the store's reads says it should."""

import pytest
from pyspark.sql import functions as F

from tests.cells import model_live, model_newest
from tests.oracle import rows_of_sql
from widecell.model import CopySpec
from widecell.operators.ranges import Region
from widecell.plans import specs
from widecell.plans.sql import VALID_SOURCE


def _model_copy(rows, spec: CopySpec):
    lo = spec.start_row.encode() if spec.start_row else None
    hi = spec.stop_row.encode() if spec.stop_row else None
    wanted = None if spec.families is None else {s for s, _ in spec.families}
    scoped = [r for r in rows if (lo is None or r[1] >= lo) and (hi is None or r[1] < hi)
              and (wanted is None or r[2] in wanted)]

    def in_window(ts):
        return (spec.start_time is None or ts >= spec.start_time) and (spec.end_time is None or ts < spec.end_time)

    if spec.all_cells:
        best = {}
        for s, k, f, q, ts, t, v in scoped:
            if in_window(ts) and ((k, f, q, ts, t) not in best or best[(k, f, q, ts, t)][0] < s):
                best[(k, f, q, ts, t)] = (s, v)
        markers = {(k, f, q, ts, t, v) for (k, f, q, ts, t), (s, v) in best.items() if t != "Put"}
        puts = {(k, f, q, ts, v) for (k, f, q, ts, t), (s, v) in best.items() if t == "Put"}
        cells = {(k, f, q, ts, "Put", v) for k, f, q, ts, v in model_newest(puts, spec.versions or 10**9)} | markers
    else:
        live = {x for x in model_live(scoped) if in_window(x[3])}
        cells = {(k, f, q, ts, "Put", v) for k, f, q, ts, v in model_newest(live, spec.versions or 10**9)}
    rename = dict(spec.families or ())
    out = {}
    for k, f, q, ts, t, v in cells:
        f2 = rename.get(f, f)
        out.setdefault((k, f2, q, ts, t), v)
    if spec.markers_as_puts:
        out = {(k, f, q, ts): 1 for (k, f, q, ts, t) in out}
    return len({c[0] for c in out}), len(out)


def test_batch_matches_a_model_per_request(spark, sf):
    rows = [tuple(v for _, v in r) for r in rows_of_sql(
        sf, "WITH " + VALID_SOURCE + " SELECT seq, row_key, family, qualifier, ts, cell_type, value FROM valid")]
    got = {r.spec_id: (r.rows_copied, r.cells_copied) for r in specs.copy_specs_batch(spark, sf).collect()}
    checked = specs.copy_specs_validation(spark, sf).collect()
    assert set(got) == {r.spec_id for r in checked if r.valid}
    requests = {r.spec_id: r for r in spark.read.parquet(f"{sf}/copy_specs.parquet").collect()}
    for spec_id, counts in got.items():
        assert counts == _model_copy(rows, specs.spec_of(requests[spec_id])), spec_id


def test_estimate_adds_up_to_what_each_request_writes(spark, sf):
    written = {r.spec_id: (r.rows_copied, r.cells_copied) for r in specs.copy_specs_batch(spark, sf).collect()}
    estimate = specs.copy_plan_estimate(spark, sf).collect()
    totals = {}
    for r in estimate:
        rows, cells, share = totals.get(r.spec_id, (0, 0, 0.0))
        totals[r.spec_id] = (rows + r.rows, cells + r.cells, share + r.cell_share)
        assert r.cells > 0 and r.value_bytes >= 0
    assert set(totals) == {k for k, (_, cells) in written.items() if cells > 0}
    for spec_id, (rows, cells, share) in totals.items():
        assert (rows, cells) == written[spec_id], spec_id
        assert abs(share - 1.0) < 1e-9


def test_region_of_matches_a_plain_lookup(spark):
    # A catalog with a gap and no region at the start of the key space.
    regions = [Region("b", b"b", b"d"), Region("e", b"e", b""), Region("a", b"\x01", b"b")]
    keys = [b"", b"\x00", b"\x01", b"a\xff", b"b", b"c", b"d", b"dz", b"e", b"\xff\xff"]

    def plain(key):
        hits = [r.name for r in regions if key >= r.start and (not r.end or key < r.end)]
        return hits[0] if hits else None

    df = spark.createDataFrame([(bytearray(k),) for k in keys], "row_key binary")
    got = {bytes(r.row_key): r.region for r in df.select("row_key", specs.region_of(F.col("row_key"), regions).alias("region")).collect()}
    assert got == {k: plain(k) for k in keys}


def test_region_of_refuses_overlapping_starts():
    with pytest.raises(ValueError):
        specs.region_of(F.col("row_key"), [Region("x", b"a", b"b"), Region("y", b"a", b"c")])
