"""Copy requests run into a catalog table, and repair of keys with differing salts."""

import os
import zlib

from pyspark.sql import functions as F

from tests.cells import cells_df
from widecell.model import TYPED_COLUMNS
from widecell.operators import merge as M
from widecell.operators import ranges as R
from widecell.operators import scan as S
from widecell.plans import queue
from widecell.plans.copy import plan_copy
from widecell.plans.repair import repair_table
from widecell.plans.specs import spec_of
from widecell.sources import tables as src


def rows(cells):
    return sorted(tuple(r) for r in cells.select(*TYPED_COLUMNS).collect())


def test_requests_are_merged_in_order_and_a_second_run_changes_nothing(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    specs = src.read_copy_specs(spark, src.table_path(sf, "copy_specs"))
    families = src.read_families(spark, src.table_path(sf, "table_families"))
    regions = src.open_regions(spark, sf, "activity")
    cells = src.source_cells(spark, sf)
    cells.write.saveAsTable("queue_source")
    src.dest_cells(spark, sf).write.saveAsTable("queue_target")
    # Three requests that overlap: both kinds of salt over all cells, and raw markers.
    salted = specs.filter("salt_mode = 'running'").limit(1)
    chosen = salted.unionByName(specs.filter("all_cells").limit(2))
    queue.run_queue(spark, chosen, families, regions, "queue_source", "queue_target")
    after = rows(S.dedup_coordinates(spark.table("queue_target")))

    report = spark.table("queue_target_copies").orderBy("write_order").collect()
    expected = S.dedup_coordinates(src.dest_cells(spark, sf))
    requests = {r.spec_id: r for r in specs.collect()}
    assert report
    for done in report:
        incoming = plan_copy(cells, spec_of(requests[done.spec_id]), R.collect_regions(regions))
        assert (done.rows_copied, done.cells_copied) == (incoming.select("row_key").distinct().count(), incoming.count())
        expected = M.upsert_cells(expected, incoming.withColumn("seq", F.lit(0).cast("bigint"))).checkpoint()
    assert after == rows(expected)

    queue.run_queue(spark, chosen, families, regions, "queue_source", "queue_target")
    assert rows(S.dedup_coordinates(spark.table("queue_target"))) == after


def test_rows_under_several_keys_become_one(spark, tmp_path):
    """Made-up salts: row ``r`` lies under two keys, of which one is right already; ``s`` under a wrong one."""
    right = zlib.crc32(b"r").to_bytes(4, "big")
    data = [
        (1, right + b"r", "d", "q", 1, "Put", "v"), (2, b"\x00\x01\x02\x03r", "d", "q", 1, "Put", "v"),
        (3, b"\x00\x01\x02\x03r", "d", "q", 2, "Put", "w"), (4, b"abcds", "d", "q", 1, "Put", "x"),
    ]
    found = repair_table(cells_df(spark, data), str(tmp_path / "repair"), 4).collect()
    assert sorted((bytes(r.row_key), bytes(r.source_key), r.ts, bytes(r.value), r.stored_keys) for r in found) == sorted([
        (right + b"r", b"r", 1, b"v", 2), (right + b"r", b"r", 2, b"w", 2),
        (zlib.crc32(b"s").to_bytes(4, "big") + b"s", b"s", 1, b"x", 1),
    ])
    replaced = spark.read.parquet(str(tmp_path / "repair" / "replaced_keys")).collect()
    assert {bytes(r.row_key) for r in replaced} == {b"\x00\x01\x02\x03r", b"abcds"}
