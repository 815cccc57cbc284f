"""The feed of visible changes: replaying it gives the table after all edits, whatever the markers do."""

import os
import random

import pytest

from tests.cells import cells_df
from tests.oracle import assert_same
from widecell.model import CELL_TYPES
from widecell.operators import scan as S
from widecell.plans import changes
from widecell.plans.scans import merge_edits


def shown(cells):
    return {(bytes(r.row_key), r.family, bytes(r.qualifier)): (r.ts, bytes(r.value)) for r in S.default_scan(cells).collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_feed_follows_every_state_of_the_table(spark, seed):
    """Made-up edits on few coordinates, so that puts, rewrites and all markers meet often."""
    rng = random.Random(seed)

    def cell(seq):
        kind = rng.choice([*CELL_TYPES, "Put", "Put", "Put"])
        value = b"" if kind != "Put" else bytes([rng.randrange(3)])
        qualifier = b"" if kind == "DeleteFamily" else rng.choice([b"a", b"b"])
        return seq, rng.choice([b"r", b"s"]), rng.choice("de"), qualifier, rng.randrange(6), kind, value

    cells = [cell(i) for i in range(15)]
    edits = [cell(100 + i) for i in range(40)]
    feed = changes.visible_changes(cells_df(spark, cells), cells_df(spark, edits)).collect()
    state = shown(cells_df(spark, cells))
    for at in range(0, 40, 8):
        for r in sorted(feed, key=lambda r: r.edit_id):
            if 100 + at <= r.edit_id < 108 + at:
                column = (bytes(r.row_key), r.family, bytes(r.qualifier))
                old = None if r.old_ts is None else (r.old_ts, bytes(r.old_value))
                new = None if r.new_ts is None else (r.new_ts, bytes(r.new_value))
                assert state.pop(column, None) == old != new
                assert r.change == ("insert" if old is None else "delete" if new is None else "update")
                if new is not None:
                    state[column] = new
        assert state == shown(merge_edits(cells_df(spark, cells), cells_df(spark, edits[: at + 8])))


def test_feed_equals_its_sql(spark, sf, data_dir):
    for tables in (sf, os.path.join(data_dir, "odd")):
        if os.path.isdir(tables):
            assert_same(changes.visible_change_feed(spark, tables), tables, changes.VISIBLE_CHANGE_FEED_SQL)
