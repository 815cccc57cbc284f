"""Hand-made cases of the order index, amounts and hourly counters."""

import datetime as dt

from tests.cells import cells_df
from widecell.model import MAX_TS
from widecell.plans.changes import visible_changes
from widecell.plans.counters import daily_totals
from widecell.plans.order_index import index_entries, indexed_column, update_index
from widecell.sources.sink import VersionedTable


def told(found):
    return sorted((bytes(r.order_ref), bytes(r.row_key), r.change) for r in found.collect())


def test_the_index_follows_edits_and_ignores_their_repetition(spark, tmp_path):
    """Made-up references: one stays, one is rewritten, one is deleted with its family, one is new, one becomes empty."""
    cells = cells_df(spark, [(i, k, "tx", "order_ref", 1, "Put", f"ref {k}") for i, k in enumerate("abce")])
    edits = cells_df(spark, [
        (10, "b", "tx", "order_ref", 2, "Put", "other"), (11, "c", "tx", "", 5, "DeleteFamily", ""),
        (12, "d", "tx", "order_ref", 1, "Put", "ref d"), (13, "e", "tx", "order_ref", 3, "Put", ""),
    ])
    index = VersionedTable(spark, str(tmp_path / "index"))
    index.commit(index_entries(cells))
    changes = visible_changes(indexed_column(cells), indexed_column(edits))
    assert told(update_index(index, changes)) == [
        (b"other", b"b", "added"), (b"ref a", b"a", "kept"), (b"ref b", b"b", "removed"), (b"ref c", b"c", "removed"),
        (b"ref d", b"d", "added"), (b"ref e", b"e", "removed"),
    ]
    version = index.current()
    assert told(update_index(index, changes)) == [(b"other", b"b", "kept"), (b"ref a", b"a", "kept"), (b"ref d", b"d", "kept")]
    assert index.current() == version


def test_hours_add_up_by_day_and_unreadable_ones_are_counted(spark):
    def hour(ms):
        return (MAX_TS - ms).to_bytes(8, "big")

    day, one = 86_400_000, 3_600_000
    data = [
        (1, "r", "ui", hour(day), 5, "Put", (7).to_bytes(8, "big")),
        (2, "r", "ui", hour(day + one), 5, "Put", (-2).to_bytes(8, "big", signed=True)),
        (3, "r", "ui", hour(day + 2 * one), 5, "Put", "seven"),
        (4, "r", "ui", hour(day + 2 * one), 4, "Put", (9).to_bytes(8, "big")),
        (5, "r", "ui", hour(3 * day), 5, "Put", "bad"),
        (6, "r", "ui", hour(day + 1), 5, "Put", (100).to_bytes(8, "big")),
        (7, "r", "ui", b"\xff" * 8, 5, "Put", (100).to_bytes(8, "big")),
        (8, "r", "ui", "click", 5, "Put", (100).to_bytes(8, "big")),
    ]
    found = sorted(tuple(r)[1:] for r in daily_totals(cells_df(spark, data)).collect())
    assert found == [(dt.date(1970, 1, 2), 2, 1, 5), (dt.date(1970, 1, 4), 0, 1, 0)]
