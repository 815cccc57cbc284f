"""Small hand-built cell tables and a plain-Python model of the store's reads."""

from __future__ import annotations

import re

from widecell.model import CELL_SCHEMA


def cells_df(spark, rows):
    """Rows of (seq, row_key, family, qualifier, ts, cell_type, value) as a cell DataFrame."""
    data = [
        (bytearray(k.encode() if isinstance(k, str) else k), f, bytearray(q.encode() if isinstance(q, str) else q), ts, t,
         bytearray(v.encode() if isinstance(v, str) else v), s)
        for s, k, f, q, ts, t, v in rows
    ]
    return spark.createDataFrame(data, CELL_SCHEMA)


def value_shuffles(df):
    """How many shuffles of the plan move the column ``value``."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    return sum("value#" in inputs for inputs in re.findall(r"^\(\d+\) Exchange.*\nInput \[\d+\]: (.*)$", plan, re.M))


# Versions and deletes by hand: (seq, row_key, family, qualifier, ts, cell_type, value).
F4 = [
    (1, "r1", "a", "x", 100, "Put", "v1"),
    (2, "r1", "a", "x", 200, "Put", "v2"),
    (3, "r1", "a", "x", 300, "Put", "v3"),
    (4, "r1", "a", "x", 300, "Delete", ""),
    (5, "r1", "a", "y", 100, "Put", "y1"),
    (6, "r1", "b", "z", 150, "Put", "z1"),
    (7, "r2", "a", "x", 100, "Put", "p1"),
    (8, "r2", "a", "x", 200, "DeleteColumn", ""),
    (9, "r2", "a", "x", 200, "Put", "p2"),
    (10, "r2", "a", "x", 250, "Put", "p3"),
    (11, "r3", "a", "x", 100, "Put", "q1"),
    (12, "r3", "a", "", 150, "DeleteFamily", ""),
    (13, "r3", "b", "z", 100, "Put", "old"),
    (14, "r3", "b", "z", 100, "Put", "new"),
]


def model_live(rows):
    """Live puts of (seq, key, family, qualifier, ts, type, value) rows, as a set of (key, f, q, ts, value)."""
    best = {}
    for s, k, f, q, ts, t, v in rows:
        coord = (k, f, q, ts, t)
        if coord not in best or best[coord][0] < s:
            best[coord] = (s, v)
    markers = {}
    for (k, f, q, ts, t) in best:
        if t != "Put":
            markers.setdefault((k, f), []).append((q, ts, t))
    out = set()
    for (k, f, q, ts, t), (s, v) in best.items():
        if t != "Put":
            continue
        hidden = False
        for q2, ts2, t2 in markers.get((k, f), ()):
            if t2 == "Delete" and q2 == q and ts2 == ts:
                hidden = True
            elif t2 == "DeleteColumn" and q2 == q and ts2 >= ts:
                hidden = True
            elif t2 == "DeleteFamily" and ts2 >= ts:
                hidden = True
        if not hidden:
            out.add((k, f, q, ts, v))
    return out


def model_newest(live, n=1):
    by_col = {}
    for k, f, q, ts, v in live:
        by_col.setdefault((k, f, q), []).append((ts, v))
    out = set()
    for (k, f, q), versions in by_col.items():
        for ts, v in sorted(versions, reverse=True)[:n]:
            out.add((k, f, q, ts, v))
    return out
