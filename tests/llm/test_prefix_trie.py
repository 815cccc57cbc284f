import hashlib
import random
import re
from collections import defaultdict

from widecell.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string, node string, n long, up int"


def trie(conversations):
    """The expected nodes, from lists of (role, text) per id."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    sums = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        below = [sums[c] for c in children[path]]
        sums[path] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[path]) - 1) * words)
    return sorted(
        (
            min(m), len(path), min(members[path[:-1]]) if path else -1, len(m), len(children[path]), *sums[path],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(path)).encode()).hexdigest(),
        )
        for path, m in members.items()
    )


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_nodes_equal_a_plain_trie(spark):
    """Made-up conversations that share beginnings of all lengths, across and inside blocks."""
    rng = random.Random(5)
    told = {}
    for conv in range(90):
        base = told[rng.randrange(conv)] if conv and rng.random() < 0.8 else []
        own = [(rng.choice(["user", "assistant"]), rng.choice(["", "a b", " c\tdé e ", "x" * 99])) for _ in range(rng.randrange(9))]
        told[conv] = base[: rng.randrange(len(base) + 1)] + own
    told[200] = [("user", "again and again")] * 40
    told[201], told[202] = told[200], told[200][:17]
    told[203] = []
    rows = [(c, i, r, t, "x", 1, 2) for c, turns in told.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    assert found(P.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == trie(told)


def test_many_conversations_at_one_node(spark, monkeypatch):
    """More ids than are joined at once end at one node, and the digest reads them all in order."""
    monkeypatch.setattr(P, "_IDS_AT_ONCE", 7)
    turns = spark.range(3000).selectExpr("id AS conv_id", "0 AS turn", "'user' AS role", "if(id % 3 = 0, 'hi', 'ho') AS text")
    told = {c: [("user", "ho" if c % 3 else "hi")] for c in range(3000)}
    assert found(P.prefix_trie(turns)) == trie(told)


def test_odd_rows(spark):
    rows = [
        (1, None, None, "b"), (1, 0, "user", None), (1, 0, "user", None),
        (2, None, "", "b"), (2, 3, "user", ""),
        (None, 1, "user", "only"),
    ]
    odd = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    nodes = {(r.conv_id, r.depth): r for r in P.prefix_trie(odd).collect()}
    assert {k: r.n_convs for k, r in nodes.items()} == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (1, 3): 1, (None, 1): 1}
    assert nodes[1, 2].ends_sha256 == hashlib.sha256(b"2").hexdigest()
    empty = P.prefix_trie(odd.limit(0)).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in empty] == [(None, 0, 0, 1)]
