import hashlib
import math
import random

import numpy as np
import pytest

from widecell.llm.vector_codes import Blocks, code_digests, compress, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, row int, code string"


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks in plain Python, comparing every part with every entry."""
    cut = [[math.floor(1024 * x) for x in v] for v in vectors]
    length = len(cut[0]) // parts
    cut = [[tuple(v[p * length : (p + 1) * length]) for p in range(parts)] for v in cut]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(p, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            owners = [nearest(p, v[p])[1] for v in cut]
            for i in set(owners):
                mine = [v[p] for v, owner in zip(cut, owners) if owner == i]
                books[p][i] = tuple(sum(c) // len(mine) for c in zip(*mine))
    found = [[nearest(p, v[p]) for p in range(parts)] for v in cut]
    return [("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for f in found], books


def made_up_vectors(n=300, length=8):
    """Clusters, repeated vectors, points halfway between others, and vectors that cannot be coded."""
    rng = random.Random(3)
    centres = [[rng.uniform(-2, 2) for _ in range(length)] for _ in range(9)]
    good = [[float(np.float32(x + rng.gauss(0, 0.02))) for x in rng.choice(centres)] for _ in range(n)]
    good += [good[5]] * 20 + [[float(i % 3)] * length for i in range(12)]
    bad = [None, [None] * length, [0.0] * (length - 1) + [math.nan], [math.inf] + [0.0] * (length - 1), [1.0], []]
    return good, bad


def test_codes_equal_a_plain_search(spark):
    good, bad = made_up_vectors()
    rows = [(i + len(bad), v, [None, 1, 2][i % 3], 1, "x") for i, v in enumerate(good)]
    rows += [(len(good) + 100 + i, v, 1, 1, "x") for i, v in enumerate(bad)]
    want, books = plain(good, 2, 16, 3)
    found, fitted = compress(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=2, entries=16, rounds=3)
    got = {r.row.vec_id: (r.code, r.error) for r in found.collect()}
    assert got == {i + len(bad): w for i, w in enumerate(want)}
    assert [[tuple(e) for e in book] for book in fitted.tolist()] == books


def test_digests_sum_errors_by_label(spark):
    good, bad = made_up_vectors()
    rows = [(i, v, [None, 1, 2][i % 3], 1, "x") for i, v in enumerate(good)]
    want, books = plain(good, 4, 256, 4)
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    by_label = {k: sum(want[i][1] for i, r in enumerate(rows) if r[2] == k) for k in (None, 1, 2)}
    got = {r.vec_id: tuple(r)[1:] for r in code_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    digest = hashlib.sha256(text.encode()).hexdigest()
    assert got == {r[0]: (*want[i], by_label[r[2]], digest) for i, r in enumerate(rows)}


def test_boxes_rule_out_most_entries_of_clustered_points():
    points = np.array([[math.floor(1024 * x) for x in v[:4]] for v in made_up_vectors(4000)[0]])
    blocks = Blocks(points[np.argsort(hilbert_keys(points))])
    assert blocks.shortlists(points[:64]).mean() < 0.5
    whole = ((blocks.points[:, None] - points[:64]) ** 2).sum(axis=2)
    assert (blocks.nearest(points[:64]) == whole.argmin(axis=1)).all()
    huge = Blocks(blocks.points * (1 << 12))
    assert (huge.nearest(points[:64] * (1 << 12)) == whole.argmin(axis=1)).all()


def test_neighbours_on_the_curve_are_adjacent_cells():
    grid = np.stack(np.meshgrid(*[np.arange(16)] * 2), axis=-1).reshape(-1, 2)
    walk = grid[np.argsort(hilbert_keys(grid))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_tables_without_usable_vectors(spark):
    _, bad = made_up_vectors()
    for rows in ([], [(i, v, 1, 1, "x") for i, v in enumerate(bad[:4])]):
        assert code_digests(spark.createDataFrame(rows, SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        compress(spark.createDataFrame([(1, [1.0] * 6, 1, 1, "x")], SCHEMA))
