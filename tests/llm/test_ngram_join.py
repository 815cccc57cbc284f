"""The similarity join against all pairs compared in plain Python."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import WORD, frame, rows, sentence
from widecell.llm import ngram_join
from widecell.llm.components import connected_components


def shingles(text, size):
    tokens = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if not tokens:
        return frozenset()
    return frozenset(tuple(tokens[i : i + size]) for i in range(max(1, len(tokens) - size + 1)))


def expected_rows(data, size, percent):
    sets = [shingles(r[1], size) for r in data]
    label = [r[0] for r in data]
    for _ in data:
        before = list(label)
        for a in range(len(data)):
            for b in range(a):
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return Counter((r[0], len(s), c) for r, s, c in zip(data, sets, label))


def edited(seed):
    """Invented near copies at all distances from one base text, in chains, and unrelated texts with one passage."""
    rng = random.Random(seed)
    base, passage, out = sentence(rng, 150).split(), sentence(rng, 60), []
    for i in range(60):
        words = list(base)
        for _ in range(i % 9):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        out.append(" ".join(words) + " More" * (i % 3))
    for _ in range(40):
        out.append(sentence(rng, rng.randint(5, 40)) + " " + passage.upper())
    chain = sentence(rng, 80).split()
    for _ in range(12):
        chain = [*chain[4:], *sentence(rng, 4).split()]
        out.append(" ".join(chain))
    rng.shuffle(out)
    return [(i, t, *[None] * 6) for i, t in enumerate(out)]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_components_are_those_of_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    for data in (rows(), edited(size)):
        found = ngram_join.similar_documents(frame(spark, data).repartition(3), size, percent)
        assert found.columns == ["doc_id", "n_shingles", "component_id"]
        assert Counter(map(tuple, found.collect())) == expected_rows(data, size, percent)


def test_similar_sets_always_share_a_key():
    rng = random.Random(7)
    import pyarrow as pa

    for percent in (80, 85, 95):
        bands = ngram_join.SizeBands(percent)
        for _ in range(60):
            n = rng.choice([1, 2, 5, 7, 12, 30, 100, 400])
            base = [f"w{rng.randrange(10**9)}" for _ in range(n)]
            differ = (100 - percent) * n // percent
            drop = rng.randint(0, differ)
            other = base[drop:] + [f"x{rng.randrange(10**9)}" for _ in range(rng.randint(0, differ - drop))]
            common, union = n - drop, n + len(other) - (n - drop)
            if 100 * common < percent * union:
                continue
            sets = ngram_join.ShingleSets(pa.array([" ".join(base), " ".join(other)]), 1)
            keys, owner = ngram_join.part_keys(sets, np.ones(2, dtype=bool), bands)
            assert set(keys[owner == 0].tolist()) & set(keys[owner == 1].tolist())


def test_sketch_distance_never_exceeds_the_difference():
    rng = np.random.default_rng(1)
    for _ in range(100):
        a = rng.integers(0, 1 << 52, int(rng.integers(0, 300)), dtype=np.uint64)
        b = np.concatenate([a[int(rng.integers(0, 20)) :], rng.integers(0, 1 << 52, 9, dtype=np.uint64)])
        x, y = (np.frombuffer(ngram_join.parity_sketch(s), np.uint8) for s in (a, b))
        length = min(len(x), len(y))
        distance = np.bitwise_count(ngram_join.fold(x, length) ^ ngram_join.fold(y, length)).sum()
        assert distance <= len(set(a.tolist()) ^ set(b.tolist()))


def test_components_of_a_long_path_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(5, 5), (8, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 141)} | {i: 3 for i in (3, *range(7, 30))}


def test_no_documents(spark):
    assert ngram_join.similar_documents(frame(spark, [])).count() == 0


def test_links_grow_with_a_group_of_edited_copies_not_with_its_square(spark, monkeypatch):
    """Made-up copies of one text, each edited in one to four of 300 words."""
    rng = random.Random(1)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = []
    for _ in range(600):
        edited = list(base)
        for _ in range(rng.randint(1, 4)):
            edited[rng.randrange(300)] = f"e{rng.randrange(10**9)}"
        texts.append(" ".join(edited))
    given = []

    def counted(step):
        def run(*args):
            found = step(*args).checkpoint()
            given.append(found.count())
            return found

        return run

    for step in ("_linked_to_hub", "_linked_across"):
        monkeypatch.setattr(ngram_join, step, counted(getattr(ngram_join, step)))
    for n in (300, 600):
        docs = spark.createDataFrame(list(enumerate(texts[:n])), "doc_id long, text string")
        assert ngram_join.similar_documents(docs).select("component_id").distinct().count() == 1
    assert sum(given[2:]) <= 2.2 * sum(given[:2])
