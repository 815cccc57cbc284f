"""Every operator on documents against a plain Python version of what it should do."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpus import WORD, frame, rows, sentence
from widecell.llm import exact_dedup, line_dedup, mixing, packing, repetition, substring_dedup, token_store
from widecell.llm.queries import tokenizer_file


def ids_of(text, end):
    ids = Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids
    return [*ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def data():
    return rows()


@pytest.fixture(scope="module")
def docs(spark, data):
    return frame(spark, data).repartition(3).cache()


def test_exact_copies(docs, data):
    groups = defaultdict(list)
    for i, text, *_ in data:
        text = text or ""
        bare = "".join(WORD.findall(text))
        groups[bare].append((-len(text), i))
    expected = Counter()
    for bare, members in groups.items():
        keep = min(members)
        for m in members:
            digest = hashlib.sha256(bare.encode()).hexdigest()
            expected[m[1], keep[1], len(members), m == keep, digest] += 1
    found = exact_dedup.exact_copies(docs)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert Counter(map(tuple, found.collect())) == expected


def test_grace_groups_spill_and_still_compare_complete_contents():
    records = [exact_dedup.Copies(h, b"%d" % (i % 50), 1, i, i) for i in range(400) for h in [(i % 50 % 7) << 60 | 5]]
    groups = list(exact_dedup.grace_groups(records, memory=1000))
    assert sorted((g.content, g.count, g.id) for g in groups) == sorted((b"%d" % k, 8, 350 + k) for k in range(50))


def test_packed_pieces_restore_every_document(docs, data):
    pieces = packing.pack_documents(docs, tokenizer_file(), window=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length * 4 == len(p.ids) > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    copies = Counter(i for i, *_ in data)
    for i, text, *_ in data:
        ids = ids_of(text, 2)
        assert {p.doc_tokens for p in by_doc[i]} == {len(ids)}
        covered = Counter()
        for p in by_doc[i]:
            assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.start : p.start + p.length]
            covered.update(range(p.start, p.start + p.length))
        assert covered == {k: copies[i] for k in range(len(ids))}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        total = 0
        for p in parts:
            assert p.offset == total
            total += p.length
        assert total == 64 or total < 64 and total & (total - 1) == 0


def test_level_packer_limits_open_windows_and_loses_nothing():
    packer = packing.LevelPacker(100, open_windows=5)
    made = []
    for i in range(200):
        made += packer.add(i, np.full(60, i))
        assert packer.counts.sum() <= 5
    made += packer.finish()
    assert Counter(i for s in made for i, _, _, ids in s for _ in ids) == {i: 60 for i in range(200)}
    assert sum(sum(len(p[3]) for p in s) == 100 for s in made) == 120


def test_best_level_has_the_smallest_sum_of_squares():
    rng = np.random.default_rng(3)
    packer = packing.LevelPacker(12)
    for _ in range(300):
        packer.counts[1:12] = rng.integers(0, 4, 11)
        size = int(rng.integers(1, 12))
        squares = {}
        for level in range(0, 13 - size):
            if level and not packer.counts[level]:
                continue
            after = packer.counts.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 12
            squares[level] = int((after[1:12] ** 2).sum())
        assert squares[packer._best_level(size)] == min(squares.values())


def test_mix_meets_its_targets_and_repeats(docs, data):
    found = mixing.mix_sources(docs).collect()
    size = {i: len(WORD.findall(t or "")) for i, t, *_ in data}
    total = defaultdict(int)
    for i, _, _, source, *_ in data:
        total[source] += size[i]
    targets = mixing.source_targets(total)
    source_of = {i: s for i, _, _, s, *_ in data}
    taken, longest = defaultdict(int), defaultdict(int)
    assert Counter(r.doc_id for r in found) == Counter(i for i, *_ in data)
    for r in found:
        source = source_of[r.doc_id]
        assert (r.size, r.source_size, r.target) == (size[r.doc_id], total[source], targets[source])
        assert r.taken == r.times * r.size and 0 <= r.times <= 2
        taken[source] += r.taken
        longest[source] = max(longest[source], r.size)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= (1 if longest[source] < 1000 else longest[source] / 2)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_another_seed_takes_other_documents_of_a_length(spark):
    data = spark.range(100).selectExpr("id AS doc_id", "'one two' AS text", "'s' AS source")
    chosen = [{r.doc_id for r in mixing.mix_sources(data, share=0.5, seed=s).where("taken > 0").collect()} for s in (0, 1)]
    assert [len(c) for c in chosen] == [50, 50] and chosen[0] != chosen[1]


def test_groups_larger_than_one_ranking(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANKED_TOGETHER", 7)
    data = spark.range(500).selectExpr("id AS doc_id", "'one two' AS text", "cast(id % 2 AS string) AS source")
    found = mixing.mix_sources(data, weights=(1, 2), share=1.0).groupBy("source_size", "target").sum("taken").collect()
    assert sorted((round(r.target), r["sum(taken)"]) for r in found) == [(333, 332), (667, 666)]


def test_targets_reshare_what_full_sources_leave():
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}) == {"a": 20.0, "b": pytest.approx(295 / 3), None: pytest.approx(590 / 3)}
    assert mixing.source_targets({}) == {}
    assert mixing.source_targets({"a": 0}) == {"a": 0.0}


def test_fit_budget_matches_exhaustive_search():
    rng = np.random.default_rng(5)
    for _ in range(200):
        counts = {int(k): int(rng.integers(1, 4)) for k in rng.integers(0, 15, 4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        budget = int(rng.integers(0, 60))
        taken = mixing.fit_budget(counts, budget)
        assert all(0 <= n <= counts[length] for length, n in taken.items())
        got = sum(length * n for length, n in taken.items())
        assert abs(got - budget) <= min(abs(s - budget) for s in sums) + max(counts)


def test_fit_budget_takes_the_same_share_of_all_lengths():
    counts = dict.fromkeys(range(50, 550), 1)
    chosen = [mixing.fit_budget(counts, sum(counts) * 3 // 4, seed) for seed in (0, 1)]
    for taken in chosen:
        assert sum(taken) == sum(counts) * 3 // 4
        for low in range(50, 550, 100):
            assert 65 <= sum(low <= length < low + 100 for length in taken) <= 85
    assert len(chosen[0].keys() ^ chosen[1].keys()) > 50


def test_token_store_round_trip(spark, docs, data, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_store(docs, path, tokenizer_file())
    found = sorted(token_store.read_store(spark, path).collect(), key=lambda r: r.start)
    start, expected = 0, []
    for i, text, *_ in sorted(data, key=lambda r: r[0]):
        ids = ids_of(text, 1)
        expected.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    some = token_store.read_store(spark, path, [5, 61]).collect()
    assert sorted(map(tuple, some)) == [e for e in expected if e[0] in (5, 61)]


def longest_repeats(tokens):
    out = []
    for a in range(len(tokens)):
        best = 0
        for b in range(len(tokens)):
            n = 0
            while a != b and max(a, b) + n < len(tokens) and tokens[a + n] == tokens[b + n]:
                n += 1
            best = max(best, n)
        out.append(best)
    return out


def test_repetition_report(spark, data):
    data = [r for r in data if len(r[1] or "") < 2000]
    found = {r.doc_id: r for r in repetition.repetition_report(frame(spark, data), least=4).collect()}
    assert len(found) == len({r[0] for r in data})
    for i, text, *_ in data:
        text = text or ""
        tokens, lines = WORD.findall(text), text.split("\n")
        repeats = longest_repeats(tokens)
        triple = {k for p, n in enumerate(repeats) if n >= 3 for k in range(p, p + 3)}
        wide = {k for p, n in enumerate(repeats) if n >= 4 for k in range(p, p + n)}
        longest = max([n for n in repeats if n >= 4], default=0)
        doubled = sum(bool(WORD.search(x)) and x in lines[:k] for k, x in enumerate(lines))
        symbols = sum(c in "#*$%&|<>" for c in text)
        expected = (len(tokens), len("".join(tokens)), symbols, doubled, len(triple), len(wide), longest)
        assert tuple(found[i])[1:8] == expected, text


def test_quality_rules_judge_by_words_repeats_and_coverage(spark):
    columns = "n_words long, n_repeat_words long, n_covered_words long, longest_repeat long"
    report = [(49, 0, 0, 0), (50, 25, 15, 15), (50, 26, 0, 0), (100, 0, 31, 9), (10_000, 0, 900, 201)]
    judged = repetition.judge(spark.createDataFrame(report, columns)).select("base_failed", "kept").collect()
    assert [tuple(r) for r in judged] == [(True, False), (False, True), (True, False), (False, False), (False, False)]


def test_repeated_passages_go_everywhere(docs, data):
    size, places = 35, Counter()
    tokens = [WORD.findall(t or "") for _, t, *_ in data]
    for t in tokens:
        places.update(tuple(t[p : p + size]) for p in range(len(t) - size + 1))
    expected = Counter()
    for (i, *_), t in zip(data, tokens):
        gone = {k for p in range(len(t) - size + 1) if places[tuple(t[p : p + size])] > 1 for k in range(p, p + size)}
        expected[i, " ".join(w for k, w in enumerate(t) if k not in gone), len(t), len(gone)] += 1
    assert Counter(map(tuple, substring_dedup.drop_repeated_passages(docs).collect())) == expected
    assert sum(r[3] for r in expected) > 500


def test_repeated_passages_with_frequent_minimisers(docs, data, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MOST_WINDOWS", 20)
    test_repeated_passages_go_everywhere(docs, data)


def test_a_passage_in_many_texts_is_spread_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MOST_WINDOWS", 500)
    rng = random.Random(3)
    shared = sentence(rng, 34)
    texts = spark.createDataFrame([(f"{sentence(rng, 20)} {shared} {sentence(rng, 20)}",) for _ in range(400)], "text string")
    frequent = substring_dedup._frequent_cells(texts, 35, 8)
    windows = Counter()
    for bucket, numbers, strings in substring_dedup._packed(texts, 35, 8, frequent).collect():
        numbers = np.frombuffer(zstandard.decompress(numbers), np.int64)
        if strings is None:
            windows[bucket] += len(numbers) // 3
            continue
        strings, at = zstandard.decompress(strings), 0
        for length in numbers[len(numbers) // 2 :].tolist():
            windows[bucket] += len(strings[at : at + length].split()) - 34
            at += length
    assert sum(windows.values()) > 15_000
    assert max(windows.values()) < 1.5 * sum(windows.values()) / 8


def test_later_line_passages_go(docs, data):
    order = sorted({r[:2] for r in data}, key=lambda r: r[0])
    seen, expected = set(), {}
    for i, text in order:
        lines = (text or "").split("\n")
        filled = [k for k, x in enumerate(lines) if WORD.search(x)]
        trimmed = [lines[k].strip(" \t\n\x0b\x0c\r") for k in filled]
        gone = set()
        for p in range(len(filled) - 2):
            window = tuple(trimmed[p : p + 3])
            gone |= {filled[k] for k in range(p, p + 3)} if window in seen else set()
            seen.add(window)
        expected[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(filled), len(gone))
    found = line_dedup.drop_repeated_lines(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in data)
    for r in found:
        assert tuple(r)[1:4] == expected[r.doc_id]
        assert r.row.kept == r.row.id == "clash"
    assert sum(e[2] for e in expected.values()) > 20


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.exact_copies,
        lambda d: packing.pack_documents(d, tokenizer_file()),
        mixing.mix_sources,
        repetition.repetition_report,
        substring_dedup.drop_repeated_passages,
        line_dedup.drop_repeated_lines,
    ],
)
def test_empty_table_and_null_ids(spark, operator):
    assert operator(frame(spark, [])).count() == 0
    odd = frame(spark, [(None, "a b c", None, None, "", "", 0, ""), (None, None, None, None, None, None, None, None)])
    assert operator(odd).where("doc_id IS NULL").count() == 2


def test_empty_token_store(spark, tmp_path):
    token_store.write_store(frame(spark, []), str(tmp_path / "store"), tokenizer_file())
    assert token_store.read_store(spark, str(tmp_path / "store")).count() == 0


def test_pasted_passages_fail_although_few_windows_repeat(spark):
    """Made-up texts of new words: one repeats a passage of 40 words, one a refrain of 13 words, one nothing."""
    rng = random.Random(8)

    def told(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    passage, refrain = told(40), told(13)
    texts = [told(300) + passage + told(200) + passage, refrain + told(60) + refrain + told(60), told(400)]
    report = repetition.repetition_report(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    judged = {r.doc_id: (r.base_failed, r.kept) for r in repetition.judge(report).collect()}
    assert judged == {0: (False, False), 1: (False, True), 2: (False, True)}
