import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import WORD
from widecell.llm import words

TEXTS = st.lists(st.none() | st.text(alphabet="ab é\n\t日 ", max_size=30), max_size=8)


@given(TEXTS)
@settings(max_examples=150, deadline=None)
def test_words_and_lines_are_those_of_each_text(texts):
    data, bounds = words.buffer(pa.array(texts, pa.string()))
    raw = data.tobytes()
    for split, expected in (
        (words.split_words, lambda t: WORD.findall(t)),
        (words.split_lines, lambda t: t.split("\n")),
    ):
        found = split(data, bounds)
        spans = [raw[a:b].decode() for a, b in zip(found.starts, found.ends)]
        got = [spans[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
        assert got == [expected(t or "") for t in texts]


@given(TEXTS, st.integers(1, 5))
@settings(max_examples=100, deadline=None)
def test_hashes_agree_exactly_when_contents_do(texts, size):
    found = words.split_words(*words.buffer(pa.array(texts, pa.string())))
    raw = found.data.tobytes()
    spelled = [raw[a:b] for a, b in zip(found.starts, found.ends)]
    hashes = found.hashes()
    assert len(set(hashes.tolist())) == len(set(spelled))
    windows = [tuple(spelled[i : i + size]) for i in range(len(spelled) - size + 1)]
    hashed = words.window_hashes(hashes, size)
    assert len(hashed) == len(windows)
    assert len(set(zip(windows, hashed.tolist()))) == len(set(windows)) == len(set(hashed.tolist()))
    begin = np.arange(len(windows))
    assert len(set(words.sequence_hashes(hashes, begin, begin + size).tolist())) == len(set(windows))


def test_very_long_spans_and_sliced_columns():
    column = pa.array(["skip", "x" * 400_000 + " y", None, "y"]).slice(1)
    found = words.split_words(*words.buffer(column))
    hashes = found.hashes()
    assert found.counts().tolist() == [2, 0, 1]
    assert hashes[1] == hashes[2] != hashes[0]


def test_slices_keep_every_row_and_respect_the_limit():
    batch = words.batch(text=pa.array(["a" * 10, "b" * 50, None, "c", "d" * 9]), n=[0, 1, 2, 3, 4])
    parts = list(words.slices(iter([batch]), "text", 20))
    assert [p.column("n").to_pylist() for p in parts] == [[0], [1], [2, 3, 4]]
