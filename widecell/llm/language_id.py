"""Language identification by cross-parsing entropy.

For every language a suffix automaton is built from labelled text.  A text is
parsed against each automaton: the longest piece that occurs in the labelled
text is one phrase, and the next phrase starts after it.  Text in the same
language falls into few long phrases.  The number of phrases times the
logarithm of the labelled text's length estimates the cross-entropy, and the
language with the least wins.  A letter that the labelled text lacks costs as
much as a phrase of the longest labelled text, so a language with next to no
text does not win by its cheap phrases.

Only letters count: they are folded to lower case, and everything between them
is one separator.  Texts are parsed in stretches of ``STRETCH`` letters, many
at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm import words

LETTERS_PER_LANGUAGE = 40_000
SAMPLE_TEXTS = 100
SAMPLE_CHARACTERS = 2_000
STRETCH = 512
UNKNOWN = "und"

_PADDING, _SEPARATOR, _RARE = 0, 1, 2
_ALPHABET = 250
_NEW_PHRASE = 1 << 30


@dataclass
class LanguageModel:
    """Languages in code point order, the letter codes, and per language its automaton and entropy factor."""

    languages: list[str]
    codes: np.ndarray
    width: int
    automata: list[np.ndarray]
    factors: list[float]


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions of the smallest automaton that accepts every substring of ``codes``; -1 where none leads on."""
    none = [-1] * width
    follow, link, length, last = [none[:]], [-1], [0], 0
    for code in codes:
        state = len(follow)
        follow.append(none[:])
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, state
        while at >= 0 and follow[at][code] < 0:
            follow[at][code] = state
            at = link[at]
        if at < 0:
            continue
        target = follow[at][code]
        if length[target] > length[at] + 1:
            clone = len(follow)
            follow.append(follow[target][:])
            length.append(length[at] + 1)
            link.append(link[target])
            link[target] = clone
            while at >= 0 and follow[at][code] == target:
                follow[at][code] = clone
                at = link[at]
            target = clone
        link[state] = target
    return np.array(follow, np.int32)


def _parser(transitions: np.ndarray) -> np.ndarray:
    """The automaton as one flat table of row positions that restarts by itself and flags each new phrase.

    One row more is the state between phrases, where a text begins and where a letter unknown to the automaton leads.
    """
    between, width = transitions.shape
    fresh = np.where(transitions[0] >= 0, transitions[0], between) * width | _NEW_PHRASE
    table = np.vstack([np.where(transitions >= 0, transitions * width, fresh), fresh])
    table[:, _PADDING] = np.arange(between + 1) * width
    return table.astype(np.int32).ravel()


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Build a model from labelled texts; rows without a label or text are ignored.

    Of each language, the first ``SAMPLE_CHARACTERS`` of up to ``SAMPLE_TEXTS`` different texts are used, and of
    these at most ``LETTERS_PER_LANGUAGE`` letters.  The sample is bounded, so the driver builds the automata.
    """
    rows = labelled.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(label_column).alias("label"),
        F.substring(text_column, 1, SAMPLE_CHARACTERS).alias("text"),
        F.xxhash64(text_column).alias("draw"),
    )
    # Copies of one text fall into one group, so they cannot fill the sample.
    sample = rows.groupBy("label", F.pmod("draw", F.lit(SAMPLE_TEXTS)).alias("group")).agg(
        F.min_by("text", "draw").alias("text")
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect()):
        texts.setdefault(row.label, []).append(row.text.lower())
    common = Counter(c for parts in texts.values() for t in parts for c in t if c.isalpha()).most_common(_ALPHABET)
    codes = np.full(0x110000, _SEPARATOR, np.uint8)
    alphabet = {c: i for i, (c, _) in enumerate(common, _RARE + 1)}
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            codes[point] = alphabet.get(char.lower()[0], _RARE)
    model = LanguageModel(sorted(texts), codes, _RARE + 1 + len(common), [], [])
    for language in model.languages:
        joined = _letters(codes, " ".join(texts[language]))[:LETTERS_PER_LANGUAGE]
        model.automata.append(_parser(suffix_automaton(joined.tolist(), model.width)))
        model.factors.append(math.log2(len(joined) + 2))
    return model


def _letters(codes: np.ndarray, text: str) -> np.ndarray:
    found = codes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    return found[np.append(True, (found[1:] != _SEPARATOR) | (found[:-1] != _SEPARATOR))] if len(found) else found


def unseen_letters(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Letters per text that a language's labelled text lacks; each is a phrase of its own."""
    points = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[bounds]
    found = model.codes[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    counts = np.zeros((len(bounds) - 1, len(model.languages)), np.int64)
    for i, table in enumerate(model.automata):
        lacks = table[: model.width] == (len(table) - model.width | _NEW_PHRASE)
        lacks[: _SEPARATOR + 1] = False
        counts[:, i] = np.diff(np.concatenate([[0], np.cumsum(lacks[found])])[points])
    return counts


def phrases(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases per text and language, and the letters of each text."""
    points = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[bounds]
    found = model.codes[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    kept = np.ones(len(found), dtype=bool)
    kept[1:] = (found[1:] != _SEPARATOR) | (found[:-1] != _SEPARATOR)
    places = np.concatenate([[0], np.cumsum(kept)])[points]
    letters = np.diff(np.concatenate([[0], np.cumsum(found > _SEPARATOR)])[points])
    found = found[kept]
    # Stretches of all texts side by side, one column each.
    sizes = np.diff(places)
    pieces = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = places[text] + number * STRETCH
    end = np.minimum(begin + STRETCH, places[text + 1])
    counts = np.zeros((len(sizes), len(model.languages)), np.int64)
    if not len(text):
        return counts, letters
    padded = np.append(found, np.zeros(STRETCH, np.uint8))
    grid = padded[np.arange(STRETCH)[:, None] + begin[None, :]].astype(np.int32)
    grid[np.arange(STRETCH)[:, None] >= (end - begin)[None, :]] = _PADDING
    for i, table in enumerate(model.automata):
        state = np.full(len(text), len(table) - model.width, np.int32)
        total = np.zeros(len(text), np.int32)
        for row in grid:
            step = table.take(state + row)
            total += step >> 30
            state = step & (_NEW_PHRASE - 1)
        counts[:, i] = np.bincount(text, weights=total, minlength=len(sizes))
    return counts, letters


def identify(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id, ``lang_pred`` and ``score``, which is 0 when the two best languages fit
    equally well and nears 1 the better the best one fits.  A text that is null or has no letter is ``und`` with
    score 0, and so is every text if the model knows no language.  Ties take the first language in code point order.
    Only the text is used; repeated rows get equal predictions, and an empty table gives no row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in words.slices(batches, "text"):
            data, bounds = words.buffer(batch.column("text"))
            counts, letters = phrases(model, data, bounds)
            known = (letters > 0) & bool(model.languages)
            best, score = np.full(len(letters), len(names) - 1), np.zeros(len(letters))
            if model.languages:
                factors = np.array(model.factors)
                entropy = counts * factors
                if factors.min() < factors.max():
                    entropy += unseen_letters(model, data, bounds) * (factors.max() - factors)
                best = np.where(known, entropy.argmin(axis=1), best)
                first, second = np.sort(np.column_stack([entropy, np.full(len(letters), np.inf)]), axis=1)[:, :2].T
                score[known] = 1 - first[known] / second[known]
            yield words.batch(id=batch.column("id"), lang_pred=pa.array(names[best], pa.string()), score=score)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
