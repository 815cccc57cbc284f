"""Cross-parsing against plain substring search, and held-out accuracy."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpus import frame, rows, sentence
from widecell.llm import language_id, words
from widecell.llm.queries import document_languages


def test_phrases_are_greedy_longest_matches():
    rng = random.Random(2)
    known = [rng.randrange(1, 5) for _ in range(200)]
    table = language_id._parser(language_id.suffix_automaton(known, 6))
    model = language_id.LanguageModel(["x"], np.arange(0x110000).clip(0, 5).astype(np.uint8), 6, [table], [1.0])
    text = "".join(chr(rng.randrange(2, 6)) for _ in range(400))
    counts, _ = language_id.phrases(model, *words.buffer(pa.array([text, None, text[:3]])))
    spelled = "".join(map(chr, known))
    at, expected = 0, 0
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at : at + n + 1] in spelled:
            n += 1
        at, expected = at + n, expected + 1
    assert counts[0, 0] == expected and counts[1, 0] == 0


def test_odd_texts(spark):
    docs = frame(spark, rows())
    model = language_id.train(docs)
    assert model.languages == ["xx", "yy"]
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert len(found) == docs.select("doc_id").distinct().count()
    for row in docs.collect():
        letters = any(c.isalpha() for c in row.text or "")
        assert (found[row.doc_id].lang_pred == "und") == (not letters)
        assert 0 <= found[row.doc_id].score <= 1
    nothing = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_a_label_with_next_to_no_text_wins_nothing(spark):
    rng = random.Random(5)
    texts = {name: [" ".join(rng.choices(known, k=60)) for _ in range(40)] for name, known in (
        ("xx", sentence(rng, 300).split()), ("yy", sentence(rng, 300).split()))}
    learned = [(name, text) for name, some in texts.items() for text in some[:30]]
    for stray in ("12 34", "ka"):
        labelled = spark.createDataFrame([*learned, ("aa", stray)], "lang string, text string")
        held_out = spark.createDataFrame([(n, t) for n, some in texts.items() for t in some[30:]], "doc_id string, text string")
        found = language_id.identify(held_out, language_id.train(labelled)).collect()
        assert len(found) == 20 and all(r.lang_pred == r.doc_id for r in found)


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = document_languages(spark, folder).where("held_out").join(labels, "doc_id").where("lang IS NOT NULL")
    assert held_out.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
