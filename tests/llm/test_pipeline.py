"""The corpus pipeline on small made-up documents and on stored ones."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.corpus import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, times string, id string, row string"


def made(spark):
    rng = random.Random(4)
    texts = ["\n".join(sentence(rng, 30) for _ in range(5)) for _ in range(12)]
    texts += [texts[0], texts[1].replace(" ", "  ", 2), "\n".join(texts[2].split("\n")[:4] + [sentence(rng, 60)])]
    texts += [None, "", "short", "again " * 80, texts[3][:-9] + " other end"]
    data = [(i, t, None, ["a", None, "b"][i % 3], 0, "clash", "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*data, data[4]], SCHEMA)


def test_stages_keep_clean_documents_once_with_their_columns(spark, tmp_path):
    docs = made(spark)
    counts = []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        stage(spark, docs, "").write.parquet(path)
        found = spark.read.parquet(path)
        if name != "packing":
            assert found.columns == docs.columns
            counts.append(sorted(r.doc_id for r in found.collect()))
        docs = found
    clean = list(range(12))
    assert counts[0] == sorted([*clean, 4, 12, 13, 14, 19])
    # Line dedup empties exact copies and leaves what is new in the others.
    assert 12 not in counts[1] and 14 in counts[1]
    assert set(clean) <= set(counts[2]) and len(set(counts[2])) == len(counts[2])
    assert set(counts[3]) <= set(counts[2])
    assert docs.where("length > 0").count() == docs.count() > 0


def test_one_near_copy_stays_without_ids_and_with_a_shared_id(spark):
    rng = random.Random(6)
    base = [sentence(rng, 80) for _ in range(3)]
    texts = [(i, f"{text} {end}") for i, text in zip((None, 7, 8), base) for end in ("one", "two", "three")]
    texts += [(5, f"{base[0]} four"), (7, sentence(rng, 80))]
    docs = spark.createDataFrame([(i, t, None, None, 0, None, None, None) for i, t in texts], SCHEMA)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(i for i, _ in kept) == [5, 7, 7, 8]
    assert {texts[-2], texts[-1]} <= set(kept)


def test_no_documents_and_rows_of_nulls(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    nulls = spark.createDataFrame([(None,) * 8, (None,) * 8], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, "").count() == 0
        assert stage(spark, nulls, "").count() <= 2 * 2


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_run_over_stored_documents(spark, data_dir, scale):
    pieces = corpus_pipeline.run(spark, os.path.join(data_dir, scale))
    assert pieces.where("sequence_id IS NULL OR length < 1").count() == 0 < pieces.count()
