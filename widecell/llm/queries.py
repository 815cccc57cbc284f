"""The operators over the corpus tables ``documents`` and ``conversations`` of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    repetition,
    sharding,
    substring_dedup,
    token_store,
    vector_codes,
)
from widecell.session import new_work_folder


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of equal texts, and the one that stays."""
    return exact_dedup.exact_copies(documents(spark, tables))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labels; the other third is held out."""
    docs = documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near copies: links join documents that share 85 % of their four-word shingles."""
    return ngram_join.similar_documents(documents(spark, tables), shingle=4, percent=85)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 ids."""
    return packing.piece_digests(packing.pack_documents(documents(spark, tables), tokenizer_file()))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of 1.5 times all words takes from each document."""
    return mixing.mix_sources(documents(spark, tables)).drop("times")


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids as a store, and describe what is read back from it."""
    path = new_work_folder(spark, "tokens")
    token_store.write_store(documents(spark, tables), path, tokenizer_file())
    return token_store.stored_digests(token_store.read_store(spark, path))


def document_repetition(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return repetition.judge(repetition.repetition_report(documents(spark, tables))).drop("text", "row")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of 35 words that also stand elsewhere."""
    return substring_dedup.kept_digests(substring_dedup.drop_repeated_passages(documents(spark, tables)))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of three lines that occurred before."""
    return line_dedup.drop_repeated_lines(documents(spark, tables)).drop("row")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents in random order to forty shards, and describe what is read back from them."""
    stored = sharding.write_shards(documents(spark, tables), new_work_folder(spark, "shards"), shards=40)
    return sharding.shard_digests(stored)


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as four bytes, with its error and that of its label."""
    return vector_codes.code_digests(spark.read.parquet(f"{tables}/embeddings.parquet"))
