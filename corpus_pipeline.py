"""Prepare a table of documents for training, in five stages.

Low-quality documents go, then passages of lines that occurred before, then
all but one document of each group of near copies; the sources are mixed to
target weights, and what is left is tokenized and packed into training
sequences.  Every stage takes and returns the columns of ``documents``, except
the last, which returns packed pieces.  Stages are written as Parquet in
between, so a lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.llm import line_dedup, mixing, ngram_join, packing, repetition
from widecell.llm.queries import documents, tokenizer_file
from widecell.llm.spans import whole_rows
from widecell.session import new_work_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules on length and repetition; a null text does not."""
    return whole_rows(repetition.judge(repetition.repetition_report(docs)).where("kept"), docs, "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages of three lines that occurred before, and none of which nothing is left.

    ``n_chars`` follows the new text.  Documents that had no line with a word stay.
    """
    cleaned = line_dedup.drop_repeated_lines(docs).where("n_removed < n_lines OR n_lines = 0")
    return whole_rows(cleaned, docs, "text").withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, the one with the smallest id, of each group linked by 80 % equal five-word shingles.

    Rows are told apart by id and text, so this also holds where an id is missing, which counts as the largest, or
    shared.  Rows that repeat both become one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("mark"))
    groups = ngram_join.similar_documents(docs.select(key.alias("key"), "text"), shingle=5, percent=80, id_column="key")
    stay = groups.where(F.col("key") == F.col("component_id")).groupBy("key").agg(F.count("*").alias("n"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"))
    kept = rows.join(stay.hint("shuffle_hash"), F.col("row_key") == F.col("key"))
    # Only rows that repeat a key need a second look at their texts.
    repeated = kept.where("n > 1").select("row.*").dropDuplicates(["doc_id", "text"])
    return kept.where("n = 1").select("row.*").unionByName(repeated)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the source mix takes it; rows that share an id are taken alike."""
    chosen = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("times").alias("times")).where("times > 0")
    rows = docs.select(F.struct("*").alias("row"))
    taken = rows.join(chosen.hint("shuffle_hash"), F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of at most 4096."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written and read again; returns the packed pieces."""
    docs = documents(spark, tables)
    folder = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
