"""Write documents in random order as shards of equal row counts, by a two-pass external shuffle.

The first pass scatters the rows by a seeded hash into buckets that fit a
task's memory.  The second shuffles a bucket at a time as an array (Spark's
``shuffle`` is a Fisher-Yates shuffle) and writes it.  The buckets laid end to
end are one random order of all rows, and the shards are equal cuts of it.
Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.llm.spans import rest_of_row

BUCKET_BYTES = 32 << 20


def row_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a text, none for null, and 16 for the rest of its row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def shuffled_rows(
    docs: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Deal all rows to ``shards`` in random order: ``text``, ``row`` (the other columns), ``shard`` and ``slot``.

    The ``slot`` counts the rows of a shard from 0 without gaps.  Row counts of shards differ by one at most; with
    fewer rows than shards some shards stay empty, and an empty table gives no row.  Ids and texts may be null or
    repeated.  Seed, rows and ``bucket_bytes`` alone decide the order, save among rows equal in both id and text.

    Such rows share a bucket.  If they swell it beyond four times ``bucket_bytes``, a window, which spills, cuts it
    into blocks of that size, and each block is shuffled by itself.
    """
    total = docs.agg(F.count("*").alias("rows"), F.sum(row_bytes(F.col(text_column))).alias("bytes")).first()
    buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    draw = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    bucket = F.pmod(F.xxhash64(draw), F.lit(buckets)).cast("int").alias("bucket")

    counts = docs.groupBy(bucket).agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    rows = docs.select(F.col(text_column).alias("text"), rest_of_row(docs, text_column), draw.alias("draw"), bucket)
    # A partition is one bucket, and Spark adds its number to the seed: a task that runs again draws the same order.
    scattered = rows.repartitionById(buckets, "bucket")
    in_order = Window.partitionBy("bucket").orderBy("draw")
    held_before = F.sum(row_bytes("text")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    blocks = (
        scattered.select(
            "bucket", F.struct("text", "row").alias("one"), F.row_number().over(in_order).alias("number"),
            F.floor(held_before / (4 * bucket_bytes)).alias("block"),
        )
        .groupBy("bucket", "block")
        .agg(F.min("number").alias("number"), F.collect_list("one").alias("held"))
    )
    # Both sides are dealt by bucket number, so the texts stay where they are.
    shuffled = blocks.join(firsts.repartitionById(buckets, "bucket").hint("shuffle_hash"), "bucket").select(
        (F.col("first") + F.col("number") - 1).alias("begin"), F.posexplode(F.shuffle("held", seed)).alias("at", "one")
    )
    rows_in_all = max(1, total["rows"])
    dealt = shuffled.select("one.*", (F.col("begin") + F.col("at")).alias("place"))
    dealt = dealt.withColumn("shard", F.expr(f"place * {shards} div {rows_in_all}"))
    # A shard opens at the first place that this division gives to it.
    opening = F.expr(f"(shard * {rows_in_all} + {shards - 1}) div {shards}")
    return dealt.select("text", "row", F.col("shard").cast("int").alias("shard"), (F.col("place") - opening).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, **options: object) -> DataFrame:
    """Write :func:`shuffled_rows` to a new folder, with a ``shard=<n>`` folder for each shard, and read them back."""
    rows = shuffled_rows(docs, shards, **options)
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    # A table without rows leaves no file to take the columns from.
    columns = T.StructType([f for f in rows.schema if f.name != "shard"] + [rows.schema["shard"]])
    return docs.sparkSession.read.schema(columns).parquet(path)


def shard_digests(stored: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Size, checksum and place of every stored document; a null text has no bytes."""
    return stored.select(
        F.col(f"row.`{id_column}`").alias(id_column),
        row_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
