"""Repair a table whose keys carry running salts that differ from copy to copy.

A running salt depends on all earlier keys of its range, so two copies of one
table store the same source row under different keys, and no reader can compute
either.  The repair gives every row the salt of its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.functions.keys import check_salt_width, salted_key, strip_prefix
from widecell.operators.scan import by_version
from widecell.sources import sink


def stored_keys(cells: DataFrame, salt_bytes: int) -> DataFrame:
    """Every key of a salted table once, with the ``source_key`` behind its salt and the ``new_key`` it should have."""
    check_salt_width(salt_bytes)
    keys = cells.select("row_key").distinct().withColumn("source_key", strip_prefix(F.col("row_key"), salt_bytes))
    return keys.withColumn("new_key", salted_key(F.col("source_key"), salt_bytes))


def merge_stored_rows(cells: DataFrame, salt_bytes: int) -> DataFrame:
    """The cells of a salted table with every source row under one key, the salt of its own CRC-32 and the source key.

    Cells that lie under several keys of a row, equal in family, qualifier, ``ts`` and type, become one; should their
    values differ, the largest stays.  Returns ``row_key, source_key``, the cell, and ``stored_keys``, the number of
    keys that the row lay under.
    """
    counts = stored_keys(cells, salt_bytes).groupBy("source_key").agg(F.count("*").alias("stored_keys"))
    stripped = cells.withColumn("row_key", strip_prefix(F.col("row_key"), salt_bytes))
    merged = by_version(stripped).groupBy("row_key", "family", "qualifier", "ts", "cell_type").agg(F.max("value").alias("value"))
    return merged.withColumnRenamed("row_key", "source_key").join(counts, "source_key").select(
        salted_key(F.col("source_key"), salt_bytes).alias("row_key"),
        "source_key", "family", "qualifier", "ts", "cell_type", "value", "stored_keys",
    )


def repair_table(cells: DataFrame, target: str, salt_bytes: int) -> DataFrame:
    """Write the repaired table to the new folder ``target/table`` and return it.

    ``target/replaced_keys`` lists the keys that no longer exist, with the ``new_key`` of each, so that caches and
    indexes which hold them can follow.
    """
    spark = cells.sparkSession
    sink.write_table(merge_stored_rows(cells, salt_bytes), f"{target}/table")
    stored_keys(cells, salt_bytes).filter("row_key <> new_key").write.parquet(f"{target}/replaced_keys")
    return spark.read.parquet(f"{target}/table")
