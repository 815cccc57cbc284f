"""Bring a copy that has fallen behind back in line with its source, range by range.

Both sides first reduce every key range to a count and a digest.  Only ranges
whose digests differ are looked at again, row by row, and only rows that differ
send their cells to be compared.  The ranges that differ are written anew; all
others keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.model import PUT, VISIBLE_COLUMNS
from widecell.operators import ranges as R
from widecell.plans.verify import compare_columns
from widecell.session import checkpoint_root
from widecell.sources.range_table import RangeTable


def balanced_boundaries(cells: DataFrame, parts: int) -> list[bytes]:
    """The start keys of up to ``parts`` ranges that hold about equally many cells, but for the first, open one."""
    checkpoint_root(cells.sparkSession)
    counts = R.cumulative_counts(cells.groupBy("row_key").agg(F.count("*").alias("cells")))
    keys = R.quantile_boundaries(counts, parts).select("boundary_key").distinct().collect()
    return sorted(bytes(r.boundary_key) for r in keys)


def digests(cells: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` the number of cells and a digest of them that does not depend on their order."""
    marks = [F.xxhash64(F.lit(seed), *VISIBLE_COLUMNS).cast("decimal(38,0)") for seed in (1, 2)]
    return cells.groupBy(key).agg(F.struct(F.count("*"), *(F.sum(m) for m in marks)).alias("digest"))


def differing(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` whose cells differ between the two sides; only digests leave the tasks."""
    both = digests(expected, key).unionByName(digests(actual, key))
    return both.groupBy(key).agg(F.count("*").alias("sides"), F.min("digest").alias("low"), F.max("digest").alias("high")).filter(
        "sides = 1 OR low <> high"
    ).select(key)


def resync(expected: DataFrame, table: RangeTable) -> DataFrame:
    """Make ``table`` hold exactly the ``expected`` cells, one per column, and return the rows this changed.

    ``expected`` is read up to three times, so it should be stored.  Per changed ``row_key``: ``status`` (``missing``,
    ``extra`` or ``differs``), ``cells_put``, the columns that the table lacked or held otherwise, and
    ``cells_removed``, its columns that are not expected.
    """
    wanted = expected.select(*VISIBLE_COLUMNS, table.range_of().alias("range_id"))
    ranges = [r.range_id for r in differing(wanted, table.read(), "range_id").collect()]

    wanted, held = wanted.filter(F.col("range_id").isin(ranges)), table.read(ranges)
    rows = differing(wanted, held, "row_key").checkpoint()
    columns = compare_columns(wanted.join(rows, "row_key", "left_semi"), held.join(rows, "row_key", "left_semi"))
    same = (F.col("e_ts") == F.col("a_ts")) & (F.col("e_value") == F.col("a_value"))
    changed = (
        columns.groupBy("row_key")
        .agg(
            F.sum("a_n").alias("held"),
            F.sum("e_n").alias("wanted"),
            F.count_if((F.col("e_n") > 0) & ~F.coalesce(same, F.lit(False))).alias("cells_put"),
            F.count_if(F.col("e_n") == 0).alias("cells_removed"),
        )
        .select(
            "row_key",
            F.when(F.col("held") == 0, "missing").when(F.col("wanted") == 0, "extra").otherwise("differs").alias("status"),
            "cells_put",
            "cells_removed",
        )
        .checkpoint()
    )
    if ranges:
        cells = wanted.withColumn("cell_type", F.lit(PUT)).withColumn("seq", F.lit(0).cast("bigint"))
        table.replace(cells, ranges)
    return changed
