"""Read the stored tables with explicit schemas, and split off malformed cells.

A table lives in a folder (or a single Parquet file) named after it under a
base location: ``{base}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widecell.model import (
    CELL_COLUMNS,
    CELL_SCHEMA,
    CELL_TYPES,
    COPY_SPEC_SCHEMA,
    EDIT_ARRIVAL_SCHEMA,
    EDIT_LOG_SCHEMA,
    FAMILY_SCHEMA,
    MAX_TS,
    REGION_SCHEMA,
)


class SchemaMismatch(ValueError):
    """A stored table does not have the columns and types it must have."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, expected: T.DataType) -> bool:
    if stored == expected:
        return True
    # Parquet has one timestamp type for both zone conventions.
    timestamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(stored, timestamps) and isinstance(expected, timestamps)


def check_schema(stored: T.StructType, expected: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every expected column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _same_type(have[f.name], f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet with an explicit schema after checking the stored one.

    Only the file footers are read for the check; the scan itself uses the
    given schema, so no inference pass runs over the data.
    """
    check_schema(spark.read.parquet(path).schema, schema, what or path)
    return spark.read.schema(schema).parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """A raw cell dump with the cell schema; malformed rows included."""
    return read_with_schema(spark, path, CELL_SCHEMA, "cells")


def read_edit_log(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, EDIT_LOG_SCHEMA, "edit log")


def read_edit_arrivals(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, EDIT_ARRIVAL_SCHEMA, "edit arrivals")


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, REGION_SCHEMA, "region catalog")


def read_families(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, FAMILY_SCHEMA, "family catalog")


def read_copy_specs(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, COPY_SPEC_SCHEMA, "copy requests")


def invalid_reason() -> Column:
    """The first rule a cell breaks, or null for a well-formed cell.

    Rules, in order: a non-empty key, a non-empty family, a version in
    ``[0, 2^63 - 1)``, one of the four cell types exactly, a non-null value.
    """
    return (
        F.when(F.col("row_key").isNull() | (F.length("row_key") == 0), F.lit("empty_key"))
        .when(F.col("family").isNull() | (F.length("family") == 0), F.lit("no_family"))
        .when(F.col("ts").isNull() | (F.col("ts") < 0) | (F.col("ts") >= F.lit(MAX_TS)), F.lit("bad_ts"))
        .when(F.col("cell_type").isNull() | ~F.col("cell_type").isin(*CELL_TYPES), F.lit("bad_type"))
        .when(F.col("value").isNull(), F.lit("no_value"))
    )


def is_valid() -> Column:
    """True exactly for well-formed cells; written so Parquet can use it as a pushed filter."""
    return (
        F.col("row_key").isNotNull()
        & (F.length("row_key") > 0)
        & F.col("family").isNotNull()
        & (F.length("family") > 0)
        & F.col("ts").isNotNull()
        & (F.col("ts") >= 0)
        & (F.col("ts") < F.lit(MAX_TS))
        & F.col("cell_type").isin(*CELL_TYPES)
        & F.col("value").isNotNull()
    )


def valid_cells(cells: DataFrame) -> DataFrame:
    """Keep the well-formed cells, unchanged; repeated rows stay repeated."""
    return cells.filter(is_valid())


def quarantined_cells(cells: DataFrame) -> DataFrame:
    """The malformed cells with all their columns and the first rule each breaks."""
    return cells.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())


def load_valid_cells(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Read a cell dump, writing its malformed rows to ``quarantine_path`` if given.

    The quarantine write is a separate narrow job over the same files: only
    the rows failing :func:`is_valid` are kept, so its output is tiny.
    """
    cells = read_cells(spark, path)
    if quarantine_path is not None:
        quarantined_cells(cells).write.mode("errorifexists").parquet(quarantine_path)
    return valid_cells(cells).select(*CELL_COLUMNS)


def source_cells(spark: SparkSession, base: str) -> DataFrame:
    """The valid cells of ``source_cells``."""
    return valid_cells(read_cells(spark, table_path(base, "source_cells")))


def dest_cells(spark: SparkSession, base: str) -> DataFrame:
    """The valid cells of ``dest_cells``."""
    return valid_cells(read_cells(spark, table_path(base, "dest_cells")))


def open_regions(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The OPEN regions of one table in the region catalog."""
    regions = read_regions(spark, table_path(base, "table_regions"))
    return regions.filter((F.col("table_name") == table) & (F.col("state") == "OPEN"))
