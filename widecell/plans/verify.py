"""Compare a copy with its destination: per-row status, checksums and the changes to sync.

Expected is what the standard copy writes; actual is the destination's
default scan over the same destination families.  Both sides are unioned
with a side tag and grouped once, so no join of the two large sides is
needed and a hot row is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.model import COLUMN_KEY, VISIBLE_COLUMNS
from widecell.operators import scan as S
from widecell.plans.copy import STANDARD_FAMILIES, STANDARD_SPEC, plan_copy
from widecell.plans.reports import checksums_of
from widecell.plans.sql import EXPECTED_AND_ACTUAL
from widecell.sources import tables as src


def expected_cells(spark: SparkSession, tables: str) -> DataFrame:
    return plan_copy(src.source_cells(spark, tables), STANDARD_SPEC).select(*VISIBLE_COLUMNS)


def actual_cells(spark: SparkSession, tables: str) -> DataFrame:
    dest = S.select_families(src.dest_cells(spark, tables), [d for _, d in STANDARD_FAMILIES])
    return S.default_scan(dest)


def _sides(expected: DataFrame, actual: DataFrame) -> DataFrame:
    return expected.select(*VISIBLE_COLUMNS, F.lit(True).alias("_expected")).unionByName(
        actual.select(*VISIBLE_COLUMNS, F.lit(False).alias("_expected"))
    )


def compare_columns(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Per column ``(row_key, family, qualifier)``: each side's ``ts`` and ``value`` (null when absent).

    Each side holds at most one cell per column (a newest-version scan).
    """
    e, a = F.col("_expected"), ~F.col("_expected")
    return _sides(expected, actual).groupBy(*COLUMN_KEY).agg(
        F.max(F.when(e, F.col("ts"))).alias("e_ts"),
        F.max(F.when(e, F.col("value"))).alias("e_value"),
        F.count_if(e).alias("e_n"),
        F.max(F.when(a, F.col("ts"))).alias("a_ts"),
        F.max(F.when(a, F.col("value"))).alias("a_value"),
        F.count_if(a).alias("a_n"),
    )


VERIFY_COPY_SQL = EXPECTED_AND_ACTUAL + """,
keys AS (SELECT row_key FROM copied UNION SELECT row_key FROM actual),
e AS (SELECT row_key, count(*) AS n FROM copied GROUP BY row_key),
a AS (SELECT row_key, count(*) AS n FROM actual GROUP BY row_key),
m AS (SELECT c.row_key, count(*) AS n FROM copied c JOIN actual x
        ON c.row_key = x.row_key AND c.family = x.family AND c.qualifier = x.qualifier
       AND c.ts = x.ts AND c.value = x.value GROUP BY c.row_key)
SELECT k.row_key,
       CASE WHEN a.n IS NULL THEN 'missing' WHEN e.n IS NULL THEN 'extra'
            WHEN e.n = a.n AND m.n = e.n THEN 'ok' ELSE 'differs' END AS status,
       coalesce(e.n, 0) AS expected_cells, coalesce(a.n, 0) AS actual_cells
FROM keys k LEFT JOIN e USING (row_key) LEFT JOIN a USING (row_key) LEFT JOIN m USING (row_key)
"""


def verify_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Per row key on either side: status ``ok``/``differs``/``missing``/``extra`` and both cell counts."""
    columns = compare_columns(expected, actual)
    same = (F.col("e_n") > 0) & (F.col("a_n") > 0) & (F.col("e_ts") == F.col("a_ts")) & (F.col("e_value") == F.col("a_value"))
    per_row = columns.groupBy("row_key").agg(
        F.sum("e_n").alias("expected_cells"), F.sum("a_n").alias("actual_cells"), F.count_if(same).alias("_same")
    )
    status = (
        F.when(F.col("actual_cells") == 0, F.lit("missing"))
        .when(F.col("expected_cells") == 0, F.lit("extra"))
        .when((F.col("_same") == F.col("expected_cells")) & (F.col("_same") == F.col("actual_cells")), F.lit("ok"))
        .otherwise(F.lit("differs"))
    )
    return per_row.select("row_key", status.alias("status"), "expected_cells", "actual_cells")


def verify_copy(spark: SparkSession, tables: str) -> DataFrame:
    """Row-by-row comparison of what the standard copy should write with what the destination shows."""
    return verify_rows(expected_cells(spark, tables), actual_cells(spark, tables))


def compare_checksums(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows whose (cells, digest) differ between the sides, or that one side lacks."""
    e = checksums_of(expected).withColumn("_expected", F.lit(True))
    a = checksums_of(actual).withColumn("_expected", F.lit(False))
    both = e.unionByName(a).groupBy("row_key").agg(
        F.max(F.when(F.col("_expected"), F.col("cells"))).alias("expected_cells"),
        F.max(F.when(F.col("_expected"), F.col("digest"))).alias("expected_digest"),
        F.max(F.when(~F.col("_expected"), F.col("cells"))).alias("actual_cells"),
        F.max(F.when(~F.col("_expected"), F.col("digest"))).alias("actual_digest"),
    )
    agree = F.col("expected_cells").eqNullSafe(F.col("actual_cells")) & F.col("expected_digest").eqNullSafe(
        F.col("actual_digest")
    )
    return both.filter(~agree)


def compare_row_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that disagree between the copy and the destination, judged by per-row checksums only."""
    return compare_checksums(expected_cells(spark, tables), actual_cells(spark, tables))


SYNC_TABLE_DIFF_SQL = EXPECTED_AND_ACTUAL + """
SELECT coalesce(c.row_key, x.row_key) AS row_key, coalesce(c.family, x.family) AS family,
       coalesce(c.qualifier, x.qualifier) AS qualifier,
       CASE WHEN c.row_key IS NULL THEN 'delete' ELSE 'put' END AS action,
       c.ts AS ts, c.value AS value
FROM copied c FULL OUTER JOIN actual x
  ON c.row_key = x.row_key AND c.family = x.family AND c.qualifier = x.qualifier
WHERE c.row_key IS NULL OR x.row_key IS NULL OR c.ts <> x.ts OR c.value <> x.value
"""


def sync_changes(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Column-level changes that make ``actual`` equal ``expected``: puts and deletes."""
    columns = compare_columns(expected, actual)
    has_e, has_a = F.col("e_n") > 0, F.col("a_n") > 0
    differs = ~has_a | ~has_e | (F.col("e_ts") != F.col("a_ts")) | (F.col("e_value") != F.col("a_value"))
    return columns.filter(differs).select(
        *COLUMN_KEY,
        F.when(has_e, F.lit("put")).otherwise(F.lit("delete")).alias("action"),
        F.col("e_ts").alias("ts"),
        F.col("e_value").alias("value"),
    )


def sync_table_diff(spark: SparkSession, tables: str) -> DataFrame:
    """The puts and deletes that bring the destination in line with the standard copy."""
    return sync_changes(expected_cells(spark, tables), actual_cells(spark, tables))
