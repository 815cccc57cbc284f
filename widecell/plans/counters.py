"""Daily totals of hourly counters, to keep them after the hourly cells expire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.model import MAX_TS
from widecell.operators import scan as S
from widecell.plans.sql import SCAN_CTES
from widecell.session import new_work_folder
from widecell.sources import tables as src

HOUR_MS, DAY_MS = 3_600_000, 86_400_000
YEAR_10000_MS = 253_402_300_800_000


def _signed_sql(column: str) -> str:
    """A signed big-endian 64-bit number from 8 bytes."""
    return f"(('0x' || hex({column}))::UHUGEINT::HUGEINT - CASE WHEN hex({column}) >= '8' THEN 18446744073709551616 ELSE 0 END)"


ROLL_UP_HOURLY_COUNTERS_SQL = SCAN_CTES + """,
hours AS (
  SELECT row_key, value, 9223372036854775807 - """ + _signed_sql("qualifier") + """ AS hour
  FROM newest WHERE family = 'ui' AND octet_length(qualifier) = 8)
SELECT row_key, DATE '1970-01-01' + (hour // 86400000)::INTEGER AS day,
       count(*) FILTER (octet_length(value) = 8) AS hours, count(*) FILTER (octet_length(value) <> 8) AS unreadable,
       coalesce(sum(CASE WHEN octet_length(value) = 8 THEN """ + _signed_sql("value") + """ END), 0)::DECIMAL(38,0) AS total
FROM hours WHERE hour >= 0 AND hour < 253402300800000 AND hour % 3600000 = 0 GROUP BY row_key, day
"""


def signed_long(data: Column) -> Column:
    """Eight bytes as a signed big-endian number; null for any other length."""
    return F.when(F.octet_length(data) == 8, F.conv(F.hex(data), 16, -10).cast("long"))


def daily_totals(cells: DataFrame, family: str = "ui") -> DataFrame:
    """Per ``row_key`` and UTC ``day``: the ``hours`` counted, the ``unreadable`` ones, and the ``total`` count.

    An hour column is named by 8 bytes, the largest long minus the hour in epoch milliseconds, so that the latest hour
    sorts first; other columns are ignored.  A count is 8 bytes, big-endian and signed.  Each column shows its newest
    live version, and an unreadable one is not replaced by an older one.
    """
    shown = S.default_scan(S.select_families(cells, [family]))
    # Hours are never negative, so the name read as a number is not either.
    name = signed_long(F.col("qualifier"))
    hours = shown.select("row_key", signed_long(F.col("value")).alias("n"), (F.lit(MAX_TS) - F.when(name >= 0, name)).alias("hour"))
    real = hours.filter((F.col("hour") < YEAR_10000_MS) & (F.col("hour") % HOUR_MS == 0))
    return real.groupBy("row_key", F.date_from_unix_date(F.expr(f"hour div {DAY_MS}").cast("int")).alias("day")).agg(
        F.count("n").alias("hours"),
        F.count_if(F.col("n").isNull()).alias("unreadable"),
        F.coalesce(F.sum(F.col("n").cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)").alias("total"),
    )


def roll_up_hourly_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Write the daily totals of the source's hourly counters as a table and read it back."""
    totals = daily_totals(src.source_cells(spark, tables))
    path = new_work_folder(spark, "daily-totals")
    totals.write.parquet(path)
    return spark.read.schema(totals.schema).parquet(path)
