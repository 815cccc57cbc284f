"""Turn columns of the wide table into a typed relational table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.functions.keys import key_lit
from widecell.model import DELETE_FAMILY
from widecell.operators import scan as S
from widecell.plans.sql import SCAN_CTES
from widecell.session import checkpoint_root, new_work_folder
from widecell.sources import sink
from widecell.sources import tables as src

ORDER_FAMILY = "tx"
# What a readable text of each order column looks like.
ORDER_COLUMNS = {
    "amount": r"\A[0-9]{1,10}([.][0-9]{1,2})?\z",
    "status": r"(?i)\A(PAID|OPEN|REFUNDED|CANCELLED)\z",
    "currency": r"(?s)\A.+\z",
    "order_ref": r"(?s)\A.+\z",
    "items": r"(?s)\A.+\z",
}

EXPORT_ORDERS_TABLE_SQL = SCAN_CTES + """,
texts AS (
  SELECT row_key, ts, TRY(decode(qualifier)) AS name,
         trim(TRY(decode(value)), chr(32) || chr(9) || chr(10) || chr(13)) AS text
  FROM newest WHERE family = 'tx'),
parsed AS (
  SELECT row_key, ts, name, CASE
    WHEN name = 'amount' THEN CASE WHEN regexp_full_match(text, '[0-9]{1,10}([.][0-9]{1,2})?') THEN text END
    WHEN name = 'status' THEN CASE WHEN upper(text) IN ('PAID', 'OPEN', 'REFUNDED', 'CANCELLED') THEN upper(text) END
    ELSE nullif(text, '') END AS good
  FROM texts WHERE name IN ('amount', 'status', 'currency', 'order_ref', 'items'))
SELECT row_key, CAST(max(good) FILTER (name = 'amount') AS DECIMAL(12, 2)) AS amount,
       max(good) FILTER (name = 'status') AS status, max(good) FILTER (name = 'currency') AS currency,
       max(good) FILTER (name = 'order_ref') AS order_ref, max(good) FILTER (name = 'items') AS items,
       count(*) - count(good) AS unreadable, max(ts) AS last_ts
FROM parsed GROUP BY row_key
"""


def order_cells(cells: DataFrame) -> DataFrame:
    """The newest live cell of every order column, with its ``name`` and its ``text``, null where it is unreadable.

    A value is read as UTF-8 without the spaces, tabs and line breaks around it.
    """
    wanted = F.col("qualifier").isin(*[key_lit(name) for name in ORDER_COLUMNS])
    # Family markers have no qualifier but hide cells of every column.
    scoped = S.select_families(cells, [ORDER_FAMILY]).filter(wanted | (F.col("cell_type") == DELETE_FAMILY))
    named = S.default_scan(scoped).filter(wanted).withColumn("name", F.col("qualifier").cast("string"))
    raw = F.col("value").cast("string")
    named = named.withColumn("text", F.when(F.is_valid_utf8(raw), F.btrim(raw, F.lit(" \t\r\n"))))
    readable = F.lit(False)
    for name, pattern in ORDER_COLUMNS.items():
        readable = readable | ((F.col("name") == name) & F.col("text").rlike(pattern))
    return named.withColumn("text", F.when(readable, F.col("text")))


def orders_of(parsed: DataFrame) -> DataFrame:
    """One typed row per row key from the cells of :func:`order_cells`; unreadable and absent cells are null."""

    def text(name: str) -> F.Column:
        return F.max(F.when(F.col("name") == name, F.col("text")))

    return parsed.groupBy("row_key").agg(
        text("amount").cast("decimal(12,2)").alias("amount"),
        F.upper(text("status")).alias("status"),
        *[text(name).alias(name) for name in ("currency", "order_ref", "items")],
        F.count_if(F.col("text").isNull()).alias("unreadable"),
        F.max("ts").alias("last_ts"),
    )


def export_orders(cells: DataFrame, target: str, rejected: str) -> None:
    """Write the typed orders to the new folder ``target`` and the unreadable cells, with raw values, to ``rejected``."""
    checkpoint_root(cells.sparkSession)
    parsed = order_cells(cells).checkpoint()
    sink.write_table(parsed.filter("text IS NULL").select("row_key", "qualifier", "value"), rejected)
    sink.write_table(orders_of(parsed), target)


def export_orders_table(spark: SparkSession, tables: str) -> DataFrame:
    """The order columns of the source as a relational table, read back from the folder it is written to."""
    target = new_work_folder(spark, "orders")
    export_orders(src.source_cells(spark, tables), target, new_work_folder(spark, "orders-unreadable"))
    return spark.read.parquet(target)
