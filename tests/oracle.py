"""Compare Spark results with reference SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if hasattr(v, "asDict"):
        return ("d", tuple((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return ("d", tuple((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(tables: str, sql: str) -> list[tuple]:
    con = duck(tables)
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, tables: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(tables, sql)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL; missing {missing}; extra {extra}"
        )
