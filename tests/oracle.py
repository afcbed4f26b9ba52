"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "branches", "staff_accounts", "client_accounts", "caskets", "casket_inclusions",
    "reservations", "booking_requests", "transfer_requests", "inventory_messages",
    "memorials", "candle_events", "audit_log", "memorial_photos", "memorial_tributes",
    "deceased_records", "change_requests",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(
            decimal.Decimal(1).scaleb(value.as_tuple().exponent)).normalize()
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in tuple(row)) for row in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if ordered:
        assert got == want
    else:
        diff_got = Counter(got) - Counter(want)
        diff_want = Counter(want) - Counter(got)
        assert not diff_got and not diff_want, (
            f"only in spark: {list(diff_got)[:5]}\nonly in sql: {list(diff_want)[:5]}")
