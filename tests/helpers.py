"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["resource_events", "resources", "categories", "app_users", "intake_records"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if value == int(value) and abs(value) < 1e15:
            return int(value)
        return float(f"{value:.9g}")
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(normalize(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, names: list[str], expected: list[tuple]) -> None:
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalized_rows(spark_df.collect())
    want = normalized_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
