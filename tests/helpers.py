"""Shared helpers: DuckDB over the same Parquet tables, and row comparison."""

from __future__ import annotations

import math

import duckdb

TABLES = ["text_lines", "log_lines", "broker_messages", "url_shares", "follow_edges",
          "call_requests", "skip_patterns"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    got, want = rows(df), sql_rows(con, sql)
    only_got = set(got) - set(want)
    only_want = set(want) - set(got)
    assert len(got) == len(want) and not only_got and not only_want, (
        f"{len(got)} vs {len(want)} rows; only ours {list(only_got)[:3]}; only SQL {list(only_want)[:3]}"
    )
