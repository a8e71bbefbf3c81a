"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone

import duckdb


def duck(data_folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    cols = ", ".join(f'"{c}"' for c in columns)
    res = con.execute(f"SELECT {cols} FROM ({sql})").fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in res), key=_key)


def assert_same(df, con, sql: str) -> int:
    """Assert a Spark DataFrame equals a reference query; returns the row count."""
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n  spark:     {g!r}\n  reference: {w!r}"
    return len(got)
