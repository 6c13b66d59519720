"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

BASE_TABLES = [
    "rental", "payment", "inventory", "film", "film_category", "category",
    "film_actor", "actor", "language", "store", "staff",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in BASE_TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, (int,)):
        return ("num", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def compare(df, con, sql: str) -> tuple[bool, str]:
    """Multiset comparison of column names and rows. Returns (ok, message)."""
    cols, expected = rows_of_duck(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: spark={df.columns} sql={cols}"
    got = rows_of_spark(df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return True, f"{len(got)} rows match"
    extra = list((a - b).elements())[:5]
    missing = list((b - a).elements())[:5]
    return False, (f"spark {len(got)} rows, sql {len(expected)} rows; "
                   f"only in spark: {extra}; only in sql: {missing}")
