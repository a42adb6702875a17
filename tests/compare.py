"""Helpers that compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

TABLES = ["order_messages", "order_drafts", "gazetteer", "delivery_records", "indexed_documents", "checkpoint_offsets"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("o", v)


def _key(row):
    return tuple((k, str(v)) for k, v in row)


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(spark_rows, other_rows, float_cols: bool = True) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in other_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
