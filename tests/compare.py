"""Helpers that compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

import duckdb

TABLES = ("shop_users", "carts", "payments", "chargebacks", "task_runs", "country_regions")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def diff(spark_rows, duck_rows, key_len: int, limit: int = 5) -> list[str]:
    """Differences between two row lists matched on their first ``key_len`` columns."""
    def keyed(rows):
        out = {}
        for r in rows:
            out.setdefault(r[:key_len], []).append(r)
        return out

    a, b = keyed(spark_rows), keyed(duck_rows)
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}")
    for k in sorted(set(a) | set(b), key=repr):
        ra, rb = a.get(k, []), b.get(k, [])
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(sorted(ra, key=repr), sorted(rb, key=repr))):
            problems.append(f"key {k}: spark {ra[:2]} duckdb {rb[:2]}")
            if len(problems) >= limit:
                break
    return problems
