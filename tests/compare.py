"""Helpers to compare a job's rows with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "landing_files", "log_lines", "topic_messages", "todo_rows", "product_docs", "movies", "search_requests",
    "analyzer_rules", "cloud_inventory", "domain_metrics", "team_members", "report_submissions",
    "accounts", "bulk_files",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare(df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """Multiset equality of rows (and column names) between a DataFrame and the SQL."""
    got_cols = df.columns
    rows = [tuple(norm(x) for x in r) for r in df.collect()]
    exp_cols, exp = duck(tables_dir, sql)
    exp = [tuple(norm(x) for x in r) for r in exp]
    if [c.lower() for c in got_cols] != [c.lower() for c in exp_cols]:
        return False, f"columns differ: {got_cols} vs {exp_cols}"
    a, b = Counter(rows), Counter(exp)
    if a == b:
        return True, f"{len(rows)} rows equal"
    extra, missing = a - b, b - a
    return False, (f"{len(rows)} vs {len(exp)} rows; only in job ({sum(extra.values())}): {list(extra)[:3]}; "
                   f"only in SQL ({sum(missing.values())}): {list(missing)[:3]}")
