"""Helpers for checking Spark results against reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def normalize_value(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize_value(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return normalize_value(tuple(v), digits)
    return v


def normalize_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(normalize_value(x, digits) for x in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str, tables: list[str] | None = None):
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` of ``data_dir`` as a view."""
    import glob
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        if tables is None or name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def diff_summary(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = expected - actual
    extra = actual - expected
    lines = [f"missing {sum(missing.values())} rows, extra {sum(extra.values())} rows"]
    lines += [f"  missing: {r}" for r in list(missing)[:limit]]
    lines += [f"  extra:   {r}" for r in list(extra)[:limit]]
    return "\n".join(lines)
