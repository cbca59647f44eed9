"""Builders for small landing-zone frames used by the tests."""

from __future__ import annotations

import datetime as dt
import json

LANDING_DDL = "file_path string, landing_date date, arrived_at timestamp, content string"


def bundle(*resources, pretty: bool = True) -> str:
    doc = {"resourceType": "Bundle", "type": "transaction",
           "entry": [{"fullUrl": f"urn:uuid:{r.get('id')}", "resource": r} for r in resources]}
    return json.dumps(doc, indent=2 if pretty else None, ensure_ascii=False)


def landing(spark, files):
    """``files``: list of (path, content) or (path, content, arrived_at)."""
    rows = []
    for f in files:
        path, content = f[0], f[1]
        arrived = f[2] if len(f) > 2 else dt.datetime(2026, 1, 1, 3, 0)
        day = path.split("/")[-2]
        rows.append((path, dt.date.fromisoformat(day), arrived, content))
    return spark.createDataFrame(rows, LANDING_DDL)


def ref(x: str) -> dict:
    return {"reference": f"urn:uuid:{x}"}


def uid(n: int) -> str:
    """A 36-character UUID-shaped id."""
    return f"00000000-0000-4000-8000-{n:012d}"
