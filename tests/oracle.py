"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Rows are compared as multisets after normalising engine differences: time
zones, float noise, list and struct types, and JSON text compared as parsed
values.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = [
    "fetch_runs",
    "bike_records",
    "component_records",
    "detail_files",
    "component_payloads",
    "installation_payloads",
    "download_folders",
    "component_purchases",
]
JSON_COLUMNS = {"ride_tags", "included_ride_tags", "excluded_ride_tags"}


def _norm(v, json_text: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if json_text and isinstance(v, str):
        return _norm(json.loads(v))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return float(f"{float(v):.9g}")
    return v


def normalise(rows, columns):
    out = Counter()
    for r in rows:
        out[tuple(_norm(v, c in JSON_COLUMNS) for v, c in zip(r, columns))] += 1
    return out


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(df, root: str, sql: str, limit: int = 5):
    """Return a list of problems (empty when the results agree)."""
    cols = df.columns
    s_rows = [tuple(r) for r in df.collect()]
    d_cols, d_rows = duckdb_rows(root, sql)
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} duckdb {d_cols}")
        idx = {c.lower(): i for i, c in enumerate(d_cols)}
        if set(idx) >= {c.lower() for c in cols}:
            d_rows = [tuple(r[idx[c.lower()]] for c in cols) for r in d_rows]
        else:
            return problems
    a, b = normalise(s_rows, cols), normalise(d_rows, cols)
    if a != b:
        only_s = list((a - b).elements())
        only_d = list((b - a).elements())
        problems.append(f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; only spark {len(only_s)}, only duckdb {len(only_d)}")
        for r in sorted(only_s, key=repr)[:limit]:
            problems.append(f"  spark only: {r}")
        for r in sorted(only_d, key=repr)[:limit]:
            problems.append(f"  duckdb only: {r}")
    return problems
