"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ("click_events", "purchases", "export_lines")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False, ignore=()):
    """The Spark DataFrame and the DuckDB statement give the same rows.

    Rows are compared as multisets unless ``ordered``; columns named in
    ``ignore`` are left out of the comparison.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s = [tuple(r[i] for i in keep) for r in normalized(s_rows)]
    d = [tuple(r[i] for i in keep) for r in normalized(d_rows)]
    if ordered:
        assert s == d
    else:
        sc, dc = Counter(s), Counter(d)
        missing = list((dc - sc).elements())[:5]
        extra = list((sc - dc).elements())[:5]
        assert sc == dc, f"missing from Spark: {missing}; extra in Spark: {extra}"
    return len(s)
