"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_over(folder: str):
    """A DuckDB connection with every ``<table>.parquet`` in ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if hasattr(v, "asDict"):
        return (4, tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, dict):
        return (4, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return (5, bytes(v).hex())
    return (6, str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] in (3, 4):
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result (empty when equal)."""
    columns = spark_df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    problems = []
    if set(names) != set(columns):
        problems.append(f"columns differ: spark {columns} vs sql {names}")
        return problems
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in idx) for r in rows]
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    key = lambda t: tuple((x[0], str(x[1])) for x in t)
    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"spark {g}\n      sql   {w}")
            if len(problems) >= max_report:
                break
    return problems
