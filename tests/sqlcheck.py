"""Comparing a job's result with a DuckDB statement of the same rule.

Used by the tests: the stored logs are registered as DuckDB views under
their table names, the statement runs there, and both results are compared
as multisets of rows, with a relative tolerance on doubles.  Null and NaN
stay distinct, and times compare as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import time

os.environ["TZ"] = "UTC"
time.tzset()


def duckdb_rows(sql: str, base_dir: str, tables) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in tables:
        path = f"{base_dir}/{table}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, type(v).__name__ if isinstance(v, float) else "", "" if isinstance(v, float) else repr(v)) for v in row) + \
        tuple(v if isinstance(v, float) else 0.0 for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]], rel=1e-9) -> list[str]:
    """Differences between two results as readable lines; empty when equal."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    problems = []
    if a_cols != e_cols:
        problems.append(f"columns differ: {a_cols} vs {e_cols}")
    if len(a_rows) != len(e_rows):
        problems.append(f"row counts differ: {len(a_rows)} vs {len(e_rows)}")
    a_sorted = sorted((tuple(_norm(v) for v in r) for r in a_rows), key=_sort_key)
    e_sorted = sorted((tuple(_norm(v) for v in r) for r in e_rows), key=_sort_key)
    shown = 0
    for ra, re in zip(a_sorted, e_sorted):
        if not _close(ra, re, rel):
            problems.append(f"row differs: {ra} vs {re}")
            shown += 1
            if shown >= 5:
                break
    return problems
