"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("meter_files", "reading_rows", "factor_rows", "file_texts", "report_requests")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _is_float(v) -> bool:
    return isinstance(v, float)


def _sort_key(row: tuple):
    exact = []
    approx = []
    for v in row:
        if _is_float(v):
            approx.append((0, "nan") if math.isnan(v) else (1, round(v, 4)))
        else:
            exact.append((v is None, str(v) if not isinstance(v, (int, dt.date)) else v))
    return (tuple(str(e) for e in exact), tuple(str(a) for a in approx))


def _same(a, b) -> bool:
    if _is_float(a) or _is_float(b):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, list) or isinstance(b, list):
        return list(a or []) == list(b or []) if (a is not None and b is not None) else a == b
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None):
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    cols, expected = duck_rows(folder, sql)
    columns = columns or spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in columns], (cols, columns)
    got = [tuple(r) for r in spark_df.select(*columns).collect()]
    assert len(got) == len(expected), f"{len(got)} rows from Spark, {len(expected)} from SQL"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b, c in zip(g, e, columns):
            assert _same(a, b), f"column {c}: spark {g} != sql {e}"
