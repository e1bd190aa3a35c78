"""Compare a Spark result with DuckDB SQL over the same stored tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

import telemetra.plans as plans_pkg

SQL_DIR = Path(plans_pkg.__file__).parent


def library_sql(name: str, *over: str) -> str:
    """A query's reference SQL; ``over`` names those whose answers it reads as views, each from those before it."""
    views = ", ".join(f"{view} AS (\n{(SQL_DIR / f'{view}.sql').read_text()})" for view in over)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH {views} SELECT * FROM (\n{sql})" if over else sql


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> list[tuple]:
    table = df.toArrow()
    return [tuple(_norm(r[c]) for c in table.column_names) for r in table.to_pylist()]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> int:
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert all(_same(x, y) for x, y in zip(g, e)), f"row {i} differs:\n spark  {g}\n duckdb {e}"
    return len(got)
