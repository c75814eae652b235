"""Compare a Spark result with reference SQL run by DuckDB over the same
Parquet tables, as unordered multisets of rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out.append(tuple(d[c] for c in columns))
    return out


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "__float__") and not isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((0, repr(v)))
    return tuple(out)


def _same(a, b, tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=tol, abs_tol=tol)
    return a == b


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(got: list[tuple], want: list[tuple], columns: list[str]):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            assert _same(a, b), f"column {c}: {a!r} != {b!r}\n got {g}\nwant {w}"


def check_query(spark, fn, sql: str, data_dir: str):
    df = fn(spark, data_dir)
    columns = df.columns
    assert_same_rows(spark_rows(df, columns), duck_rows(sql, data_dir, columns), columns)
    return df
