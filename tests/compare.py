"""Helpers comparing a Spark DataFrame with a DuckDB query as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["resale_raw", "landed_csv_lines", "town_lookup", "storey_bands", "report_requests"]


def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def multiset(rows, digits):
    out = {}
    for r in rows:
        key = tuple(_norm(v, digits) for v in r)
        out[key] = out.get(key, 0) + 1
    return out


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 3)) for v in row)


def diff(spark_rows, duck_rows, digits: int = 9, show: int = 5) -> str | None:
    """None when the two row lists are equal as multisets (floats compared
    to about nine significant digits), else a short description."""
    a, b = multiset(spark_rows, digits), multiset(duck_rows, digits)
    if a == b:
        return None
    if len(spark_rows) == len(duck_rows):
        sa = sorted((tuple(_norm(v, 15) for v in r) for r in spark_rows), key=_sort_key)
        sb = sorted((tuple(_norm(v, 15) for v in r) for r in duck_rows), key=_sort_key)
        if all(_close(x, y) for x, y in zip(sa, sb)):
            return None
    only_a = [k for k in a if a[k] != b.get(k, 0)][:show]
    only_b = [k for k in b if b[k] != a.get(k, 0)][:show]
    return (f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n"
            f"spark only: {only_a}\nsql only: {only_b}")
