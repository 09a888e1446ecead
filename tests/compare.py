"""Order-insensitive comparison of a Spark result with reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("card_txn", "taxi_trips", "trip_upload_lines", "trip_zones", "logit_models", "tree_models")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
                out.append((1, repr(v)))
            elif float(v).is_integer() and abs(v) < 1e15:
                out.append((1, f"{int(v):+020d}"))
            else:
                out.append((1, f"{v:+.9e}"))
        else:
            out.append((0, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    num = (int, float)
    if isinstance(a, num) and isinstance(b, num) and not isinstance(a, bool) and not isinstance(b, bool):
        a, b = float(a), float(b)
        if math.isnan(a) and math.isnan(b):
            return True
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, rel=1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    cols = spark_df.columns
    s_rows = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_sort_key)
    d = con.execute(sql)
    d_cols = [x[0] for x in d.description]
    d_rows = sorted((tuple(_norm(v) for v in r) for r in d.fetchall()), key=_sort_key)
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark={cols} sql={d_cols}")
    if len(s_rows) != len(d_rows):
        problems.append(f"row count spark={len(s_rows)} sql={len(d_rows)}")
    for a, b in zip(s_rows, d_rows):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"first mismatch:\n  spark={a}\n  sql  ={b}")
            break
    return problems
