"""Compare a job's DataFrame with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ["card_races", "card_starters", "chart_races", "chart_entries", "card_lines", "column_map",
              "model_draws", "scratch_notices", "scoring_races", "scoring_results", "run_draws"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_differ(spark_rows, sql_rows, tol: float = 1e-6, show: int = 5) -> list[str]:
    """Differences between two row multisets, matched after sorting on all values."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sorter)
    b = sorted((tuple(_norm(x) for x in r) for r in sql_rows), key=_sorter)
    out = []
    if len(a) != len(b):
        out.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not _close(x, y, tol):
            out.append(f"spark {x}\n   sql {y}")
            if len(out) >= show:
                break
    return out


def _sorter(row):
    return tuple((x is None, "" if x is None else (f"{x:.6g}" if isinstance(x, float) else str(x))) for x in row)


def compare(spark_df, con, sql: str, tol: float = 1e-6) -> list[str]:
    cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = res.fetchall()
    if names != cols:
        return [f"columns {cols} != {names}"]
    return rows_differ(got, want, tol)
