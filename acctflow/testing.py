"""Helpers for checking a Spark result against reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

TABLES = ("op_history", "op_messages", "retail_transactions", "ledger_messages")


def duckdb_result(sql: str, folder: str, tables=TABLES) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """One comparable form for values coming from Spark or DuckDB through pandas."""
    # pandas turns null doubles into NaN, so NaN and null compare equal here.
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def _cell_equal(a, b, rel=1e-9, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(v) -> str:
    v = _norm(v)
    if isinstance(v, float):
        return f"{v:.4f}"
    return repr(v)


def compare_frames(got: pd.DataFrame, expected: pd.DataFrame) -> list[str]:
    """Compare two results as multisets of rows; floats within a relative 1e-9."""
    cols = list(expected.columns)
    if sorted(got.columns) != sorted(cols):
        return [f"columns differ: {sorted(got.columns)} vs {sorted(cols)}"]
    if len(got) != len(expected):
        return [f"row count {len(got)} vs {len(expected)}"]
    g = got[cols].astype(object)
    e = expected[cols].astype(object)
    g = g.iloc[sorted(range(len(g)), key=lambda i: [_sort_key(g.iat[i, j]) for j in range(len(cols))])]
    e = e.iloc[sorted(range(len(e)), key=lambda i: [_sort_key(e.iat[i, j]) for j in range(len(cols))])]
    g, e = g.reset_index(drop=True), e.reset_index(drop=True)
    problems, bad = [], 0
    for i in range(len(e)):
        for c in cols:
            if not _cell_equal(g.at[i, c], e.at[i, c]):
                bad += 1
                if len(problems) < 5:
                    problems.append(f"row {i} col {c}: {g.at[i, c]!r} vs {e.at[i, c]!r}")
    if bad:
        problems.append(f"{bad} differing cells")
    return problems
