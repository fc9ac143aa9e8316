"""Comparison of a job's result with its reference SQL, for tests and checks.

The reference SQL runs in DuckDB over the same input files registered as
views. Rows are compared as multisets (or in order, for ordered reports).
Doubles match within a small relative tolerance. Only in columns rounded to
four places may values differ by one unit of the last place, which happens
where the unrounded value sits on a tie.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from fxlake.sources.inputs import SCHEMAS, table_path


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:10] == str(b)[:10]
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _is_rounded(column: pd.Series) -> bool:
    """Whether a column holds doubles that all have at most four decimal places."""
    values = column.dropna()
    return values.dtype.kind == "f" and bool((values.round(4) == values).all())


def mismatches(got: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
               rel: float = 1e-7, abs_tol: float = 1e-11, limit: int = 5) -> list[str]:
    """Human-readable differences between two results (empty when they agree)."""
    problems = []
    if list(got.columns) != list(expected.columns):
        return [f"columns differ: {list(got.columns)} vs {list(expected.columns)}"]
    if len(got) != len(expected):
        problems.append(f"row counts differ: {len(got)} vs {len(expected)}")
    cols = list(got.columns)
    g, e = rows_of(got, cols), rows_of(expected, cols)
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    allowed = [1.00001e-4 if _is_rounded(expected[c]) else abs_tol for c in cols]
    for i, (a, b) in enumerate(zip(g, e)):
        if not all(_close(x, y, rel, tol) for x, y, tol in zip(a, b, allowed)):
            problems.append(f"row {i}: {a} vs {b}")
            if len(problems) >= limit:
                break
    return problems
