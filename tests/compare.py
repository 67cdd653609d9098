"""Helpers for comparing a Spark job's result with reference SQL in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["movie_catalog", "movie_ratings", "movie_vectors", "favorite_edits", "title_queries", "rec_requests"]


def data_root() -> str:
    """The folder that holds the test tables."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with the raw tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        # toPandas turns null integers into NaN; results never hold real NaN
        return None
    if hasattr(v, "asDict"):
        d = v.asDict()
        return tuple(_norm(d[k]) for k in sorted(d))
    if isinstance(v, dict):
        return tuple(_norm(v[k]) for k in sorted(v))
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.date)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").value if t.tzinfo else t.tz_localize("UTC").value
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def diff(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two results as a multiset of rows (columns by
    the reference's names and order); empty when they agree."""
    cols = list(ref_pdf.columns)
    missing = [c for c in cols if c not in spark_pdf.columns]
    if missing:
        return [f"missing columns {missing}; have {list(spark_pdf.columns)}"]
    a = sorted(rows_of(spark_pdf, cols), key=_sort_key)
    b = sorted(rows_of(ref_pdf, cols), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != reference {len(b)}")
    # exact columns first, then float tolerance
    float_cols = [i for i, c in enumerate(cols) if ref_pdf[c].dtype.kind == "f" or spark_pdf[c].dtype.kind == "f"]
    def key(r):
        return tuple("~" if i in float_cols else r[i] for i in range(len(r)))
    a = sorted(a, key=lambda r: _sort_key(key(r)))
    b = sorted(b, key=lambda r: _sort_key(key(r)))
    for x, y in zip(a, b):
        if not _close(x, y, tol):
            problems.append(f"spark {x} != reference {y}")
            if len(problems) >= limit:
                break
    return problems
