"""Comparison helpers: frames compared by key with a float tolerance."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ("products", "users", "invoices", "requests", "strategy_weights")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if np.isinf(a) or np.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_frames_match(expected: pd.DataFrame, got: pd.DataFrame, keys: list[str], tol: float = 1e-6):
    assert sorted(expected.columns) == sorted(got.columns), (list(expected.columns), list(got.columns))
    assert len(expected) == len(got), (len(expected), len(got))
    e = {tuple(_norm(r[k]) for k in keys): r for _, r in expected.iterrows()}
    g = {tuple(_norm(r[k]) for k in keys): r for _, r in got.iterrows()}
    assert len(e) == len(expected) and len(g) == len(got), "keys are not unique"
    assert set(e) == set(g), sorted(set(e) ^ set(g))[:5]
    bad = []
    for key, er in e.items():
        gr = g[key]
        for c in expected.columns:
            if not _close(_norm(er[c]), _norm(gr[c]), tol):
                bad.append((key, c, er[c], gr[c]))
    assert not bad, bad[:5]
