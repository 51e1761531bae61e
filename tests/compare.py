"""Comparing a Spark query with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["access_lines", "text_lines", "district_ranges", "client_labels"]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for col in df.columns:
        s = df[col].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        values = [v.tolist() if isinstance(v, np.ndarray) else v for v in s.astype(object).where(s.notna(), None)]
        out[col] = pd.Series(values, dtype=object)  # keeps nulls beside numbers as None
    return out


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 6):.6f}")
    if isinstance(v, bytes):
        return (1, v.decode("utf-8", "replace"))
    return (1, str(v))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns (by name) and the same multiset of rows; doubles compared with tolerance."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a = _normalise(actual[cols])
    e = _normalise(expected[cols])
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    a_rows = sorted((tuple(r) for r in a.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    e_rows = sorted((tuple(r) for r in e.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    for ra, re_ in zip(a_rows, e_rows):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                if isinstance(va, bool) or isinstance(ve, bool):
                    assert bool(va) == bool(ve), (ra, re_)
                else:
                    assert va == ve or str(va) == str(ve), (ra, re_)
