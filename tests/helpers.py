"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["wine_samples", "score_requests", "prediction_log", "training_runs", "run_updates", "metric_log",
          "dataset_registry", "lineage_links", "model_registry", "task_runs", "task_log", "notices"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: list(v) if isinstance(v, (np.ndarray, list)) else v)
        if out[c].dtype == object and out[c].map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(out[c]) or (out[c].dtype == object and out[c].map(
                lambda v: isinstance(v, (bool, np.bool_)) or v is None or v is pd.NA).all()):
            out[c] = out[c].map(lambda v: None if v is None or v is pd.NA else bool(v)).astype(object)
        elif pd.api.types.is_numeric_dtype(out[c]):
            out[c] = out[c].astype("float64")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], ordered: bool = False,
                     columns: list[str] | None = None, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    cols = columns or list(expected.columns)
    a = _normalise(actual[cols])
    e = _normalise(expected[cols])
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a = a.sort_values(keys, kind="mergesort").reset_index(drop=True)
        e = e.sort_values(keys, kind="mergesort").reset_index(drop=True)
    else:
        a = a.reset_index(drop=True)
        e = e.reset_index(drop=True)
    pd.testing.assert_frame_equal(a, e, check_dtype=False, rtol=rtol, atol=atol, check_exact=False)
