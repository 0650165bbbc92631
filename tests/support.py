"""Helpers to compare a Spark result with DuckDB or with plain Python rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(
                lambda v: pd.Timestamp(v) if isinstance(v, dt.date) and not isinstance(v, dt.datetime) else v
            )
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Equal columns and equal multisets of rows; floats within ``rtol``."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalise(got), _normalise(expected)
    for c in g.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=1e-12, equal_nan=True)
        else:
            ok = ((a == b) | (a.isna() & b.isna())).to_numpy()
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ\n{g[~ok].head()}\n{e[~ok].head()}"
