"""Comparison helpers for query results."""

import math

import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if "datetime64" in str(df[c].dtype):
            col = pd.to_datetime(df[c], utc=True).dt.tz_localize(None)
            df[c] = col.astype(str).where(col.notna(), None)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or v is pd.NaT
                              or (isinstance(v, float) and math.isnan(v)) else str(v))
    return df


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                     rel: float = 1e-9) -> None:
    a, e = normalise(actual), normalise(expected)
    assert list(a.columns) == list(e.columns)
    assert len(a) == len(e), (len(a), len(e))
    if not ordered:
        key = lambda x: x.astype(str)
        a = a.sort_values(list(a.columns), key=key).reset_index(drop=True)
        e = e.sort_values(list(e.columns), key=key).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype.kind in "fiu" or y.dtype.kind in "fiu":
            x, y = pd.to_numeric(x), pd.to_numeric(y)
            bad = ~((x.isna() & y.isna()) | ((x - y).abs() <= rel * (1 + y.abs())))
        else:
            bad = x.astype(str) != y.astype(str)
        assert not bad.any(), (c, x[bad].head(5).tolist(), y[bad].head(5).tolist())
