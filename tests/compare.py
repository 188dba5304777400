"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _canon(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            df[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, (list, np.ndarray))).any():
            df[c] = s.map(lambda v: None if v is None else tuple(float(x) for x in v))
    return df


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str],
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same row count, same keys and values equal within tolerance (nulls equal nulls)."""
    a, b = _canon(spark_pdf), _canon(duck_pdf[list(spark_pdf.columns)])
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=abs_)
            bad = ~(both_nan | close)
            assert not bad.any(), f"column {c}: {bad.sum()} rows differ, e.g. {xv[bad][:3]} vs {yv[bad][:3]}"
        elif x.map(lambda v: isinstance(v, tuple)).any():
            for u, v in zip(x, y):
                if u is None or v is None:
                    assert u is None and v is None, f"column {c}: null mismatch"
                else:
                    assert np.allclose(u, v, rtol=rel, atol=abs_), f"column {c}: {u} vs {v}"
        else:
            xs, ys = x.astype(str).tolist(), y.astype(str).tolist()
            assert xs == ys, f"column {c} differs: {[p for p in zip(xs, ys) if p[0] != p[1]][:3]}"
