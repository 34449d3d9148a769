"""Helpers to compare Spark results with pandas results, ignoring row order."""

import pandas as pd


def normalized(df: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s.dtype):
            s = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s.dtype):
            s = s.round(digits)
        else:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v))
        out[c] = s
    out = out.astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = normalized(got), normalized(want)
    assert len(a) == len(b)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"].head(10)
        raise AssertionError(f"rows differ:\n{diff.to_string()}")
