"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and isinstance(sample.iloc[0], (datetime.date, pd.Timestamp)):
                out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
            elif len(sample) and isinstance(sample.iloc[0], (bool, np.bool_)):
                out[c] = s.astype("boolean")
            elif len(sample) and isinstance(sample.iloc[0], (int, np.integer)):
                out[c] = s.astype("Int64")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("boolean")
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("Int64")
    return out


def _as_keys(df: pd.DataFrame) -> pd.DataFrame:
    return df.astype(object).where(df.notna(), None).astype(str)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-6) -> None:
    """Same columns and the same multiset of rows, floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    others = [c for c in a.columns if c not in floats]
    a = a.sort_values(others + floats, key=lambda s: s.astype(str)).reset_index(drop=True)
    e = e.sort_values(others + floats, key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in others:
        left, right = _as_keys(a[[c]])[c], _as_keys(e[[c]])[c]
        bad = left != right
        assert not bad.any(), f"column {c} differs:\n{pd.concat([a[bad].head(5), e[bad].head(5)])}"
    for c in floats:
        x, y = a[c].astype(float).to_numpy(), e[c].astype(float).to_numpy()
        same = np.isclose(x, y, atol=float_tol, rtol=0, equal_nan=True)
        assert same.all(), f"column {c} differs at rows {np.where(~same)[0][:5]}: {x[~same][:5]} vs {y[~same][:5]}"


def check_against_sql(spark_df, data_dir: str, sql: str, float_tol: float = 1e-6) -> int:
    actual = spark_df.toPandas()
    expected = duckdb_frame(data_dir, sql)
    assert_same_rows(actual, expected[list(actual.columns)] if set(actual.columns) == set(expected.columns)
                     else expected, float_tol)
    return len(actual)
