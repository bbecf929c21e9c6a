"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "interval_results", "interval_relations", "annual_results", "annual_relations", "entities",
    "scenario_aliases", "build_units", "co2_targets", "plant_register", "historical_generation",
    "input_demand", "service_groups",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of a study folder as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _text(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return v.strftime("%Y-%m-%d 00:00:00")
    return str(v)


def _key_text(v):
    """Key values as text; whole floats (nullable integers) lose their '.0'."""
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.strftime("%Y-%m-%d %H:%M:%S")
        elif out[c].dtype == object:
            out[c] = out[c].map(_text)
    return out


def key_columns(df) -> list[str]:
    """Columns of a Spark result that form its row key: all but the doubles."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() not in ("double", "float")]


def differences(
    actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6, keys: list[str] | None = None
) -> list[str]:
    """Readable differences between two results with the same columns.

    `keys` (by default the non-float columns) form the row key; the other
    columns are compared as floats with a tolerance, NULL and NaN counting as
    equal to each other only."""
    problems: list[str] = []
    expected = expected.copy()
    expected.columns = list(actual.columns)[: len(expected.columns)] if len(expected.columns) == len(actual.columns) else expected.columns
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    a, e = _normalise(actual), _normalise(expected)
    if keys is None:
        floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
        keys = [c for c in a.columns if c not in floats]
    else:
        floats = [c for c in a.columns if c not in keys]
        for c in keys:
            a[c] = a[c].map(_key_text)
            e[c] = e[c].map(_key_text)
    if len(a) != len(e):
        problems.append(f"row count {len(a)} vs {len(e)}")
    if keys:
        a = a.sort_values(keys, na_position="first").reset_index(drop=True)
        e = e.sort_values(keys, na_position="first").reset_index(drop=True)
        m = a.merge(e, on=keys, how="outer", suffixes=("", "_exp"), indicator=True)
        only_a = m[m["_merge"] == "left_only"]
        only_e = m[m["_merge"] == "right_only"]
        if len(only_a):
            problems.append(f"{len(only_a)} rows only in actual, e.g. {only_a[keys].head(3).to_dict('records')}")
        if len(only_e):
            problems.append(f"{len(only_e)} rows only in expected, e.g. {only_e[keys].head(3).to_dict('records')}")
        both = m[m["_merge"] == "both"]
        pairs = [(both[c].astype(float).to_numpy(), both[c + "_exp"].astype(float).to_numpy(), c) for c in floats]
        rows = both
    else:
        a = a.sort_values(floats).reset_index(drop=True)
        e = e.sort_values(floats).reset_index(drop=True)
        n = min(len(a), len(e))
        pairs = [(a[c].astype(float).to_numpy()[:n], e[c].astype(float).to_numpy()[:n], c) for c in floats]
        rows = a.head(n)
    for x, y, c in pairs:
        both_nan = np.isnan(x) & np.isnan(y)
        close = np.isclose(x, y, rtol=rel, atol=abs_) | both_nan
        bad = ~close
        if bad.any():
            idx = np.where(bad)[0][:3]
            sample = [dict(rows.iloc[i][keys].to_dict(), actual=x[i], expected=y[i]) for i in idx]
            problems.append(f"{int(bad.sum())} values of {c} differ, e.g. {sample}")
    return problems
