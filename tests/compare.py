"""Helpers to compare a Spark result with expected rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pandas as pd


def cell(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, cell(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        return int(f) if f.is_integer() and abs(f) < 2 ** 53 else round(f, 6)
    if isinstance(v, (int, np.integer)) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def json_value(text):
    """A JSON text as a comparable value (key order and white space ignored)."""
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)


def rows_of(df: pd.DataFrame, columns, json_cols=()) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        vals = []
        for c, v in zip(columns, rec):
            vals.append(json_value(v) if c in json_cols else cell(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, json_cols=(), date_cols=()):
    cols = list(got.columns)
    exp = expected.copy()
    for c in date_cols:
        exp[c] = pd.to_datetime(exp[c]).dt.date
        got = got.copy()
        got[c] = pd.to_datetime(got[c]).dt.date
    g, e = rows_of(got, cols, json_cols), rows_of(exp, cols, json_cols)
    if g != e:
        missing = [r for r in e if r not in set(g)][:5]
        extra = [r for r in g if r not in set(e)][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
