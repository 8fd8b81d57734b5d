"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("bigram_counts", "ngram_lines", "stop_words", "run_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, float, np.integer, np.floating)):
        value = float(value)
        if math.isnan(value):
            return None
        return value + 0.0
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, type(v).__name__,
                                            round(v, 6) if isinstance(v, float) else (v if v is not None else 0))
                                           for v in r))


def drop_threshold_ties(df: pd.DataFrame, checks: dict[str, float], eps: float = 1e-12) -> pd.DataFrame:
    """Drop rows whose score lies within ``eps`` of a threshold.

    Two engines may disagree in the last bit of a logarithm, so a score that is
    mathematically equal to a threshold can fall on either side of it.
    """
    mask = pd.Series(False, index=df.index)
    for column, threshold in checks.items():
        values = pd.to_numeric(df[column], errors="coerce")
        mask |= (values - threshold).abs() <= eps
    return df[~mask].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                     float_tol: float = 1e-6) -> None:
    columns = columns or list(expected.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    for ra, re_ in zip(a, e):
        for ca, ce, name in zip(ra, re_, columns):
            if isinstance(ca, float) and isinstance(ce, float):
                assert abs(ca - ce) <= float_tol * max(1.0, abs(ce)), f"{name}: {ra} != {re_}"
            else:
                assert ca == ce, f"{name}: {ra} != {re_}"


def rerank_without_ties(df: pd.DataFrame, thresholds=(0.5,), groups=("decade",), eps: float = 1e-12) -> pd.DataFrame:
    """Drop rows scored within ``eps`` of a threshold and number the rest again by score, w1, w2."""
    keep = pd.Series(True, index=df.index)
    for t in thresholds:
        keep &= (df["npmi"].astype(float) - t).abs() > eps
    out = df[keep].copy()
    out["_r"] = out["npmi"].astype(float).round(9)
    out = out.sort_values([*groups, "_r", "w1", "w2"], ascending=[True] * len(groups) + [False, True, True])
    out["position"] = out.groupby(list(groups)).cumcount() + 1
    return out.drop(columns="_r").reset_index(drop=True)


def tie_counts(tables_dir: str, scores_sql: str, step: float = 0.1, eps: float = 1e-9) -> dict:
    """Per decade: how many scores lie within ``eps`` of a multiple of ``step`` or of a share of 0.2."""
    df = duck_frame(tables_dir, scores_sql)
    out: dict = {}
    for rec in df.itertuples(index=False):
        npmi = rec.npmi
        if npmi is None or (isinstance(npmi, float) and math.isnan(npmi)):
            continue
        near = abs(npmi / step - round(npmi / step)) * step <= eps
        total = getattr(rec, "npmi_total", None)
        if total:
            share = npmi / total
            near = near or abs(share - 0.2) <= eps
        if near:
            out[rec.decade] = out.get(rec.decade, 0) + 1
    return out


def assert_counts_within_ties(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                              counts: list[str], ties: dict) -> None:
    """Same keys; each count may differ by at most the decade's number of tie scores."""
    a = actual.copy()
    e = expected.copy()
    for k in keys:
        a[k] = pd.to_numeric(a[k], errors="coerce").fillna(-1e300)
        e[k] = pd.to_numeric(e[k], errors="coerce").fillna(-1e300)
    a = a.set_index(keys).sort_index()
    e = e.set_index(keys).sort_index()
    extra = set(a.index) ^ set(e.index)
    for key in extra:
        decade = key[0] if isinstance(key, tuple) else key
        assert ties.get(decade, 0) > 0, f"unexpected key {key}"
    for key in set(a.index) & set(e.index):
        decade = key[0] if isinstance(key, tuple) else key
        for c in counts:
            assert abs(float(a.loc[key, c]) - float(e.loc[key, c])) <= ties.get(decade, 0), (key, c)
