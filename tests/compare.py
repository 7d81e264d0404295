"""Comparison of a Spark result with a DuckDB result of the same query."""

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= abs_ + rel * max(abs(a), abs(b))
    return a == b


def assert_same(spark_df, duck_con, sql, key, rel=1e-6, abs_=1e-9, columns=None):
    got = spark_df.toPandas()
    exp = duck_con.execute(sql).df()
    cols = columns or [c for c in got.columns if c in exp.columns]
    missing = [c for c in key if c not in exp.columns or c not in got.columns]
    assert not missing, f"key columns missing: {missing}"
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    gk = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    ek = {tuple(_norm(r[k]) for k in key): r for _, r in exp.iterrows()}
    assert len(gk) == len(got), "duplicate keys in result"
    assert set(gk) == set(ek), f"keys differ: {sorted(set(gk) ^ set(ek), key=str)[:5]}"
    bad = []
    for k, g in gk.items():
        e = ek[k]
        for c in cols:
            a, b = _norm(g[c]), _norm(e[c])
            if not _close(a, b, rel, abs_):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
