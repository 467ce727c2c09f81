"""Compare a Spark result with a DuckDB result as unordered rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("account_log", "card_log", "savings_log", "change_files", "domain_specs")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, json_cols_idx=None):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _json(v):
    if v is None:
        return None
    return _norm(_canon(json.loads(v)))


def _canon(o):
    if isinstance(o, dict):
        return {k: _canon(x) for k, x in o.items()}
    if isinstance(o, list):
        return [_canon(x) for x in o]
    return o


def _num_text(v):
    if v is None:
        return None
    try:
        return _norm(float(v))
    except ValueError:
        return v


def rows_of(rows, json_cols=(), numeric_text_cols=(), names=None):
    out = []
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            n = names[i] if names else None
            if n in json_cols:
                vals.append(_json(v))
            elif n in numeric_text_cols:
                if isinstance(v, dict):
                    vals.append(tuple(sorted((k, _num_text(x)) for k, x in v.items())))
                else:
                    vals.append(_num_text(v))
            else:
                vals.append(_norm(v))
        out.append(tuple(vals))
    return Counter(out)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_close(missing: Counter, extra: Counter):
    """Match rows that differ only by float rounding (sums in another order)."""
    if not missing or not extra or sum(missing.values()) > 5000:
        return missing, extra
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, cand in enumerate(right):
            if _close(row, cand):
                right.pop(i)
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def assert_same(spark_df, con, sql, json_cols=(), numeric_text_cols=()):
    names = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], json_cols, numeric_text_cols, names)
    res = con.execute(sql)
    dnames = [d[0] for d in res.description]
    assert dnames == names, f"columns differ: {dnames} vs {names}"
    want = rows_of(res.fetchall(), json_cols, numeric_text_cols, names)
    missing = want - got
    extra = got - want
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
