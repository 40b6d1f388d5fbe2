"""Multiset comparison of a Spark result with a DuckDB result.

Rows are normalised (decimals and floats to float, dates to ISO text), sorted
by a type-tagged key, and compared pairwise; floats match within a relative
tolerance, so a value that two engines round on different sides of a digit
still compares equal.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, (decimal.Decimal, float)):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        if math.isnan(float(a)) or math.isnan(float(b)):
            return math.isnan(float(a)) and math.isnan(float(b))
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _exact_part(row):
    return tuple(None if isinstance(v, float) else _exact_part(v) if isinstance(v, tuple) else v for v in row)


def assert_rows_equal(left, right, rel: float = 1e-9):
    """Same multiset of rows; floats compared within ``rel``.  Rows are
    grouped by their non-float values, then matched in float order."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    groups: dict = {}
    for side, rows in ((0, left), (1, right)):
        for r in rows:
            groups.setdefault(repr(_exact_part(r)), ([], []))[side].append(r)
    for key, (a_rows, b_rows) in groups.items():
        assert len(a_rows) == len(b_rows), f"rows differ for {key}: {len(a_rows)} vs {len(b_rows)}"
        for a, b in zip(sorted(a_rows, key=_key), sorted(b_rows, key=_key)):
            assert len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b)), f"rows differ:\n{a}\n{b}"


def assert_same(df, con, sql: str, rel: float = 1e-9, check_columns: bool = True):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if check_columns:
        assert s_cols == d_cols, (s_cols, d_cols)
    assert_rows_equal(s_rows, d_rows, rel)
