"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = ["position_log", "feed_msgs", "sse_lines", "count_snapshots", "events"]

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def norm(v):
    """Hashable, comparable form of a value: instants as epoch microseconds,
    floats rounded to 9 significant digits, nested values flattened."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("date", v.toordinal())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (int, str)):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "__float__"):
        return norm(float(v))
    return v


def json_norm(text):
    """JSON text compared as parsed JSON."""
    if text is None:
        return None
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def duck(base_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, [dict(zip(cols, r)) for r in rows]


def spark_rows(df):
    return df.columns, [r.asDict(recursive=False) for r in df.collect()]


def as_bag(rows, cols, json_cols=()):
    out = Counter()
    for r in rows:
        key = tuple(
            json_norm(r[c]) if c in json_cols else norm(r[c]) for c in cols
        )
        out[key] += 1
    return out


def assert_same(spark_df, base_dir, sql, json_cols=(), tables=TABLES):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck(base_dir, sql, tables)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = as_bag(s_rows, s_cols, json_cols), as_bag(d_rows, d_cols, json_cols)
    missing, extra = b - a, a - b
    assert not missing and not extra, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
    return len(s_rows)
