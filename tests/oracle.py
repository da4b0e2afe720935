"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "payments", "profile_changes", "product_changes", "trades", "trade_users",
    "interaction_docs", "shop_items", "shop_reviews", "shop_users", "sensor_readings", "work_orders",
    "camera_log", "metro_stops",
]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, columns, digits: int) -> Counter:
    pdf = pdf[list(columns)]
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def spark_rows(df, digits: int = 6) -> Counter:
    cols = df.columns
    data = [tuple(r) for r in df.collect()]
    pdf = pd.DataFrame(data, columns=cols) if data else pd.DataFrame(columns=cols)
    return rows_of(pdf, cols, digits)


def assert_matches_sql(df, base: str, sql: str, digits: int = 6, nonempty: bool = True):
    """The Spark DataFrame and the SQL result hold the same multiset of rows."""
    got = spark_rows(df, digits)
    want = rows_of(duck(base, sql), df.columns, digits)
    if nonempty:
        assert sum(want.values()) > 0, "reference result is empty"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}")
