"""Comparison helpers for tests: results as normalised multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FLIGHT_TABLES = ["flights", "flight_lines", "airports", "trip_requests", "landmark_airports"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{round(v, 9):.7g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def spark_rows(df):
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(folder: str, sql: str, tables=FLIGHT_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return cols, Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(spark_result, duck_result):
    scols, srows = spark_result
    dcols, drows = duck_result
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if srows != drows:
        only_s = list((srows - drows).elements())[:5]
        only_d = list((drows - srows).elements())[:5]
        raise AssertionError(f"rows differ ({sum(srows.values())} vs {sum(drows.values())});"
                             f" only spark: {only_s}; only reference: {only_d}")
