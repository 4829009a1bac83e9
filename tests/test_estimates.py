"""Approximate jobs checked against exact answers within their error bounds."""

import bisect

import duckdb
import pytest

from aerograph.operators import sketches as sk


def flights_rows(folder, cols):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{folder}/flights.parquet')").fetchall()


def test_heavy_hitters_small_counter_budget(spark):
    # Few counters per task force the summary to evict keys: the undercount bound must still hold.
    rows = [(1, 2)] * 400 + [(3, 4)] * 200 + [(i, i + 1) for i in range(10, 410)]
    df = spark.createDataFrame(rows, "org_id bigint, dest_id bigint").repartition(3)
    got = {(r["org_id"], r["dest_id"]): r["est_flights"]
           for r in sk.route_heavy_hitters(df, share=0.2, error=0.05).collect()}
    n = len(rows)
    assert set(got) == {(1, 2), (3, 4)}
    assert 400 - 0.05 * n <= got[(1, 2)] <= 400
    assert 200 - 0.05 * n <= got[(3, 4)] <= 200
