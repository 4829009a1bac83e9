"""Components and PageRank: recursive SQL references and an exact linear solve."""

import numpy as np
import pytest

from aerograph.operators import components
from aerograph.operators.pagerank import pagerank
from aerograph.plans import structure_jobs as sj
from tests.helpers import assert_same, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (sj.airport_components, sj.AIRPORT_COMPONENTS_SQL),
    (sj.airport_strong_components, sj.AIRPORT_STRONG_COMPONENTS_SQL),
], ids=["weak", "strong"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(spark_rows(job(spark, folder)), duck_rows(folder, sql))


def test_network_without_cycles_needs_no_search(spark, monkeypatch):
    def search(*args, **kwargs):
        raise AssertionError("searched")

    monkeypatch.setattr(components, "propagate_min", search)
    chain = spark.createDataFrame([(i, i + 1) for i in range(7)], "a long, b long")
    found = components.strong_components(chain).collect()
    assert sorted(map(tuple, found)) == [(i, i, 1) for i in range(8)]


def exact_pagerank(edges, d=0.85):
    ids = sorted({v for e in edges for v in e})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for s, _ in edges:
        out[ix[s]] += 1
    m = np.zeros((n, n))
    for s, t in edges:
        m[ix[t], ix[s]] += 1 / out[ix[s]]
    dangling = (out == 0).astype(float)
    # r = (1-d)/n + d * (M r + (dangling . r) / n)
    a = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(ids, r))


def test_pagerank_matches_linear_solve(spark):
    # Parallel edges, a self-loop and a vertex without out-edges (5).
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 3), (2, 5), (1, 4)]
    df = spark.createDataFrame([(s, t, 100 + i) for i, (s, t) in enumerate(edges)], "src bigint, dst bigint, dist int")
    got = {r["id"]: r["pagerank"] for r in pagerank(df).collect()}
    want = exact_pagerank(edges)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-5 * v
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_job_on_tables(spark, sf001):
    import duckdb
    rows = duckdb.sql(f"SELECT DISTINCT org_id, dest_id, COALESCE(dist, 0) FROM read_parquet('{sf001}/flights.parquet')").fetchall()
    want = exact_pagerank([(a, b) for a, b, _ in rows])
    got = {r["id"]: r["pagerank"] for r in sj.airport_pagerank(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - v) <= 1e-4 * v for k, v in want.items())
