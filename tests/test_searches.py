"""How much a path job reads and keeps."""

from pyspark.sql import functions as F

from aerograph.operators import paths as p
from aerograph.plans import path_jobs, trip_jobs


def test_history_is_read_once_for_the_whole_graph(spark, sf0001):
    summary, graph = path_jobs._graph(spark, sf0001)
    for df in (summary, graph.edges, graph.vertices):
        assert all("route-summary" in name for name in df.inputFiles())


def test_search_ends_at_the_farthest_wanted_airport(spark):
    # Two chains of 12 airports from each of the ends 0 and 100; only near ones are asked for.
    edges = spark.createDataFrame(
        [(a + i, a + i + 1, 10) for a in (0, 100) for i in range(12)] + [(0, 3, 35), (3, 100, 0)],
        "src long, dst long, dist int")
    wanted = spark.createDataFrame([(0, 2), (0, 3), (100, 101), (100, 999), (5, 5)], "root long, id long")
    found = p.relax(edges, wanted.select("root"), mode=p.PATH, wanted=wanted).state
    full = p.relax(edges, wanted.select("root"), mode=p.PATH).state
    kept = {(r.root, r.id): (r.d, r.hops, r.path) for r in found.collect()}
    every = {(r.root, r.id): (r.d, r.hops, r.path) for r in full.collect()}
    assert kept[0, 3] == (30.0, 3, [0, 1, 2, 3]) and kept[5, 5] == (0.0, 0, [5])
    assert all(kept[k] == every[k] for k in [(0, 2), (0, 3), (100, 101), (5, 5)])
    assert len(kept) <= 10 < 40 < len(every)


def test_unreachable_request_gets_no_answer(spark):
    edges = spark.createDataFrame([(1, 2, 5), (2, 3, 5), (4, 1, 5)], "src long, dst long, dist int")
    requests = spark.createDataFrame([(1, 1, 3), (2, 1, 4), (3, 1, None), (4, 9, 1), (5, 1, 9)],
                                     "request_id long, origin_id long, dest_id long")
    rows = trip_jobs.itineraries(edges, requests).where(F.col("distance").isNotNull()).collect()
    assert [(r.request_id, r.distance, r.path) for r in rows] == [(1, 10.0, [1, 2, 3])]
