"""Semantics on small hand-made graphs, and searches against a heap Dijkstra."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from aerograph.operators import degrees as deg
from aerograph.operators import graph as g
from aerograph.operators import network as net
from aerograph.operators import paths as p
from aerograph.plans.feed_jobs import network_statistics
from aerograph.sources.tables import FLIGHTS_SCHEMA


def flights(spark, edges, codes=None):
    """Flight rows for edges (src, dst, dist), one row each; codes by id."""
    codes = codes or {}
    rows = []
    for s, d, w in edges:
        row = {f.name: None for f in FLIGHTS_SCHEMA.fields}
        row.update(org_id=s, dest_id=d, dist=w, origin=codes.get(s, f"C{s}"), dest=codes.get(d, f"C{d}"))
        rows.append(tuple(row[f.name] for f in FLIGHTS_SCHEMA.fields))
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def graph_of(spark, edges, codes=None):
    return g.RouteGraph.from_flights(flights(spark, edges, codes))


def paths_from(spark, edges, origin):
    graph = graph_of(spark, edges)
    return {r["id"]: (r["distance"], r["hops"], r["path"])
            for r in p.shortest_paths_from(graph.edges, graph.vertices, origin).collect()}


def test_destination_only_airport_gets_default_label(spark):
    v = g.graph_vertices(flights(spark, [(1, 2, 5)]), default_label="nowhere")
    assert {r["id"]: r["code"] for r in v.collect()} == {1: "C1", 2: "nowhere"}


def test_id_with_two_codes(spark):
    f = flights(spark, [(1, 2, 5)], {1: "BBB"}).unionByName(flights(spark, [(1, 3, 5)], {1: "AAA"}))
    assert sorted(tuple(r) for r in g.airports_distinct(f).collect()) == [(1, "AAA"), (1, "BBB")]
    assert {r["id"]: r["code"] for r in g.graph_vertices(f).collect()}[1] == "AAA"


def test_parallel_edges_and_self_loop(spark):
    graph = graph_of(spark, [(1, 2, 5), (1, 2, 5), (1, 2, 7), (3, 3, 3)])
    assert graph.edges.count() == 3
    d = {r["id"]: (r["in_degree"], r["out_degree"], r["degree"]) for r in deg.degree_table(graph.edges).collect()}
    assert d[1] == (0, 2, 2) and d[3] == (1, 1, 2)
    assert paths_from(spark, [(1, 2, 5), (1, 2, 7)], 1)[2][0] == 5.0


def test_empty_input(spark):
    empty = flights(spark, [])
    row = network_statistics(empty).collect()[0]
    assert row["flights"] == 0 and row["routes"] == 0 and row["max_in_id"] is None
    assert row["top_in_codes"] == [] and row["top_out_codes"] == []
    assert g.graph_edges(empty).count() == 0


def test_unreachable_and_origin_itself(spark):
    got = paths_from(spark, [(1, 2, 5), (3, 4, 1)], 1)
    assert got[1] == (0.0, 0, [1])
    assert got[2] == (5.0, 1, [1, 2])
    assert got[3] == (None, None, None) and got[4] == (None, None, None)
    assert paths_from(spark, [(1, 2, 5)], 99) == {}


def test_ties_go_to_fewer_legs_then_smaller_ids(spark):
    edges = [(1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 4, 1)]
    assert paths_from(spark, edges, 1)[4][2] == [1, 2, 4]
    assert paths_from(spark, edges + [(1, 4, 2)], 1)[4][2] == [1, 4]


def test_paths_to_use_forward_order_for_ties(spark):
    graph = graph_of(spark, [(1, 3, 1), (1, 2, 1), (3, 4, 1), (2, 4, 1)])
    got = {r["id"]: r["path"] for r in p.shortest_paths_to(graph.edges, graph.vertices, 4).collect()}
    assert got[1] == [1, 2, 4]


def test_landmarks_follow_edge_direction(spark):
    graph = graph_of(spark, [(1, 2, 5), (2, 1, 9)])
    marks = spark.createDataFrame([(2,), (2,), (99,)], "airport_id bigint")
    got = {(r["id"], r["landmark"]): r["distance"] for r in p.landmark_distances(graph.edges, marks).collect()}
    assert got == {(1, 2): 5.0, (2, 2): 0.0}
    none = spark.createDataFrame([], "airport_id bigint")
    assert p.landmark_distances(graph.edges, none).count() == 0
    maps = p.landmark_distance_maps(p.landmark_distances(graph.edges, none), graph.vertices).collect()
    assert all(r["distances"] == {} for r in maps) and len(maps) == 2


def test_negative_weight_fails(spark):
    graph = graph_of(spark, [(1, 2, -1)])
    with pytest.raises(ValueError):
        p.shortest_paths_from(graph.edges, graph.vertices, 1)
    fares = graph_of(spark, [(1, 2, -5), (2, 3, 10)])
    with pytest.raises(ValueError):
        p.cheapest_fares_from(fares.edges, fares.vertices, 1).collect()


def test_long_route_threshold(spark):
    edges = g.graph_edges(flights(spark, [(1, 2, 1000), (2, 3, 1001)]))
    assert [r["dist"] for r in g.long_routes(edges).collect()] == [1001]


def test_more_legs_fewer_miles_and_fares(spark):
    edges = [(1, 3, 900), (1, 2, 100), (2, 3, 100)]
    assert paths_from(spark, edges, 1)[3][:2] == (200.0, 2)
    graph = graph_of(spark, edges)
    fares = {r["id"]: (r["fare"], r["legs"]) for r in p.cheapest_fares_from(graph.edges, graph.vertices, 1).collect()}
    assert fares[3] == (95.0, 1)
    assert {r["dist"]: r["fare"] for r in net.route_fares(graph.edges).collect()}[900] == 95.0


def test_zero_weight_cycle_terminates(spark):
    assert paths_from(spark, [(1, 2, 0), (2, 1, 0)], 1)[2] == (0.0, 1, [1, 2])


def test_long_chain_converges_and_round_limit_raises(spark):
    chain = [(i, i + 1, 1) for i in range(1, 40)]
    assert paths_from(spark, chain, 1)[40] == (39.0, 39, list(range(1, 41)))
    graph = graph_of(spark, chain)
    roots = spark.createDataFrame([(1,)], "root bigint")
    with pytest.raises(p.IterationLimitReached):
        p.relax(graph.edges, roots, max_rounds=5)


def test_within_legs_stops_at_k(spark):
    graph = graph_of(spark, [(1, 2, 5), (2, 3, 5), (3, 4, 5), (1, 3, 50), (4, 5, 1)])
    got = {r["id"]: r["legs"] for r in p.reachable_within_legs(graph.edges, graph.vertices, 1, 2).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2}


def dijkstra_all(edges):
    """Best (distance, legs, path) from every vertex, ties as the jobs define them."""
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
        adj.setdefault(d, [])
    out = {}
    for root in adj:
        best = {root: (0, 0, [root])}
        heap = [(0, 0, [root])]
        while heap:
            d, h, path = heapq.heappop(heap)
            v = path[-1]
            if best.get(v) != (d, h, path):
                continue
            for u, w in adj[v]:
                cand = (d + w, h + 1, path + [u])
                if u not in best or cand < best[u]:
                    best[u] = cand
                    heapq.heappush(heap, cand)
        for v, (d, h, path) in best.items():
            out[(root, v)] = (d, h, path)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_all_pairs_match_dijkstra(spark, seed):
    rnd = random.Random(seed)
    n = 12
    edges = [(rnd.randint(1, n), rnd.randint(1, n), rnd.choice([0, 1, 2, 3, 5, 8])) for _ in range(30)]
    graph = graph_of(spark, edges)
    roots = g.vertex_ids(graph.edges).select(F.col("id").alias("root"))
    state = p.relax(graph.edges, roots, mode=p.PATH).state
    got = {(r["root"], r["id"]): (r["d"], r["hops"], r["path"]) for r in state.collect()}
    assert got == dijkstra_all(edges)
    repartitioned = p.relax(graph.edges.repartition(5), roots, mode=p.DISTANCE_HOPS).state
    assert {(r["root"], r["id"]): (r["d"], r["hops"]) for r in repartitioned.collect()} == \
        {k: v[:2] for k, v in got.items()}


def test_plans_keep_python_out_and_topk_bounded(spark):
    graph = graph_of(spark, [(1, 2, 5), (2, 3, 7)])
    plan = net.longest_routes(graph.edges, graph.vertices, 2)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for df in (deg.degree_ranking(deg.in_degrees(graph.edges), "in_degree", graph.vertices),
               g.route_triplets(graph.edges, graph.vertices)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
