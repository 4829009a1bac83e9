"""Invariants that tie the jobs together on the odd tables."""

from pyspark.sql import functions as F

from aerograph.operators import degrees as deg
from aerograph.operators import graph as g
from aerograph.operators import paths as p
from aerograph.plans.params import busiest_origin
from aerograph.sources import tables


def test_degree_sums(spark, odd):
    edges = g.graph_edges(tables.flights(spark, odd))
    n = edges.count()
    assert deg.in_degrees(edges).agg(F.sum("in_degree")).first()[0] == n
    assert deg.out_degrees(edges).agg(F.sum("out_degree")).first()[0] == n
    assert deg.total_degrees(edges).agg(F.sum("degree")).first()[0] == 2 * n


def test_path_weights_sum_to_distance_and_directions_agree(spark, odd):
    flights = tables.flights(spark, odd)
    graph = g.RouteGraph.from_flights(flights)
    origin = busiest_origin(flights)
    light = {(r["src"], r["dst"]): r["w"] for r in
             graph.edges.groupBy("src", "dst").agg(F.min("dist").alias("w")).collect()}
    found = {r["id"]: r for r in p.shortest_paths_from(graph.edges, graph.vertices, origin).collect()}
    for r in found.values():
        if r["path"] is None:
            continue
        legs = list(zip(r["path"], r["path"][1:]))
        assert sum(light[leg] for leg in legs) == r["distance"]
        assert len(legs) == r["hops"]
    marks = spark.createDataFrame([(origin,)], "airport_id bigint")
    towards = {r["id"]: r["distance"] for r in p.landmark_distances(graph.edges, marks).collect()}
    back = {r["id"]: r["distance"] for r in p.shortest_paths_to(graph.edges, graph.vertices, origin).collect()
            if r["distance"] is not None}
    assert towards == back
