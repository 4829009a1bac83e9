"""Answering trip requests over the route graph, all requests in one job.

Distinct airport pairs are answered together over shortcuts of the network, and the
answers are joined back to the requests.  So repeated pairs get identical answers, a hot
pair never multiplies the work, and no origin is searched over all airports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions.expressions import fare_from_units, fare_units
from aerograph.operators import graph as g
from aerograph.operators import paths as p
from aerograph.operators.shortcuts import best_paths
from aerograph.operators.timetable import next_flights, timetable
from aerograph.plans.graph_jobs import EDGES_CTE
from aerograph.plans.path_jobs import search_sql
from aerograph.session import Scratch
from aerograph.sources import feed, tables


def _inputs(spark: SparkSession, folder: str):
    edges = g.graph_edges(g.stored_route_summary(tables.flights(spark, folder), "trip-job"))
    requests = tables.trip_requests(spark, folder).select("request_id", "origin_id", "dest_id")
    return edges, requests


def _pairs(requests: DataFrame) -> DataFrame:
    """``(src, dst)``: the airport pairs that requests ask for."""
    return requests.where("dest_id IS NOT NULL").select(F.col("origin_id").alias("src"), F.col("dest_id").alias("dst"))


def itineraries(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Shortest-distance itinerary (distance, hops, path) for every request."""
    answers = best_paths(edges, _pairs(requests)).select(
        F.col("src").alias("origin_id"), F.col("dst").alias("dest_id"), F.col("d").alias("distance"), "hops", "path")
    return (requests.join(answers, ["origin_id", "dest_id"], "left")
            .select("request_id", "origin_id", "dest_id", "distance", "hops", "path"))


def fares(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Cheapest fare and its fewest legs for every request."""
    answers = best_paths(edges, _pairs(requests), p.DISTANCE_HOPS, fare_units(F.col("dist"))).select(
        F.col("src").alias("origin_id"), F.col("dst").alias("dest_id"), fare_from_units(F.col("d")).alias("fare"),
        F.col("hops").alias("legs"))
    return (requests.join(answers, ["origin_id", "dest_id"], "left")
            .select("request_id", "fare", "legs"))


def landmark_estimates(edges: DataFrame, requests: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Upper-bound distance of every request routed through its best landmark.

    Two searches (towards and from every landmark) replace one search per
    request; each request then meets at most one row per landmark.
    """
    roots = landmarks.select(F.col("airport_id").alias("root"))
    to_mark = p.relax(edges, roots, mode=p.DISTANCE, reverse=True, label="est-to").state
    from_mark = p.relax(edges, roots, mode=p.DISTANCE, label="est-from").state
    leg1 = to_mark.select(F.col("id").alias("origin_id"), F.col("root").alias("via"),
                          F.col("d").alias("d1"))
    leg2 = from_mark.select(F.col("root").alias("via"), F.col("id").alias("dest_id"),
                            F.col("d").alias("d2"))
    pairs = requests.select("origin_id", "dest_id").where(F.col("dest_id").isNotNull()).distinct()
    best = (pairs.join(leg1, "origin_id").join(leg2, ["via", "dest_id"])
            .groupBy("origin_id", "dest_id")
            .agg(F.min(F.struct((F.col("d1") + F.col("d2")).alias("e"), F.col("via"))).alias("b")))
    best = best.select("origin_id", "dest_id", F.col("b.e").cast("double").alias("estimate"),
                       F.col("b.via").alias("via"))
    return (requests.join(best, ["origin_id", "dest_id"], "left")
            .select("request_id", "estimate", "via"))


def trip_request_itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip request answered with its shortest-distance itinerary."""
    return itineraries(*_inputs(spark, folder))


TRIP_REQUEST_ITINERARIES_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql("SELECT origin_id AS root FROM trip_requests", "path")}
SELECT r.request_id, r.origin_id, r.dest_id, b.s.d::DOUBLE AS distance, b.s.h AS hops, b.s.p AS path
FROM trip_requests r LEFT JOIN best b ON b.root = r.origin_id AND b.id = r.dest_id"""


def trip_request_fares(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest total fare and its legs for every trip request."""
    return fares(*_inputs(spark, folder))


TRIP_REQUEST_FARES_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql("SELECT origin_id AS root FROM trip_requests", "dh", weight="1000 + dist")}
SELECT r.request_id, b.s.d / 20.0 AS fare, b.s.h AS legs
FROM trip_requests r LEFT JOIN best b ON b.root = r.origin_id AND b.id = r.dest_id"""


def trip_request_landmark_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Landmark-routed upper bounds for every trip request, over all landmark sets."""
    edges, requests = _inputs(spark, folder)
    marks = tables.landmark_airports(spark, folder).select("airport_id").distinct()
    return landmark_estimates(edges, requests, marks)


TRIP_REQUEST_LANDMARK_ESTIMATES_SQL = f"""WITH RECURSIVE {EDGES_CTE},
{search_sql("SELECT airport_id AS root FROM landmark_airports", "d", reverse=True)},
wedges2 AS (SELECT src, dst, dist AS w FROM edges),
fwd(root, id, s) USING KEY (root, id) AS (
  SELECT root, root, 0::BIGINT FROM roots
  UNION ALL
  SELECT c.root, c.id, MIN(c.s) FROM (
    SELECT b.root, e.dst AS id, b.s + e.w AS s FROM fwd b JOIN wedges2 e ON e.src = b.id) c
  LEFT JOIN recurring.fwd seen ON seen.root = c.root AND seen.id = c.id
  WHERE seen.id IS NULL OR c.s < seen.s
  GROUP BY c.root, c.id
),
est AS (
  SELECT r.request_id, MIN({{'e': t.s + f.s, 'via': t.root}}) AS b
  FROM trip_requests r JOIN best t ON t.id = r.origin_id JOIN fwd f ON f.root = t.root AND f.id = r.dest_id
  GROUP BY r.request_id)
SELECT r.request_id, est.b.e::DOUBLE AS estimate, est.b.via AS via
FROM trip_requests r LEFT JOIN est USING (request_id)"""


def trip_request_next_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled flights, direct or with one connection, that take each request to its destination first."""
    legs = timetable(feed.accepted_lines(tables.flight_lines(spark, folder)), tables.airports(spark, folder)).distinct()
    legs.write.parquet(path := Scratch(spark, "next-flights").path("legs"))
    return next_flights(tables.trip_requests(spark, folder), spark.read.parquet(path))
