"""The airport route graph as two DataFrames.

* edges ``(src, dst, dist)``: one directed edge per distinct
  ``(org_id, dest_id, dist)`` of the flight rows, a missing distance read as
  0.  One airport pair flown with two distances gives two parallel edges;
  self-loops are kept.
* vertices ``(id, code)``: every id that departs or arrives.  The code is the
  smallest origin text recorded on rows departing the airport (code-point
  order, exact text), or a default label for airports that never depart.

Both reductions are hash aggregates with map-side partial aggregation, so a
hub that carries a large share of all flights contributes one partial row per
map task to the shuffle.  Codes are attached with joins, never with a map
collected to the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.functions.expressions import route_distance
from aerograph.session import Scratch


def routes_distinct(flights: DataFrame) -> DataFrame:
    """Distinct ``(org_id, dest_id, dist)`` triples; a NULL dist stays NULL."""
    return flights.select("org_id", "dest_id", "dist").distinct()


def airports_distinct(flights: DataFrame) -> DataFrame:
    """Distinct ``(id, code)`` pairs of origin airports, every recorded code kept."""
    return flights.select(F.col("org_id").alias("id"), F.col("origin").alias("code")).distinct()


def graph_edges(flights: DataFrame) -> DataFrame:
    """Directed weighted edges ``(src, dst, dist)``; NULL and 0 distances merge."""
    return (flights
            .select(F.col("org_id").alias("src"), F.col("dest_id").alias("dst"),
                    route_distance(F.col("dist")).alias("dist"))
            .distinct())


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Every endpoint of an edge, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def departure_codes(flights: DataFrame) -> DataFrame:
    """``(id, code)``: the smallest non-NULL origin text per departing airport."""
    return (flights.where(F.col("origin").isNotNull())
            .groupBy(F.col("org_id").alias("id"))
            .agg(F.min("origin").alias("code")))


def graph_vertices(flights: DataFrame, default_label: str | None = None,
                   edges: DataFrame | None = None) -> DataFrame:
    """Vertices ``(id, code)``; airports that never depart get ``default_label``."""
    edges = graph_edges(flights) if edges is None else edges
    code = F.col("code") if default_label is None else F.coalesce("code", F.lit(default_label))
    return (vertex_ids(edges).join(departure_codes(flights), "id", "left")
            .select("id", code.alias("code")))


def attach_codes(df: DataFrame, vertices: DataFrame, id_col: str, code_col: str) -> DataFrame:
    """Left-join the code of ``id_col`` from an ``(id, code)`` table; unknown ids get NULL."""
    lookup = vertices.select(F.col("id").alias(id_col), F.col("code").alias(code_col))
    return df.join(lookup, id_col, "left")


def route_triplets(edges: DataFrame, codes: DataFrame) -> DataFrame:
    """Each edge with the codes of both ends, from an ``(id, code)`` table."""
    out = attach_codes(edges, codes, "src", "src_code")
    out = attach_codes(out, codes, "dst", "dst_code")
    return out.select("src", "src_code", "dst", "dst_code", "dist")


def long_routes(edges: DataFrame, threshold: int = 1000) -> DataFrame:
    """Edges strictly longer than ``threshold`` miles."""
    return edges.where(F.col("dist") > F.lit(threshold))


def route_summary(flights: DataFrame) -> DataFrame:
    """``(org_id, origin, dest_id, dist, flights)``: flight rows per distinct route record.

    Everything the graph needs (edges, codes, origin pairs, counts) follows
    from this table, which is far smaller than the flights it summarises.
    """
    return flights.groupBy("org_id", "origin", "dest_id", "dist").agg(
        F.count(F.lit(1)).alias("flights"))


def stored_route_summary(flights: DataFrame, label: str) -> DataFrame:
    """``route_summary`` written once, so that a job reads its flights a single time."""
    path = Scratch(flights.sparkSession, label).path("route-summary")
    route_summary(flights).write.parquet(path)
    return flights.sparkSession.read.parquet(path)


@dataclass
class RouteGraph:
    """Edges, vertices and departure codes derived from one flight table.

    ``codes`` holds only airports that depart; looking a code up there gives
    the same answer as the vertex table for any edge endpoint (NULL when the
    airport never departs) without rebuilding the vertex set.
    """

    edges: DataFrame
    vertices: DataFrame
    codes: DataFrame

    @classmethod
    def from_flights(cls, flights: DataFrame, default_label: str | None = None) -> "RouteGraph":
        edges = graph_edges(flights)
        return cls(edges, graph_vertices(flights, default_label, edges), departure_codes(flights))
