"""Jobs on the shape of the airport network: components and importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.operators import components as comp
from aerograph.operators import degrees as deg
from aerograph.operators import graph as g
from aerograph.operators.backbone import spanning_links
from aerograph.operators.cohesion import clustering, core_levels
from aerograph.operators.cuts import critical_vertices
from aerograph.operators.pagerank import pagerank
from aerograph.operators.ranking import top_k
from aerograph.sources import tables


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return (tables.flights(spark, folder)
            .select(F.col("org_id").alias("a"), F.col("dest_id").alias("b")).distinct())


def airport_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of airports, ignoring flight direction."""
    return comp.connected_components(_pairs(spark, folder))


AIRPORT_COMPONENTS_SQL = """WITH RECURSIVE und AS (
  SELECT org_id AS a, dest_id AS b FROM flights UNION SELECT dest_id, org_id FROM flights),
v AS (SELECT DISTINCT a AS id FROM und),
lab(id, label) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION ALL
  SELECT u.b, MIN(l.label) FROM lab l JOIN und u ON u.a = l.id
  LEFT JOIN recurring.lab seen ON seen.id = u.b
  WHERE l.label < seen.label
  GROUP BY u.b)
SELECT id, label AS component, COUNT(*) OVER (PARTITION BY label) AS size FROM lab"""


def airport_strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Strongly connected components of airports along flight direction."""
    return comp.strong_components(_pairs(spark, folder))


AIRPORT_STRONG_COMPONENTS_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT org_id AS a, dest_id AS b FROM flights),
v AS (SELECT a AS id FROM e UNION SELECT b FROM e),
reach(s, t) AS (SELECT id, id FROM v UNION SELECT r.s, e.b FROM reach r JOIN e ON e.a = r.t),
c AS (SELECT x.t AS id, MIN(x.s) AS component FROM reach x JOIN reach y ON y.s = x.t AND y.t = x.s GROUP BY x.t)
SELECT id, component, COUNT(*) OVER (PARTITION BY component) AS size FROM c"""


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of airports over the route edges, damping 0.85."""
    return pagerank(g.graph_edges(tables.flights(spark, folder)))


def hub_pagerank_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most important airports by PageRank, with their codes and degrees; ties go to the smaller id."""
    graph = g.RouteGraph.from_flights(tables.flights(spark, folder))
    best = top_k(pagerank(graph.edges), [F.desc("pagerank"), F.asc("id")], k)
    best = g.attach_codes(best, graph.vertices, "id", "code").join(deg.degree_table(graph.edges), "id")
    return best.select("rank", "id", "code", "in_degree", "out_degree", "pagerank")


def critical_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Airports whose closure would cut others off: groups left, and airports outside the largest."""
    return critical_vertices(_pairs(spark, folder))


def network_backbone(spark: SparkSession, folder: str) -> DataFrame:
    """The shortest set of links that still connects all airports connected today."""
    links = tables.flights(spark, folder).select(F.col("org_id").alias("a"), F.col("dest_id").alias("b"), "dist")
    return spanning_links(links).select(F.col("a").alias("low_id"), F.col("b").alias("high_id"), "dist")


def airport_core_levels(spark: SparkSession, folder: str) -> DataFrame:
    """How firmly each airport is tied into the network, from single links to the dense core."""
    return core_levels(_pairs(spark, folder))


def airport_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport, how many pairs of the airports it serves are linked directly."""
    return clustering(_pairs(spark, folder))


AIRPORT_CLUSTERING_SQL = """WITH n AS (
  SELECT org_id AS id, dest_id AS other FROM flights WHERE org_id != dest_id
  UNION SELECT dest_id, org_id FROM flights WHERE org_id != dest_id),
v AS (SELECT org_id AS id FROM flights UNION SELECT dest_id FROM flights),
d AS (SELECT v.id, COUNT(n.other) AS neighbours FROM v LEFT JOIN n USING (id) GROUP BY v.id),
t AS (
  SELECT x.id, COUNT(*) AS triangles FROM n x JOIN n y ON y.id = x.id AND x.other < y.other
  JOIN n z ON z.id = x.other AND z.other = y.other GROUP BY x.id)
SELECT d.id, neighbours, COALESCE(triangles, 0) AS triangles,
  CASE WHEN neighbours > 1 THEN COALESCE(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM d LEFT JOIN t USING (id)"""
