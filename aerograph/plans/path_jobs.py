"""Shortest-path jobs over the route graph of the flight history.

Parameters default to values derived from the data: the busiest origin (most
flight rows, ties to the smallest id), the largest vertex id, the 'core'
landmark set and the 20 busiest hubs.  The reference SQL beside each job is a
DuckDB recursive query keyed on the search state, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.operators import graph as g
from aerograph.operators import paths as p
from aerograph.plans.graph_jobs import EDGES_CTE
from aerograph.plans.params import busiest_origin, landmark_set, largest_vertex, top_hubs
from aerograph.sources import tables

DEFAULT_LANDMARK_SET = "core"
DEFAULT_HUBS = 20
DEFAULT_MAX_LEGS = 2


def _graph(spark: SparkSession, folder: str):
    """The route summary of the history, which is read once for it, and the graph it gives."""
    summary = g.stored_route_summary(tables.flights(spark, folder), "path-job")
    return summary, g.RouteGraph.from_flights(summary)


def search_sql(roots: str, kind: str, reverse: bool = False, weight: str = "dist") -> str:
    """A DuckDB recursive CTE ``best(root, id, s)`` of best search states.

    ``roots`` is a query yielding one column ``root``; ``kind`` is ``d``
    (distance), ``dh`` (distance then legs) or ``path`` (distance, legs, ids).
    """
    frm, to = ("dst", "src") if reverse else ("src", "dst")
    seed = {"d": "0::BIGINT",
            "dh": "{'d': 0::BIGINT, 'h': 0}",
            "path": "{'d': 0::BIGINT, 'h': 0, 'p': [root]}"}[kind]
    grow = f"list_prepend(e.{to}, b.s.p)" if reverse else f"list_append(b.s.p, e.{to})"
    step = {"d": "b.s + e.w",
            "dh": "{'d': b.s.d + e.w, 'h': b.s.h + 1}",
            "path": f"{{'d': b.s.d + e.w, 'h': b.s.h + 1, 'p': {grow}}}"}[kind]
    return f"""wedges AS (SELECT src, dst, CAST({weight} AS BIGINT) AS w FROM edges),
roots AS (SELECT DISTINCT root FROM ({roots}) WHERE root IN (SELECT id FROM vertices)),
best(root, id, s) USING KEY (root, id) AS (
  SELECT root, root, {seed} FROM roots
  UNION ALL
  SELECT c.root, c.id, MIN(c.s) FROM (
    SELECT b.root, e.{to} AS id, {step} AS s FROM best b JOIN wedges e ON e.{frm} = b.id) c
  LEFT JOIN recurring.best seen ON seen.root = c.root AND seen.id = c.id
  WHERE seen.id IS NULL OR c.s < seen.s
  GROUP BY c.root, c.id
)"""


BUSIEST_ORIGIN_SQL = "SELECT org_id AS root FROM flights GROUP BY org_id ORDER BY COUNT(*) DESC, org_id LIMIT 1"
LARGEST_VERTEX_SQL = "SELECT MAX(id) AS root FROM vertices"
CORE_LANDMARKS_SQL = "SELECT airport_id AS root FROM landmark_airports WHERE set_name = 'core'"


def shortest_paths_from(spark: SparkSession, folder: str, origin: int | None = None) -> DataFrame:
    """Least distance, legs and path from one origin (the busiest by default) to every airport."""
    summary, graph = _graph(spark, folder)
    origin = busiest_origin(summary) if origin is None else origin
    return p.shortest_paths_from(graph.edges, graph.vertices, origin)


SHORTEST_PATHS_FROM_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql(BUSIEST_ORIGIN_SQL, "path")}
SELECT v.id, v.code, b.s.d::DOUBLE AS distance, b.s.h AS hops, b.s.p AS path
FROM vertices v LEFT JOIN best b ON b.id = v.id
WHERE EXISTS (SELECT 1 FROM roots)"""


def shortest_paths_to(spark: SparkSession, folder: str, destination: int | None = None) -> DataFrame:
    """Least distance, legs and path from every airport to one destination (the busiest origin)."""
    summary, graph = _graph(spark, folder)
    destination = busiest_origin(summary) if destination is None else destination
    return p.shortest_paths_to(graph.edges, graph.vertices, destination)


SHORTEST_PATHS_TO_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql(BUSIEST_ORIGIN_SQL, "path", reverse=True)}
SELECT v.id, b.s.d::DOUBLE AS distance, b.s.h AS hops, b.s.p AS path
FROM vertices v LEFT JOIN best b ON b.id = v.id
WHERE EXISTS (SELECT 1 FROM roots)"""


def path_itinerary(spark: SparkSession, folder: str, origin: int | None = None,
                   destination: int | None = None) -> DataFrame:
    """The best path from the busiest origin to the largest vertex id as ordered stops."""
    summary, graph = _graph(spark, folder)
    origin = busiest_origin(summary) if origin is None else origin
    destination = largest_vertex(graph.edges) if destination is None else destination
    return p.path_itinerary(graph.edges, graph.vertices, origin, destination)


PATH_ITINERARY_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql(BUSIEST_ORIGIN_SQL, "path")},
target AS (SELECT s.p AS path FROM best WHERE id = ({LARGEST_VERTEX_SQL})),
stops AS (SELECT CAST(i - 1 AS INTEGER) AS stop, path[i] AS id FROM target, range(1, len(path) + 1) r(i))
SELECT stops.stop, stops.id, v.code, b.s.d::DOUBLE AS distance
FROM stops JOIN best b ON b.id = stops.id LEFT JOIN vertices v ON v.id = stops.id"""


def landmark_distances(spark: SparkSession, folder: str, set_name: str = DEFAULT_LANDMARK_SET) -> DataFrame:
    """Least distance from every airport to each landmark of a set, along flight direction."""
    _, graph = _graph(spark, folder)
    marks = landmark_set(tables.landmark_airports(spark, folder), set_name)
    return p.landmark_distances(graph.edges, marks)


LANDMARK_DISTANCES_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql(CORE_LANDMARKS_SQL, "d", reverse=True)}
SELECT id, root AS landmark, s::DOUBLE AS distance FROM best"""


def landmark_distance_maps(spark: SparkSession, folder: str, set_name: str = DEFAULT_LANDMARK_SET) -> DataFrame:
    """Per airport, a map from each reachable landmark to the distance towards it."""
    _, graph = _graph(spark, folder)
    marks = landmark_set(tables.landmark_airports(spark, folder), set_name)
    return p.landmark_distance_maps(p.landmark_distances(graph.edges, marks), graph.vertices)


LANDMARK_DISTANCE_MAPS_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql(CORE_LANDMARKS_SQL, "d", reverse=True)},
m AS (SELECT id, map_from_entries(list({{'k': root, 'v': s::DOUBLE}} ORDER BY root)) AS distances FROM best GROUP BY id)
SELECT v.id, COALESCE(m.distances, MAP {{}}::MAP(BIGINT, DOUBLE)) AS distances FROM vertices v LEFT JOIN m USING (id)"""


def landmark_hop_counts(spark: SparkSession, folder: str, set_name: str = DEFAULT_LANDMARK_SET) -> DataFrame:
    """Fewest legs from every airport to each landmark of a set."""
    _, graph = _graph(spark, folder)
    marks = landmark_set(tables.landmark_airports(spark, folder), set_name)
    return p.landmark_hop_counts(graph.edges, marks)


LANDMARK_HOP_COUNTS_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql(CORE_LANDMARKS_SQL, "d", reverse=True, weight="1")}
SELECT id, root AS landmark, s::INTEGER AS hops FROM best"""


def cheapest_fares_from(spark: SparkSession, folder: str, origin: int | None = None) -> DataFrame:
    """Least total fare (50 + dist/20 per leg) from the busiest origin to every reachable airport."""
    summary, graph = _graph(spark, folder)
    origin = busiest_origin(summary) if origin is None else origin
    return p.cheapest_fares_from(graph.edges, graph.vertices, origin)


CHEAPEST_FARES_FROM_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql(BUSIEST_ORIGIN_SQL, "dh", weight="1000 + dist")}
SELECT id, s.d / 20.0 AS fare, s.h AS legs FROM best"""


def reachable_within_legs(spark: SparkSession, folder: str, origin: int | None = None,
                          max_legs: int = DEFAULT_MAX_LEGS) -> DataFrame:
    """Airports within at most K legs (2 by default) of the busiest origin, with fewest legs."""
    summary, graph = _graph(spark, folder)
    origin = busiest_origin(summary) if origin is None else origin
    return p.reachable_within_legs(graph.edges, graph.vertices, origin, max_legs)


REACHABLE_WITHIN_LEGS_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql(BUSIEST_ORIGIN_SQL, "d", weight="1")}
SELECT id, s::INTEGER AS legs FROM best WHERE s <= {DEFAULT_MAX_LEGS}"""


def round_trip_reachability(spark: SparkSession, folder: str, origin: int | None = None) -> DataFrame:
    """Airports reachable from the busiest origin and back, with both least distances."""
    summary, graph = _graph(spark, folder)
    origin = busiest_origin(summary) if origin is None else origin
    return p.round_trip_reachability(graph.edges, graph.vertices, origin)


ROUND_TRIP_REACHABILITY_SQL = f"""WITH RECURSIVE {EDGES_CTE},
{search_sql(BUSIEST_ORIGIN_SQL, "d")},
wedges2 AS (SELECT src, dst, dist AS w FROM edges),
back(root, id, s) USING KEY (root, id) AS (
  SELECT root, root, 0::BIGINT FROM roots
  UNION ALL
  SELECT c.root, c.id, MIN(c.s) FROM (
    SELECT b.root, e.src AS id, b.s + e.w AS s FROM back b JOIN wedges2 e ON e.dst = b.id) c
  LEFT JOIN recurring.back seen ON seen.root = c.root AND seen.id = c.id
  WHERE seen.id IS NULL OR c.s < seen.s
  GROUP BY c.root, c.id
)
SELECT o.id, o.s::DOUBLE AS out_distance, k.s::DOUBLE AS back_distance
FROM best o JOIN back k ON k.id = o.id WHERE o.id <> o.root"""


def hub_distance_matrix(spark: SparkSession, folder: str, hubs: int = DEFAULT_HUBS) -> DataFrame:
    """Least distance and legs between every ordered pair of the busiest hubs."""
    _, graph = _graph(spark, folder)
    return p.hub_distance_matrix(graph.edges, top_hubs(graph.edges, hubs))


HUBS_SQL = f"""SELECT id AS root FROM (SELECT id, COUNT(*) AS degree FROM
  (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id)
ORDER BY degree DESC, id LIMIT {DEFAULT_HUBS}"""

HUB_DISTANCE_MATRIX_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql(HUBS_SQL, "dh")}
SELECT a.root AS from_id, b.root AS to_id, x.s.d::DOUBLE AS distance, x.s.h AS hops
FROM roots a JOIN roots b ON a.root <> b.root
LEFT JOIN best x ON x.root = a.root AND x.id = b.root"""


def shortest_path_between(spark: SparkSession, folder: str, origin: int | None = None,
                          destination: int | None = None) -> DataFrame:
    """The best route between two airports (busiest origin to largest id by default)."""
    summary, graph = _graph(spark, folder)
    origin = busiest_origin(summary) if origin is None else origin
    destination = largest_vertex(graph.edges) if destination is None else destination
    found = p.shortest_paths_from(graph.edges, graph.vertices, origin)
    return (found.where(F.col("id") == F.lit(destination).cast("bigint"))
            .select(F.lit(origin).cast("bigint").alias("origin"), F.col("id").alias("destination"),
                    "distance", "hops", "path"))


SHORTEST_PATH_BETWEEN_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql(BUSIEST_ORIGIN_SQL, "path")}
SELECT (SELECT root FROM roots) AS origin, v.id AS destination, b.s.d::DOUBLE AS distance, b.s.h AS hops, b.s.p AS path
FROM vertices v LEFT JOIN best b ON b.id = v.id
WHERE v.id = ({LARGEST_VERTEX_SQL}) AND EXISTS (SELECT 1 FROM roots)"""


def landmark_distance_between(spark: SparkSession, folder: str, start: int | None = None,
                              set_name: str = DEFAULT_LANDMARK_SET) -> DataFrame:
    """Distance from one airport (the busiest origin) to each landmark it can reach."""
    summary, graph = _graph(spark, folder)
    start = busiest_origin(summary) if start is None else start
    marks = landmark_set(tables.landmark_airports(spark, folder), set_name)
    return (p.landmark_distances(graph.edges, marks)
            .where(F.col("id") == F.lit(start).cast("bigint"))
            .select(F.col("id").alias("start_id"), "landmark", "distance"))


LANDMARK_DISTANCE_BETWEEN_SQL = f"""WITH RECURSIVE {EDGES_CTE}, {search_sql(CORE_LANDMARKS_SQL, "d", reverse=True)}
SELECT id AS start_id, root AS landmark, s::DOUBLE AS distance FROM best WHERE id = ({BUSIEST_ORIGIN_SQL})"""
