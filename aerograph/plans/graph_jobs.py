"""Jobs over the route graph of the flight history.

Each job reads a folder of tables and returns a DataFrame.  Where a query's
result can be stated in plain SQL, a DuckDB statement over the same tables
sits beside it as a reference for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.operators import degrees as deg
from aerograph.operators import graph as g
from aerograph.operators import network as net
from aerograph.plans.params import busiest_origin
from aerograph.sources import tables

# Common SQL prefix: the route graph of the flight table.
EDGES_CTE = """edges AS (
  SELECT DISTINCT org_id AS src, dest_id AS dst, COALESCE(dist, 0) AS dist FROM flights
), vertex_ids AS (
  SELECT src AS id FROM edges UNION SELECT dst FROM edges
), codes AS (
  SELECT org_id AS id, MIN(origin) AS code FROM flights WHERE origin IS NOT NULL GROUP BY org_id
), vertices AS (
  SELECT v.id, c.code FROM vertex_ids v LEFT JOIN codes c USING (id)
)"""


def _graph(spark: SparkSession, folder: str, default_label: str | None = None):
    flights = tables.flights(spark, folder)
    return flights, g.RouteGraph.from_flights(flights, default_label)


def airports_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (id, code) pairs of origin airports; an id with two codes gives two rows."""
    return g.airports_distinct(tables.flights(spark, folder))


AIRPORTS_DISTINCT_SQL = "SELECT DISTINCT org_id AS id, origin AS code FROM flights"


def routes_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (org_id, dest_id, dist) routes; a pair with two distances is two routes."""
    return g.routes_distinct(tables.flights(spark, folder))


ROUTES_DISTINCT_SQL = "SELECT DISTINCT org_id, dest_id, dist FROM flights"


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The directed, distance-weighted edge table of the route graph."""
    return g.graph_edges(tables.flights(spark, folder))


GRAPH_EDGES_SQL = f"WITH {EDGES_CTE} SELECT src, dst, CAST(dist AS INTEGER) AS dist FROM edges"


def graph_vertices(spark: SparkSession, folder: str, default_label: str | None = None) -> DataFrame:
    """Every airport that departs or arrives, labelled with its smallest departure code.

    Airports that never depart get ``default_label``.
    """
    _, graph = _graph(spark, folder, default_label)
    return graph.vertices


GRAPH_VERTICES_SQL = f"WITH {EDGES_CTE} SELECT id, code FROM vertices"


def airport_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the origin and destination of every trip request, NULL for unknown ids."""
    _, graph = _graph(spark, folder)
    req = tables.trip_requests(spark, folder).select("request_id", "origin_id", "dest_id")
    out = g.attach_codes(req, graph.codes, "origin_id", "origin_code")
    out = g.attach_codes(out, graph.codes, "dest_id", "dest_code")
    return out.select("request_id", "origin_id", "origin_code", "dest_id", "dest_code")


AIRPORT_CODE_LOOKUP_SQL = f"""WITH {EDGES_CTE}
SELECT r.request_id, r.origin_id, o.code AS origin_code, r.dest_id, d.code AS dest_code
FROM trip_requests r LEFT JOIN vertices o ON o.id = r.origin_id LEFT JOIN vertices d ON d.id = r.dest_id"""


def route_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge with the codes of both its ends."""
    _, graph = _graph(spark, folder)
    return g.route_triplets(graph.edges, graph.codes)


ROUTE_TRIPLETS_SQL = f"""WITH {EDGES_CTE}
SELECT e.src, s.code AS src_code, e.dst, d.code AS dst_code, CAST(e.dist AS INTEGER) AS dist
FROM edges e JOIN vertices s ON s.id = e.src JOIN vertices d ON d.id = e.dst"""


def long_routes(spark: SparkSession, folder: str, threshold: int = 1000) -> DataFrame:
    """Edges strictly longer than the threshold (1000 miles by default)."""
    return g.long_routes(g.graph_edges(tables.flights(spark, folder)), threshold)


LONG_ROUTES_SQL = f"WITH {EDGES_CTE} SELECT src, dst, CAST(dist AS INTEGER) AS dist FROM edges WHERE dist > 1000"


def route_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge priced at 50 + dist / 20."""
    return net.route_fares(g.graph_edges(tables.flights(spark, folder)))


ROUTE_FARES_SQL = f"""WITH {EDGES_CTE}
SELECT src, dst, CAST(dist AS INTEGER) AS dist, 50.0::DOUBLE + dist::DOUBLE / 20.0::DOUBLE AS fare FROM edges"""


def source_seed_costs(spark: SparkSession, folder: str, source: int | None = None) -> DataFrame:
    """Starting costs of a single-source search from the busiest origin by default."""
    flights, graph = _graph(spark, folder)
    source = busiest_origin(flights) if source is None else source
    return net.source_seed_costs(graph.vertices, source)


SOURCE_SEED_COSTS_SQL = f"""WITH {EDGES_CTE}, src AS (
  SELECT org_id FROM flights GROUP BY org_id ORDER BY COUNT(*) DESC, org_id LIMIT 1)
SELECT id, CASE WHEN id = (SELECT org_id FROM src) THEN 0.0::DOUBLE ELSE 'inf'::DOUBLE END AS cost
FROM vertices"""


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming routes per airport."""
    return deg.in_degrees(g.graph_edges(tables.flights(spark, folder)))


IN_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT dst AS id, COUNT(*) AS in_degree FROM edges GROUP BY dst"


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing routes per airport."""
    return deg.out_degrees(g.graph_edges(tables.flights(spark, folder)))


OUT_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT src AS id, COUNT(*) AS out_degree FROM edges GROUP BY src"


def total_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming plus outgoing routes per airport; a self-loop adds 2."""
    return deg.total_degrees(g.graph_edges(tables.flights(spark, folder)))


TOTAL_DEGREES_SQL = f"""WITH {EDGES_CTE}
SELECT id, COUNT(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id"""


def in_degree_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every airport with arrivals ranked by incoming routes, ties to the smaller id."""
    _, graph = _graph(spark, folder)
    return deg.degree_ranking(deg.in_degrees(graph.edges), "in_degree", graph.codes)


IN_DEGREE_RANKING_SQL = f"""WITH {EDGES_CTE}, d AS (SELECT dst AS id, COUNT(*) AS in_degree FROM edges GROUP BY dst)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS rank, d.id, v.code, d.in_degree
FROM d LEFT JOIN vertices v USING (id)"""


def longest_routes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k longest edges, each with its end codes and a describing sentence."""
    _, graph = _graph(spark, folder)
    return net.longest_routes(graph.edges, graph.codes, k)


LONGEST_ROUTES_SQL = f"""WITH {EDGES_CTE}, top AS (
  SELECT src, dst, dist, CAST(ROW_NUMBER() OVER (ORDER BY dist DESC, src, dst) AS INTEGER) AS rank FROM edges
  QUALIFY rank <= 10)
SELECT rank, src, COALESCE(s.code, 'nowhere') AS src_code, dst, COALESCE(d.code, 'nowhere') AS dst_code,
       CAST(dist AS INTEGER) AS dist,
       'The route from ' || COALESCE(s.code, 'nowhere') || ' to ' || COALESCE(d.code, 'nowhere')
         || ' is ' || CAST(dist AS VARCHAR) || ' miles.' AS description
FROM top LEFT JOIN vertices s ON s.id = top.src LEFT JOIN vertices d ON d.id = top.dst"""


def busiest_routes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k airport pairs with most flight rows."""
    return net.busiest_routes(tables.flights(spark, folder), k)


BUSIEST_ROUTES_SQL = """SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, org_id, dest_id) AS INTEGER) AS rank,
       org_id, dest_id, COUNT(*) AS flights
FROM flights GROUP BY org_id, dest_id QUALIFY rank <= 10"""


def airport_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many airports have each total route degree."""
    return deg.degree_histogram(deg.total_degrees(g.graph_edges(tables.flights(spark, folder))))


AIRPORT_DEGREE_HISTOGRAM_SQL = f"""WITH {EDGES_CTE}, d AS (
  SELECT id, COUNT(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id)
SELECT degree, COUNT(*) AS airports FROM d GROUP BY degree"""


def carrier_network_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: flights, airports served, routes and aircraft."""
    return net.carrier_network_stats(tables.flights(spark, folder))


CARRIER_NETWORK_STATS_SQL = """WITH ids AS (
  SELECT carrier, org_id AS id FROM flights UNION SELECT carrier, dest_id FROM flights),
a AS (SELECT carrier, COUNT(*) AS airports FROM ids GROUP BY carrier)
SELECT f.carrier, COUNT(*) AS flights, ANY_VALUE(a.airports) AS airports,
       COUNT(DISTINCT (f.org_id, f.dest_id, COALESCE(f.dist, 0))) AS routes,
       COUNT(DISTINCT f.tailnum) AS aircraft
FROM flights f LEFT JOIN a ON a.carrier IS NOT DISTINCT FROM f.carrier GROUP BY f.carrier"""


def unreturned_routes(spark: SparkSession, folder: str) -> DataFrame:
    """One-way airport pairs: flown A to B, never B to A."""
    return net.unreturned_routes(tables.flights(spark, folder))


UNRETURNED_ROUTES_SQL = """SELECT org_id, dest_id, COUNT(*) AS flights FROM flights f
WHERE org_id <> dest_id
  AND NOT EXISTS (SELECT 1 FROM flights r WHERE r.org_id = f.dest_id AND r.dest_id = f.org_id)
GROUP BY org_id, dest_id"""


def parallel_route_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Airport pairs recorded with more than one distance."""
    return net.parallel_route_distances(tables.flights(spark, folder))


PARALLEL_ROUTE_DISTANCES_SQL = """SELECT org_id, dest_id, list_sort(list_distinct(list(CAST(COALESCE(dist, 0) AS INTEGER)))) AS distances,
       COUNT(*) AS flights
FROM flights GROUP BY org_id, dest_id HAVING COUNT(DISTINCT COALESCE(dist, 0)) >= 2"""


def destination_only_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Airports that flights arrive at but never depart from."""
    return net.destination_only_airports(tables.flights(spark, folder))


DESTINATION_ONLY_AIRPORTS_SQL = """SELECT dest_id AS id, COUNT(*) AS arrivals,
       list_sort(list_distinct(list(dest) FILTER (WHERE dest IS NOT NULL))) AS codes
FROM flights WHERE dest_id NOT IN (SELECT org_id FROM flights) GROUP BY dest_id"""


def airport_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per airport: code, master attributes, degrees and traffic."""
    flights = tables.flights(spark, folder)
    return net.airport_profiles(flights, g.graph_edges(flights), tables.airports(spark, folder))


AIRPORT_PROFILES_SQL = f"""WITH {EDGES_CTE},
i AS (SELECT dst AS id, COUNT(*) AS n FROM edges GROUP BY dst),
o AS (SELECT src AS id, COUNT(*) AS n FROM edges GROUP BY src),
dep AS (SELECT org_id AS id, COUNT(*) AS n FROM flights GROUP BY org_id),
arr AS (SELECT dest_id AS id, COUNT(*) AS n FROM flights GROUP BY dest_id)
SELECT v.id, v.code, a.name, a.city, a.country, COALESCE(i.n, 0) AS in_degree, COALESCE(o.n, 0) AS out_degree,
       COALESCE(dep.n, 0) AS departures, COALESCE(arr.n, 0) AS arrivals
FROM vertices v LEFT JOIN airports a ON a.airport_id = v.id LEFT JOIN i USING (id) LEFT JOIN o USING (id)
LEFT JOIN dep USING (id) LEFT JOIN arr USING (id)"""


def airport_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin: departures, legs not departed, mean departure delay, on-time share."""
    return net.airport_delay_stats(tables.flights(spark, folder))


AIRPORT_DELAY_STATS_SQL = """SELECT org_id, COUNT(*) AS departures, COUNT(*) FILTER (WHERE deptime IS NULL) AS no_departure,
       AVG(depdelaymins) AS avg_depdelay,
       (COUNT(*) FILTER (WHERE arrdelay <= 15))::DOUBLE / NULLIF(COUNT(arrdelay), 0) AS on_time_share
FROM flights GROUP BY org_id"""


def route_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport pair: flights, arrivals, mean arrival delay, share more than 15 minutes late."""
    return net.route_delay_stats(tables.flights(spark, folder))


ROUTE_DELAY_STATS_SQL = """SELECT org_id, dest_id, COUNT(*) AS flights, COUNT(arrdelay) AS arrived, AVG(arrdelay) AS avg_arrdelay,
       (COUNT(*) FILTER (WHERE arrdelay > 15))::DOUBLE / NULLIF(COUNT(arrdelay), 0) AS late_share
FROM flights GROUP BY org_id, dest_id"""


def airport_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of airports in the route graph, destination-only ones included."""
    return g.vertex_ids(g.graph_edges(tables.flights(spark, folder))).agg(
        F.count(F.lit(1)).alias("airports"))


AIRPORT_COUNT_SQL = f"WITH {EDGES_CTE} SELECT COUNT(*) AS airports FROM vertices"


def route_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of route edges, parallel edges included."""
    return g.graph_edges(tables.flights(spark, folder)).agg(F.count(F.lit(1)).alias("routes"))


ROUTE_COUNT_SQL = f"WITH {EDGES_CTE} SELECT COUNT(*) AS routes FROM edges"


def _max_degree(spark: SparkSession, folder: str, col: str) -> DataFrame:
    degrees = deg.degree_table(g.graph_edges(tables.flights(spark, folder)))
    return deg.max_degree(degrees, col).select("id", F.col(col).alias("degree"))


def max_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """The airport with most incoming routes, ties to the smaller id."""
    return _max_degree(spark, folder, "in_degree")


def max_out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """The airport with most outgoing routes, ties to the smaller id."""
    return _max_degree(spark, folder, "out_degree")


def max_total_degree(spark: SparkSession, folder: str) -> DataFrame:
    """The airport with most routes in and out, ties to the smaller id."""
    return _max_degree(spark, folder, "degree")


_DEGREES_CTE = f"""{EDGES_CTE}, ends AS (
  SELECT src AS id, 0 AS i, 1 AS o FROM edges UNION ALL SELECT dst, 1, 0 FROM edges),
deg AS (SELECT id, SUM(i)::BIGINT AS in_degree, SUM(o)::BIGINT AS out_degree, COUNT(*) AS degree FROM ends GROUP BY id)"""

MAX_IN_DEGREE_SQL = f"WITH {_DEGREES_CTE} SELECT id, in_degree AS degree FROM deg ORDER BY in_degree DESC, id LIMIT 1"
MAX_OUT_DEGREE_SQL = f"WITH {_DEGREES_CTE} SELECT id, out_degree AS degree FROM deg ORDER BY out_degree DESC, id LIMIT 1"
MAX_TOTAL_DEGREE_SQL = f"WITH {_DEGREES_CTE} SELECT id, degree FROM deg ORDER BY degree DESC, id LIMIT 1"


def top_incoming_airports(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k airports with most incoming routes, with codes."""
    _, graph = _graph(spark, folder)
    return deg.degree_ranking(deg.in_degrees(graph.edges), "in_degree", graph.codes, k)


TOP_INCOMING_AIRPORTS_SQL = f"""WITH {EDGES_CTE}, d AS (SELECT dst AS id, COUNT(*) AS in_degree FROM edges GROUP BY dst)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS rank, d.id, v.code, d.in_degree
FROM d LEFT JOIN vertices v USING (id) QUALIFY rank <= 3"""


def top_outgoing_airports(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k airports with most outgoing routes, with codes."""
    _, graph = _graph(spark, folder)
    return deg.degree_ranking(deg.out_degrees(graph.edges), "out_degree", graph.codes, k)


TOP_OUTGOING_AIRPORTS_SQL = f"""WITH {EDGES_CTE}, d AS (SELECT src AS id, COUNT(*) AS out_degree FROM edges GROUP BY src)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY out_degree DESC, id) AS INTEGER) AS rank, d.id, v.code, d.out_degree
FROM d LEFT JOIN vertices v USING (id) QUALIFY rank <= 3"""
