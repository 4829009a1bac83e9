"""Jobs over landed feed lines: ingest, strict load, delivery audit, merges and
the three end-to-end reports (network statistics, shortest itinerary,
landmark distances) that start from the raw CSV lines.

Outputs are written below a fresh folder of the session's checkpoint root;
the returned DataFrame reads what was written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerograph.functions.expressions import NOWHERE
from aerograph.operators import degrees as deg
from aerograph.operators import graph as g
from aerograph.operators import history as h
from aerograph.operators import merge as m
from aerograph.operators import paths as p
from aerograph.operators.iterate import path_exists
from aerograph.operators.ranking import top_k
from aerograph.plans.params import busiest_origin, landmark_set, largest_vertex
from aerograph.session import Scratch
from aerograph.sources import feed, tables
from aerograph.sources.snapshots import SnapshotTable



# ---------------------------------------------------------------- ingest


def ingest_lines(lines: DataFrame, out_folder: str) -> tuple[DataFrame, DataFrame]:
    """Validate lines and write accepted rows and the quarantine in one pass.

    The parse runs once; rows are written to ``out_folder`` partitioned by
    outcome (``accepted`` / ``rejected``).  Returns (accepted, quarantine).
    """
    spark = lines.sparkSession
    parsed = feed.parse_feed_lines(lines).withColumn(
        "outcome", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")))
    parsed.drop("accepted").write.partitionBy("outcome").parquet(out_folder)
    return _read_outcome(spark, out_folder, parsed)


def _read_outcome(spark: SparkSession, out_folder: str, parsed: DataFrame):
    schema = parsed.drop("accepted", "outcome").schema
    frames = []
    for outcome, cols in (("accepted", feed.ACCEPTED_COLUMNS), ("rejected", feed.QUARANTINE_COLUMNS)):
        path = f"{out_folder}/outcome={outcome}"
        # A partition folder exists only if some line had that outcome.
        df = (spark.read.schema(schema).parquet(path) if path_exists(spark, path)
              else spark.createDataFrame([], schema))
        frames.append(df.select(*cols))
    return frames[0], frames[1]


def strict_load(lines: DataFrame, out_folder: str) -> DataFrame:
    """All-or-nothing load: the first rejected line fails the job before any commit."""
    guarded = feed.fail_on_rejects(feed.parse_feed_lines(lines)).select(*feed.ACCEPTED_COLUMNS)
    guarded.write.parquet(out_folder)
    return lines.sparkSession.read.parquet(out_folder)


def flight_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the accepted feed lines; rejected lines go to a quarantine table."""
    out = Scratch(spark, "csv-ingest").path("lines")
    accepted, _ = ingest_lines(tables.flight_lines(spark, folder), out)
    return accepted


def flight_csv_strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the feed lines, or an error when any line is malformed."""
    out = Scratch(spark, "csv-strict").path("flights")
    return strict_load(tables.flight_lines(spark, folder), out)


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file delivery: lines, accepted, rejected, header lines, delivery number, line id range."""
    lines = tables.flight_lines(spark, folder)
    parsed = feed.parse_feed_lines(lines).select("file_name", "landed_at", "line_id", "accepted", "is_header")
    per = (parsed
           .groupBy("file_name", "landed_at")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count_if("accepted").alias("accepted"),
                F.count_if(~F.col("accepted")).alias("rejected"),
                F.count_if("is_header").alias("header_lines"),
                F.min("line_id").alias("first_line_id"),
                F.max("line_id").alias("last_line_id")))
    # One row per delivery of a file: a few rows per window partition.
    w = Window.partitionBy("file_name").orderBy("landed_at")
    return per.select("file_name", "landed_at", "lines", "accepted", "rejected", "header_lines",
                      F.dense_rank().over(w).cast("int").alias("delivery"),
                      "first_line_id", "last_line_id")


# ---------------------------------------------------------------- merges


def upsert_flight_history(table: SnapshotTable, lines: DataFrame) -> DataFrame:
    """Merge accepted feed lines into a history table partitioned by ``fl_date``.

    Only the operating dates that the new lines touch are read, merged and
    rewritten; one version entry publishes them together with every untouched
    date, so the merge is atomic and its cost follows the size of the update.
    Running it again with the same lines changes nothing.
    """
    spark = lines.sparkSession
    winners_path = Scratch(spark, "flight-merge").path("winners")
    m.newest_per_key(feed.accepted_lines(lines)).write.parquet(winners_path)
    winners = spark.read.parquet(winners_path)
    # One value per operating date: a calendar-bounded list.
    dates = [str(r[0]) for r in winners.select("fl_date").distinct().collect()]
    touched = table.read(partitions=dates, schema=tables.FLIGHTS_SCHEMA).select(*tables.FLIGHT_COLUMNS)
    table.commit_partitions(m.merge_flight_winners(touched, winners))
    return table.read(schema=tables.FLIGHTS_SCHEMA).select(*tables.FLIGHT_COLUMNS)


def flight_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the flight history into a date-partitioned table, then merge the landed lines."""
    table = SnapshotTable(spark, Scratch(spark, "flight-history").path("table"), partition_col="fl_date")
    table.commit(tables.flights(spark, folder).select(*tables.FLIGHT_COLUMNS))
    return upsert_flight_history(table, tables.flight_lines(spark, folder))


def flight_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change feed of the history merge, written as a table: one row per flight key of the landed lines."""
    lines = feed.accepted_lines(tables.flight_lines(spark, folder))
    changes = m.flight_changes(tables.flights(spark, folder), m.newest_per_key(lines, with_line_id=True))
    changes.write.parquet(path := Scratch(spark, "flight-changes").path("changes"))
    return spark.read.parquet(path)


def update_route_summary(history: SnapshotTable, summary: SnapshotTable, before: list[str] | None) -> None:
    """Bring the stored ``g.route_summary`` from the history's earlier data folders ``before`` to its present ones.

    Only folders that a merge replaced or added are read: rows of the former are
    subtracted, those of the latter added.  The summary names the history version that it
    counts.  If that is not ``before``, because a run stopped between the two tables or the
    summary is new, everything is counted afresh.
    """
    spark = history.spark

    def version(folders: list[str]) -> str:
        return hashlib.sha256("\n".join(sorted(folders)).encode()).hexdigest()

    def counted(folders: list[str], sign: int) -> DataFrame:
        rows = spark.read.schema(tables.FLIGHTS_SCHEMA).option("recursiveFileLookup", "true")
        rows = rows.parquet(*folders) if folders else spark.createDataFrame([], tables.FLIGHTS_SCHEMA)
        return g.route_summary(rows).withColumn("flights", sign * F.col("flights"))

    now, stored = history.folders() or [], summary.read()
    known = None if stored is None else stored.select("version").first()
    if before is not None and known is not None and known[0] == version(before):
        parts = [stored.drop("version"), counted(sorted(set(before) - set(now)), -1), counted(sorted(set(now) - set(before)), 1)]
    else:
        parts = [counted(now, 1)]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.groupBy("org_id", "origin", "dest_id", "dist").agg(F.sum("flights").alias("flights")).where("flights > 0")
    summary.commit(rows.withColumn("version", F.lit(version(now))))


def merge_with_summary(history: SnapshotTable, summary: SnapshotTable, lines: DataFrame) -> DataFrame:
    """Merge feed lines into the history and update the stored counts per route; returns the ``route_flights``."""
    before = history.folders()
    upsert_flight_history(history, lines)
    update_route_summary(history, summary, before)
    return route_flights(summary.read())


def route_flights(summary: DataFrame) -> DataFrame:
    """``org_id, dest_id, dist, origin_code, flights`` from a ``g.route_summary``."""
    return summary.groupBy("org_id", "dest_id", "dist").agg(
        F.min("origin").alias("origin_code"), F.sum("flights").alias("flights")).select(
        "org_id", "dest_id", "dist", "origin_code", "flights")


def route_summary_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per route of the merged history, kept as a stored table that each merge updates."""
    scratch = Scratch(spark, "route-summary")
    history = SnapshotTable(spark, scratch.path("history"), partition_col="fl_date")
    summary = SnapshotTable(spark, scratch.path("summary"))
    history.commit(tables.flights(spark, folder).select(*tables.FLIGHT_COLUMNS))
    update_route_summary(history, summary, None)
    return merge_with_summary(history, summary, tables.flight_lines(spark, folder))


def airport_master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Add airports seen on flights but missing from the master, as one atomic commit."""
    table = SnapshotTable(spark, Scratch(spark, "airport-master").path("table"))
    current = table.read()
    if current is None:
        current = tables.airports(spark, folder).select(*tables.AIRPORT_COLUMNS)
    table.commit(m.merge_airports(current, tables.flights(spark, folder)))
    return table.read().select(*tables.AIRPORT_COLUMNS)


AIRPORT_MASTER_UPSERT_SQL = """WITH seen AS (
  SELECT id, MIN(code) AS code FROM (SELECT org_id AS id, origin AS code FROM flights
                                     UNION ALL SELECT dest_id, dest FROM flights) GROUP BY id)
SELECT airport_id, code, name, city, country, latitude, longitude, utc_offset_min FROM airports
UNION ALL
SELECT id, code, NULL, NULL, NULL, NULL::DOUBLE, NULL::DOUBLE, NULL::INTEGER FROM seen
WHERE id NOT IN (SELECT airport_id FROM airports)"""


# ---------------------------------------------------------------- reports


def feed_flights(lines: DataFrame) -> DataFrame:
    """Accepted feed lines as flight rows with the loader defaults filled in."""
    return h.fill_defaults(feed.accepted_lines(lines))


def feed_route_summary(lines: DataFrame, label: str, fill_codes: bool = True) -> DataFrame:
    """Parse the lines once into a written ``route_summary`` that the report reads.

    Without ``fill_codes`` an empty airport code stays NULL and is never an airport's label.
    """
    flights = feed_flights(lines) if fill_codes else h.fill_numbers(feed.accepted_lines(lines))
    return g.stored_route_summary(flights, label)


def network_statistics(flights: DataFrame, threshold: int = 1000, k: int = 3) -> DataFrame:
    """One row: network size, degree maxima and the top hubs by in- and out-degree.

    ``flights`` may be flight rows or their ``route_summary`` (whose ``flights``
    column then gives the row count).

    Every figure is computed as a small tagged row; one global aggregate over
    their union assembles the report, so the result has exactly one row even
    for an empty input and no join of single-row tables is needed.
    """
    graph = g.RouteGraph.from_flights(flights, NOWHERE)
    edges, vertices = graph.edges, graph.vertices
    degrees = deg.degree_table(edges)
    ins, outs = deg.in_degrees(edges), deg.out_degrees(edges)

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("metric"), "n", F.lit(None).cast("bigint").alias("id"),
            F.lit(None).cast("string").alias("code"), F.lit(None).cast("int").alias("rank"))

    def best(name: str, df: DataFrame, col: str) -> DataFrame:
        return top_k(df, [F.desc(col), F.asc("id")], 1).select(
            F.lit(name).alias("metric"), F.col(col).cast("bigint").alias("n"), "id",
            F.lit(None).cast("string").alias("code"), F.lit(None).cast("int").alias("rank"))

    def top(name: str, df: DataFrame, col: str) -> DataFrame:
        ranked = g.attach_codes(top_k(df, [F.desc(col), F.asc("id")], k), vertices, "id", "code")
        return ranked.select(F.lit(name).alias("metric"), F.col(col).cast("bigint").alias("n"),
                             "id", "code", "rank")

    def total_flights() -> DataFrame:
        n = F.sum("flights") if "flights" in flights.columns else F.count(F.lit(1))
        return flights.agg(F.coalesce(n, F.lit(0)).cast("bigint").alias("n")).select(
            F.lit("flights").alias("metric"), "n", F.lit(None).cast("bigint").alias("id"),
            F.lit(None).cast("string").alias("code"), F.lit(None).cast("int").alias("rank"))

    parts = [
        total_flights(),
        count("origin_airports", g.airports_distinct(flights)),
        count("airports", vertices),
        count("routes", edges),
        count("long_routes", g.long_routes(edges, threshold)),
        best("max_in", degrees, "in_degree"),
        best("max_out", degrees, "out_degree"),
        best("max_total", degrees, "degree"),
        top("top_in", ins, "in_degree"),
        top("top_out", outs, "out_degree"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)

    def value(name: str, col: str = "n"):
        return F.max(F.when(F.col("metric") == name, F.col(col)))

    def codes(name: str):
        picked = F.sort_array(F.collect_list(F.when(F.col("metric") == name,
                                                    F.struct("rank", "code"))))
        return F.transform(picked, lambda x: x["code"])

    zero = F.lit(0).cast("bigint")
    return rows.agg(
        F.coalesce(value("flights"), zero).alias("flights"),
        F.coalesce(value("origin_airports"), zero).alias("origin_airports"),
        F.coalesce(value("airports"), zero).alias("airports"),
        F.coalesce(value("routes"), zero).alias("routes"),
        F.coalesce(value("long_routes"), zero).alias("long_routes"),
        value("max_in", "id").alias("max_in_id"),
        F.coalesce(value("max_in"), zero).alias("max_in_degree"),
        value("max_out", "id").alias("max_out_id"),
        F.coalesce(value("max_out"), zero).alias("max_out_degree"),
        value("max_total", "id").alias("max_total_id"),
        F.coalesce(value("max_total"), zero).alias("max_total_degree"),
        codes("top_in").alias("top_in_codes"),
        codes("top_out").alias("top_out_codes"))


def network_statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The network statistics job end to end, from the landed CSV lines."""
    summary = feed_route_summary(tables.flight_lines(spark, folder), "network-statistics")
    return network_statistics(summary)


def shortest_itinerary(flights: DataFrame, origin: int | None, destination: int | None) -> DataFrame:
    """One row with the best itinerary between two airports, none if either is no vertex."""
    graph = g.RouteGraph.from_flights(flights)
    roots = graph.vertices.where(F.col("id") == F.lit(origin).cast("bigint")).select(F.col("id").alias("root"))
    state = p.relax(graph.edges, roots, mode=p.PATH, label="itinerary-report").state
    ends = (graph.vertices.where(F.col("id") == F.lit(destination).cast("bigint"))
            .select(F.col("id").alias("destination"))
            .withColumn("origin", F.lit(origin).cast("bigint"))
            .join(roots.select(F.col("root").alias("origin")), "origin", "left_semi"))
    found = state.select(F.col("root").alias("origin"), F.col("id").alias("destination"),
                         F.col("d").cast("double").alias("distance"), "hops", "path")
    row = ends.join(found, ["origin", "destination"], "left")
    # A path has as many entries as legs plus one: a short list per row.
    stops = row.select("origin", "destination", F.posexplode("path").alias("pos", "id"))
    stops = g.attach_codes(stops, graph.vertices, "id", "code")
    codes = (stops.groupBy("origin", "destination")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "code"))),
                              lambda x: x["code"]).alias("codes")))
    return (row.join(codes, ["origin", "destination"], "left")
            .select("origin", "destination", "distance", "hops", "path", "codes"))


def shortest_itinerary_report(spark: SparkSession, folder: str, origin: int | None = None,
                              destination: int | None = None) -> DataFrame:
    """The itinerary job end to end, by default from the busiest origin to the largest vertex id."""
    summary = feed_route_summary(tables.flight_lines(spark, folder), "itinerary-report", fill_codes=False)
    if origin is None:
        origin = busiest_origin(summary)
    if destination is None:
        destination = largest_vertex(g.graph_edges(summary))
    return shortest_itinerary(summary, origin, destination)


def landmark_distance_report(spark: SparkSession, folder: str, set_name: str = "core",
                             start: int | None = None) -> DataFrame:
    """Distance from one airport (the largest vertex id) to each landmark, from the CSV lines."""
    summary = feed_route_summary(tables.flight_lines(spark, folder), "landmark-report")
    return landmark_distances_from(g.graph_edges(summary), tables.landmark_airports(spark, folder), set_name, start)


def landmark_distances_from(edges: DataFrame, landmarks: DataFrame, set_name: str, start: int | None) -> DataFrame:
    """Distance from ``start``, by default the largest vertex id, to each landmark of a set that it reaches."""
    start = largest_vertex(edges) if start is None else start
    roots = (g.vertex_ids(edges).where(F.col("id") == F.lit(start).cast("bigint"))
             .select(F.col("id").alias("root")))
    state = p.relax(edges, roots, mode=p.DISTANCE, label="landmark-report").state
    marks = landmark_set(landmarks, set_name)
    return (state.join(marks, state["id"] == marks["airport_id"], "left_semi")
            .select(F.col("root").alias("start_id"), F.col("id").alias("landmark"),
                    F.col("d").cast("double").alias("distance")))


def flight_file_reports(spark: SparkSession, folder: str, landmarks: str, set_name: str = "core",
                        origin: int | None = None, destination: int | None = None, start: int | None = None,
                        reports: str | None = None) -> DataFrame:
    """All three reports from headerless flight CSV files of any name, as one row.

    ``folder`` is a CSV file or a folder of them, ``landmarks`` the folder that holds the
    ``landmark_airports`` table.  Airports default as in the single reports.  Each report is
    also written in full below the folder ``reports``: ``statistics``, ``itinerary`` and ``landmarks``.
    """
    scratch = Scratch(spark, "file-reports")
    reports = reports or scratch.path("reports")
    feed.read_flight_csv(spark, folder).write.parquet(path := scratch.path("flights"))
    rows = spark.read.parquet(path)
    filled = g.stored_route_summary(h.fill_defaults(rows), "file-statistics")
    plain = g.stored_route_summary(h.fill_numbers(rows), "file-itinerary")
    edges = g.graph_edges(filled)
    origin = busiest_origin(plain) if origin is None else origin
    destination = largest_vertex(edges) if destination is None else destination

    def written(report: DataFrame, name: str) -> DataFrame:
        report.write.parquet(f"{reports}/{name}")
        return spark.read.schema(report.schema).parquet(f"{reports}/{name}")

    statistics = written(network_statistics(filled), "statistics")
    itinerary = written(shortest_itinerary(plain, origin, destination), "itinerary")
    distances = written(landmark_distances_from(edges, tables.landmark_airports(spark, landmarks), set_name, start), "landmarks")
    # One row each, so a constant key puts them side by side.
    way = itinerary.where("path is not null").select(F.lit(1).alias("key"), "distance", "hops", "path", "codes")
    marks = distances.agg(F.map_from_entries(F.collect_list(F.struct("landmark", "distance"))).alias("landmark_distances"))
    return (statistics.withColumn("key", F.lit(1)).join(way, "key", "left").join(marks.withColumn("key", F.lit(1)), "key")
            .select("flights", "airports", "routes", "top_in_codes", "top_out_codes", "distance", "hops", "path", "codes",
                    "landmark_distances"))
