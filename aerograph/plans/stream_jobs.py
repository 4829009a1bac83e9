"""Streaming jobs over the landed line table, run to completion.

Each job streams the ``flight_lines`` table of a folder through its
Structured Streaming query (trigger: everything available now), with its
checkpoint and sinks in a fresh folder below ``spark.checkpoint.dir``, and
returns the compacted final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerograph.plans.params import landmark_set
from aerograph.session import Scratch
from aerograph.sources import tables
from aerograph.streaming import line_streams as ls


FILES_PER_BATCH = 1000   # bounds a micro-batch when a large backlog is waiting


def _stream(spark: SparkSession, folder: str, label: str):
    scratch = Scratch(spark, label)
    source = ls.line_stream(spark, tables.table_path(folder, "flight_lines"), FILES_PER_BATCH)
    return source, scratch.path("out"), scratch.path("checkpoint")


def stream_flight_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validated rows of the streamed lines, each accepted line_id exactly once."""
    source, out, ck = _stream(spark, folder, "stream-ingest")
    ls.ingest_stream(source, out, ck)
    return ls.ingested(spark, out)[0]


def stream_route_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per airport pair from the stream, repeated file deliveries ignored."""
    source, out, ck = _stream(spark, folder, "stream-route-counts")
    ls.route_flight_counts_stream(source, out, ck)
    return ls.route_flight_counts(spark, out)


def stream_degree_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Airport in- and out-degrees over the distinct routes seen in the stream."""
    source, out, ck = _stream(spark, folder, "stream-degrees")
    ls.degree_updates_stream(source, out, ck)
    return ls.degree_updates(spark, out)


def stream_daily_airport_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per operating date and origin, with lines landing 4+ days late apart."""
    source, out, ck = _stream(spark, folder, "stream-departures")
    ls.daily_departures_stream(source, out, ck)
    return ls.daily_departures(spark, out)


def stream_new_route_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Airport pairs in the stream that the flight history has never flown."""
    source, out, ck = _stream(spark, folder, "stream-new-routes")
    ls.new_route_alerts_stream(source, tables.flights(spark, folder), out, ck)
    return ls.new_route_alerts(spark, out)


def stream_landmark_distance_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Distances to the core landmarks over the history plus the streamed routes."""
    source, out, ck = _stream(spark, folder, "stream-landmarks")
    marks = landmark_set(tables.landmark_airports(spark, folder), "core")
    ls.landmark_refresh_stream(source, tables.flights(spark, folder), marks, out, ck)
    return ls.landmark_refresh(spark, out)
