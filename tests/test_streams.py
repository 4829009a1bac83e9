"""Streaming jobs against batch computations of the same rules, and restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerograph.functions.expressions import route_distance
from aerograph.operators import degrees as deg
from aerograph.operators import paths as p
from aerograph.plans import feed_jobs as fj
from aerograph.plans import stream_jobs as sj
from aerograph.sources import feed, tables
from aerograph.streaming import line_streams as ls
from tests.helpers import assert_same, spark_rows


def accepted_with_ids(spark, folder):
    lines = tables.flight_lines(spark, folder)
    return (feed.parse_feed_lines(lines).where("accepted")
            .where(F.col("org_id").isNotNull() & F.col("dest_id").isNotNull()))


def test_ingest_equals_batch(spark, sf001):
    assert_same(spark_rows(sj.stream_flight_ingest(spark, sf001)),
                spark_rows(fj.flight_csv_ingest(spark, sf001)))


def test_route_counts_equal_batch(spark, sf001):
    want = (accepted_with_ids(spark, sf001).dropDuplicates(["file_name", "line_no"])
            .groupBy("org_id", "dest_id").agg(F.count(F.lit(1)).alias("flights")))
    assert_same(spark_rows(sj.stream_route_flight_counts(spark, sf001)), spark_rows(want))


@pytest.mark.parametrize("files", [["first", "again"], ["again", "first"], ["both"]])
def test_files_delivered_again_count_once_in_any_order(spark, sf0001, files):
    lines = tables.flight_lines(spark, sf0001)
    again = lines.withColumns({"line_id": F.col("line_id") + 10**9,
                               "landed_at": F.col("landed_at") + F.expr("INTERVAL 30 DAYS")})
    parts = {"first": lines, "again": again, "both": again.unionByName(lines)}
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(os.path.join(root, "landing"))
    for kind in ("counts", "departures"):
        os.makedirs(os.path.join(root, kind))
    for step, name in enumerate(files):
        stage(spark, parts[name], os.path.join(root, "landing"), f"{step}-{name}")
        source = ls.line_stream(spark, os.path.join(root, "landing"), max_files_per_trigger=1)
        ls.route_flight_counts_stream(source, f"{root}/counts/out", f"{root}/counts/ck")
        ls.daily_departures_stream(source, f"{root}/departures/out", f"{root}/departures/ck")
    want = (accepted_with_ids(spark, sf0001).dropDuplicates(["file_name", "line_no"])
            .groupBy("org_id", "dest_id").agg(F.count(F.lit(1)).alias("flights")))
    assert_same(spark_rows(ls.route_flight_counts(spark, f"{root}/counts/out")), spark_rows(want))
    assert_same(spark_rows(ls.daily_departures(spark, f"{root}/departures/out")),
                spark_rows(batch_departures(lines)))


def test_degrees_equal_batch(spark, sf001):
    routes = (accepted_with_ids(spark, sf001)
              .select(F.col("org_id").alias("src"), F.col("dest_id").alias("dst"),
                      route_distance(F.col("dist")).alias("dist")).distinct())
    want = deg.degree_table(routes).select("id", "in_degree", "out_degree")
    assert_same(spark_rows(sj.stream_degree_updates(spark, sf001)), spark_rows(want))


def batch_departures(lines):
    rows = feed.parse_feed_lines(lines).where("accepted").where(F.col("org_id").isNotNull())
    first = Window.partitionBy("file_name", "line_no").orderBy("landed_at", "line_id")
    once = rows.withColumn("n", F.row_number().over(first)).where("n = 1")
    late = F.col("landed_at") >= F.to_timestamp_ntz(F.date_add("fl_date", 4).cast("string"))
    return (once.groupBy("fl_date", "org_id")
            .agg(F.count_if(~late).alias("departures"), F.count_if(late).alias("late_lines")))


def test_daily_departures_equal_batch(spark, sf001):
    want = batch_departures(tables.flight_lines(spark, sf001))
    assert_same(spark_rows(sj.stream_daily_airport_departures(spark, sf001)), spark_rows(want))


def test_new_route_alerts_equal_batch(spark, sf001):
    flown = tables.flights(spark, sf001).select("org_id", "dest_id").distinct()
    want = (accepted_with_ids(spark, sf001).join(flown, ["org_id", "dest_id"], "left_anti")
            .groupBy("org_id", "dest_id")
            .agg(F.min(F.struct("landed_at", "line_id")).alias("f"), F.count(F.lit(1)).alias("lines"))
            .select("org_id", "dest_id", F.col("f.landed_at").alias("first_landed_at"),
                    F.col("f.line_id").alias("first_line_id"), "lines"))
    assert_same(spark_rows(sj.stream_new_route_alerts(spark, sf001)), spark_rows(want))


def batch_landmarks(spark, folder, lines=None):
    hist = tables.flights(spark, folder).select("org_id", "dest_id", "dist")
    lines = tables.flight_lines(spark, folder) if lines is None else lines
    acc = (feed.parse_feed_lines(lines).where("accepted")
           .where(F.col("org_id").isNotNull() & F.col("dest_id").isNotNull())
           .select("org_id", "dest_id", "dist"))
    edges = (hist.unionByName(acc).select(F.col("org_id").alias("src"), F.col("dest_id").alias("dst"),
                                          route_distance(F.col("dist")).alias("dist")).distinct())
    marks = (tables.landmark_airports(spark, folder).where("set_name = 'core'")
             .select("airport_id").distinct())
    return p.landmark_distances(edges, marks)


def test_landmark_refresh_equals_batch(spark, sf001):
    assert_same(spark_rows(sj.stream_landmark_distance_refresh(spark, sf001)),
                spark_rows(batch_landmarks(spark, sf001)))


def stage(spark, lines, landing, name):
    """Write some lines as one new file in a landing folder."""
    tmp = tempfile.mkdtemp(prefix="run-")
    lines.coalesce(1).write.parquet(os.path.join(tmp, "x"))
    part = [f for f in os.listdir(os.path.join(tmp, "x")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(tmp, "x", part), os.path.join(landing, f"{name}.parquet"))


@pytest.mark.parametrize("kind", ["ingest", "route_counts", "landmarks"])
def test_restart_resumes_without_loss_or_duplicates(spark, sf0001, kind):
    lines = tables.flight_lines(spark, sf0001)
    cut = lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    first, second = lines.where(F.col("line_id") <= cut), lines.where(F.col("line_id") > cut)
    root = tempfile.mkdtemp(prefix="run-")
    landing, out, ck = (os.path.join(root, d) for d in ("landing", "out", "ck"))
    os.makedirs(landing)

    def run():
        source = ls.line_stream(spark, landing, max_files_per_trigger=1)
        if kind == "ingest":
            ls.ingest_stream(source, out, ck)
        elif kind == "route_counts":
            ls.route_flight_counts_stream(source, out, ck)
        else:
            marks = (tables.landmark_airports(spark, sf0001).where("set_name = 'core'")
                     .select("airport_id").distinct())
            ls.landmark_refresh_stream(source, tables.flights(spark, sf0001), marks, out, ck)

    stage(spark, first.where(F.col("line_id") % 2 == 0), landing, "a")
    stage(spark, first.where(F.col("line_id") % 2 == 1), landing, "b")
    run()
    stage(spark, second, landing, "c")
    stage(spark, first.where(F.col("line_id") % 2 == 1), landing, "d")  # a file landing twice
    run()
    all_lines = first.unionByName(second).unionByName(first.where(F.col("line_id") % 2 == 1))
    if kind == "ingest":
        want = feed.accepted_lines(all_lines)
        got = ls.ingested(spark, out)[0]
    elif kind == "route_counts":
        acc = (feed.parse_feed_lines(all_lines).where("accepted")
               .where(F.col("org_id").isNotNull() & F.col("dest_id").isNotNull()))
        want = (acc.dropDuplicates(["file_name", "line_no"]).groupBy("org_id", "dest_id")
                .agg(F.count(F.lit(1)).alias("flights")))
        got = ls.route_flight_counts(spark, out)
    else:
        want = batch_landmarks(spark, sf0001, all_lines)
        got = ls.landmark_refresh(spark, out)
    assert_same(spark_rows(got), spark_rows(want))


def test_each_new_route_alerted_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    landing, out, ck = (os.path.join(root, d) for d in ("landing", "out", "ck"))
    os.makedirs(landing)
    lines = tables.flight_lines(spark, sf0001)
    cut = lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    stage(spark, lines.where(F.col("line_id") <= cut), landing, "a")
    stage(spark, lines.where(F.col("line_id") > cut), landing, "b")
    source = ls.line_stream(spark, landing, max_files_per_trigger=1)
    ls.new_route_alerts_stream(source, tables.flights(spark, sf0001), out, ck)
    sent = ls.alerts_sent(spark, out).groupBy("org_id", "dest_id").count()
    assert sent.where("count > 1").count() == 0
    assert sent.count() == ls.new_route_alerts(spark, out).count()
