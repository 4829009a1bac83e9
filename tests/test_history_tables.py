"""The change feed and the stored route counts that go with the history merge, and the reports from CSV files."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aerograph.__main__ import main
from aerograph.operators import graph as g
from aerograph.operators import merge as m
from aerograph.plans import feed_jobs
from aerograph.sources import feed, tables
from aerograph.sources.snapshots import SnapshotTable

KEY = ["fl_date", "carrier", "flnum", "org_id"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_against_plain_comparison(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    old, newest = defaultdict(list), {}
    for row in tables.flights(spark, folder).collect():
        old[tuple(row[k] for k in KEY)].append(row)
    for row in feed.accepted_lines(tables.flight_lines(spark, folder)).collect():
        key = tuple(row[k] for k in KEY)
        if None not in key and (key not in newest or (row.landed_at, row.line_id) > (newest[key].landed_at, newest[key].line_id)):
            newest[key] = row
    expected = Counter()
    for key, row in newest.items():
        fields = tuple(c for c in tables.FEED_COLUMNS if any(o[c] != row[c] for o in old[key]))
        change = "insert" if not old[key] else "update" if fields else "unchanged"
        expected[(*key, change, fields, len(old[key]), row.line_id, row.landed_at)] += 1
    found = feed_jobs.flight_history_changes(spark, folder).collect()
    assert Counter((*r[:5], tuple(r.changed_fields), *r[6:]) for r in found) == expected


def test_second_merge_changes_nothing(spark, sf0001):
    lines = feed.accepted_lines(tables.flight_lines(spark, sf0001))
    merged = m.merge_flights(tables.flights(spark, sf0001), lines)
    changes = m.flight_changes(merged, m.newest_per_key(lines, with_line_id=True))
    assert {r.change for r in changes.select("change").distinct().collect()} == {"unchanged"}


def test_route_counts_follow_every_merge(spark, sf0001, tmp_folder):
    history = SnapshotTable(spark, f"{tmp_folder}/history", partition_col="fl_date")
    summary = SnapshotTable(spark, f"{tmp_folder}/summary")
    history.commit(tables.flights(spark, sf0001).select(*tables.FLIGHT_COLUMNS))
    lines = tables.flight_lines(spark, sf0001)
    half = lines.agg(F.percentile_approx("landed_at", 0.5)).first()[0]

    def fresh():
        return Counter(map(tuple, feed_jobs.route_flights(g.route_summary(history.read(schema=tables.FLIGHTS_SCHEMA))).collect()))

    for part in (lines.where(F.col("landed_at") <= half), lines.where(F.col("landed_at") > half), lines):
        assert Counter(map(tuple, feed_jobs.merge_with_summary(history, summary, part).collect())) == fresh()
    # A merge whose summary was never written is made up for by the next one.
    extra = lines.limit(1).select("line_id", "file_name", "line_no", "landed_at", F.lit(
        "3,5,ZZ,N1,1,901,AAA,902,BBB,1000,1000,0,1100,1100,0,60,500").alias("line"))
    feed_jobs.upsert_flight_history(history, extra)
    assert Counter(map(tuple, feed_jobs.merge_with_summary(history, summary, lines).collect())) == fresh()
    assert feed_jobs.route_flights(summary.read()).where("org_id = 901").count() == 1
    whole = Counter(map(tuple, feed_jobs.route_summary_snapshot(spark, sf0001).collect()))
    assert sum(whole.values()) == len(whole) and sum(fresh().values()) == len(whole) + 1


def test_reports_from_a_csv_file(spark, sf0001, tmp_folder):
    """From the command line, on a file without a date in its name; equal to the three single reports."""
    lines = tables.flight_lines(spark, sf0001).select("line").collect()
    with open(f"{tmp_folder}/flights.csv", "w", newline="") as file:
        file.write("".join(f"{r.line}\n" for r in lines if r.line is not None and "\n" not in r.line))
    assert main(["flight_file_reports", f"{tmp_folder}/flights.csv", "--output", f"{tmp_folder}/all", "--set",
                 f"landmarks={sf0001}", "--set", f"reports={tmp_folder}/each"]) == 0
    row = spark.read.parquet(f"{tmp_folder}/all").first()
    statistics = feed_jobs.network_statistics_report(spark, sf0001).first()
    assert row[:5] == tuple(statistics[c] for c in ("flights", "airports", "routes", "top_in_codes", "top_out_codes"))
    way = feed_jobs.shortest_itinerary_report(spark, sf0001).first()
    assert row[5:9] == ((way.distance, way.hops, way.path, way.codes) if way and way.path else (None,) * 4)
    marks = feed_jobs.landmark_distance_report(spark, sf0001).collect()
    assert row.landmark_distances == {r.landmark: r.distance for r in marks}
    assert spark.read.parquet(f"{tmp_folder}/each/landmarks").count() == len(marks)
