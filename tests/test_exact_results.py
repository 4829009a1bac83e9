"""Cases where rows, fractions or commits could be lost without an error."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerograph.operators import history, paths, sketches
from aerograph.plans import feed_jobs
from aerograph.sources import feed
from aerograph.sources.snapshots import SnapshotTable

# Made-up feed records: 17 fields.
LINE = "1,4,AA,N1,{},1,{},2,BBB,900,905,5,1000,1010,10,60,{}"


def test_csv_files_of_any_name(spark, tmp_folder):
    with open(f"{tmp_folder}/flights.csv", "w") as out:
        out.write(LINE.format(7, "AAA", 300) + "\n" + LINE.format(8, "AAA", 300) + "\n")
    rows = feed.read_flight_csv(spark, tmp_folder).select("flnum", "fl_date").collect()
    assert sorted(map(tuple, rows)) == [(7, None), (8, None)]
    dated = feed.read_flight_csv(spark, tmp_folder, fl_date="2026-07-02")
    assert {r.fl_date for r in dated.collect()} == {dt.date(2026, 7, 2)}


def edges(spark, *rows):
    return spark.createDataFrame(rows, "src long, dst long, dist double")


def test_fractional_and_large_weights(spark):
    roots = spark.createDataFrame([(1,)], "root long")
    for mode in (paths.DISTANCE, paths.DISTANCE_HOPS, paths.PATH):
        found = paths.relax(edges(spark, (1, 2, 0.9), (2, 3, 0.9), (1, 3, 1.0), (3, 4, float(2**44))), roots, mode=mode)
        assert {r.id: r.d for r in found.state.collect()} == {1: 0.0, 2: 0.9, 3: 1.0, 4: 1.0 + 2**44}


def test_heavy_hitters_with_idle_tasks(spark):
    flights = spark.createDataFrame([(1, 2)] * 3, "org_id long, dest_id long").repartition(16)
    assert [tuple(r) for r in sketches.route_heavy_hitters(flights).collect()] == [(1, 2, 3)]
    assert sketches.route_heavy_hitters(flights.where("org_id > 5")).count() == 0


def test_second_of_two_writers_fails(spark, tmp_folder):
    first = SnapshotTable(spark, f"{tmp_folder}/t")
    first.commit(spark.range(1))
    second = SnapshotTable(spark, f"{tmp_folder}/t")
    assert first.read().count() == second.read().count() == 1
    first.commit(spark.range(2))
    with pytest.raises(RuntimeError, match="another writer"):
        second.commit(spark.range(3))
    assert SnapshotTable(spark, f"{tmp_folder}/t").read().count() == 2


def test_reader_ignores_unfinished_commit(spark, tmp_folder):
    table = SnapshotTable(spark, f"{tmp_folder}/t")
    table.commit(spark.range(4))
    with open(f"{tmp_folder}/t/_versions/.draft-left-by-a-crash", "w"):
        pass
    assert table.read().count() == 4


def test_defaults_keep_nan(spark):
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in feed.FEED_FIELDS)
    row = [None] * 17
    row[9] = float("nan")
    got = history.fill_defaults(spark.createDataFrame([row], schema)).first()
    assert got.crsdeptime != got.crsdeptime and got.dist == 0 and got.carrier == ""


def test_lateness_ignores_the_session_time_zone(spark):
    rows = spark.sql("SELECT DATE'2026-03-29' AS fl_date, TIMESTAMP_NTZ'2026-03-29 03:30:00' AS loaded_at")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert history.late_loaded_flights(rows).first().max_lateness_hours == 3.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_report_between_chosen_airports_and_header_audit(spark, tmp_folder):
    texts = [LINE.format(1, "", 300), LINE.format(2, "ABC", 300), "dofM," + LINE.format(3, "ABC", 300)[2:], "dofM,x"]
    lines = spark.createDataFrame([(i, "a_20260701_daily.csv", i, dt.datetime(2026, 7, 1), t) for i, t in enumerate(texts)],
                                  "line_id long, file_name string, line_no int, landed_at timestamp_ntz, line string")
    lines.write.parquet(f"{tmp_folder}/flight_lines.parquet")
    row = feed_jobs.shortest_itinerary_report(spark, tmp_folder, origin=1, destination=2).first()
    assert (row.distance, row.codes) == (300.0, ["ABC", None])
    assert feed_jobs.file_load_audit(spark, tmp_folder).select(F.sum("header_lines")).first()[0] == 2
