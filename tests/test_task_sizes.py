"""How much single tasks of the flight jobs hold; the rows are made up for the tests."""

import datetime as dt

from aerograph.operators import timetable

FLIGHT = "tailnum string, fl_date date, crsdeptime double, org_id long, dest_id long, arrdelay double, depdelaymins double"


def test_aircraft_events_are_not_summed_up_before_they_are_sorted(spark):
    found = timetable.late_aircraft(spark.createDataFrame([], FLIGHT))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate ") == 1


def most_rows(plan) -> int:
    """The most rows that one step of an executed plan gave out."""
    rows = plan.metrics().get("numOutputRows")
    children = plan.children()
    return max([rows.get().value() if rows.isDefined() else 0, *(most_rows(children.apply(i)) for i in range(children.size()))])


def test_flights_are_not_repeated_for_origins_they_cannot_serve(spark):
    # 300 flights from 1 to 0, and 300 airports that are asked for with 0 but have no route to 1.
    start, hour = dt.datetime(2026, 7, 1), dt.timedelta(hours=1)
    times = [start + dt.timedelta(minutes=i) for i in range(300)]
    legs = spark.createDataFrame([(1, 0, at, at + hour) for at in times] + [(1000 + i, 2, at, at + hour) for i, at in enumerate(times)],
                                 "org_id long, dest_id long, departs_at timestamp_ntz, arrives_at timestamp_ntz")
    pairs = spark.createDataFrame([(1000 + i, 0) for i in range(300)], "origin_id long, dest_id long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = timetable.itineraries(legs, pairs)
        assert found.collect() == []
        assert most_rows(found._jdf.queryExecution().executedPlan()) <= 1000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
