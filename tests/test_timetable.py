"""Next flights of trip requests against trying all itineraries; the timetables are made up for the tests."""

import datetime as dt
import random

import pytest

from aerograph.operators import timetable
from aerograph.plans import trip_jobs
from aerograph.sources import feed, tables

START = dt.datetime(2026, 7, 1)
LEGS = "org_id long, dest_id long, departs_at timestamp_ntz, arrives_at timestamp_ntz"
REQUESTS = "request_id long, requested_at timestamp_ntz, origin_id long, dest_id long"


def best(request, legs, connect=45):
    """``legs, via, departs_at, arrives_at`` of the best itinerary, by trying all of them."""
    _, since, origin, destination = request
    if None in (since, origin, destination) or origin == destination:
        return (None,) * 4
    found = []
    for org, via, departs, arrives in legs:
        if org != origin or departs < since:
            continue
        if via == destination:
            found.append((arrives, 1, START - departs, None, departs))
        for org2, dest2, departs2, arrives2 in legs:
            if org2 == via and dest2 == destination and departs2 >= arrives + dt.timedelta(minutes=connect):
                found.append((arrives2, 2, START - departs, via, departs))
    if not found:
        return (None,) * 4
    arrives, n, _, via, departs = min(found, key=lambda x: (*x[:3], x[3] or 0))
    return n, via, departs, arrives


@pytest.mark.parametrize("seed", range(3))
def test_next_flights_against_all_itineraries(spark, seed):
    rng = random.Random(seed)

    def moment(days):
        return START + dt.timedelta(minutes=15 * rng.randrange(days * 96))     # coarse times, so that ties occur

    legs = []
    for _ in range(120):
        departs = moment(4)
        legs.append((rng.randrange(6), rng.randrange(6), departs, departs + dt.timedelta(minutes=15 * rng.randint(1, 20))))
    requests = [(i, moment(5), rng.randrange(7), rng.choice([*range(7), None])) for i in range(150)]
    requests += [(150, None, 1, 2), (151, START, None, 2)] + [(200 + i, START, 1, 2) for i in range(20)]
    found = timetable.next_flights(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(legs + legs[:9], LEGS))
    assert sorted(map(tuple, found.collect())) == [(r[0], *best(r, legs)) for r in requests]
    assert any(row.legs == 2 for row in found.collect())


def test_job_on_landed_lines(spark, sf0001):
    offsets = {r.airport_id: r.utc_offset_min for r in tables.airports(spark, sf0001).collect()}
    legs = set()
    for r in feed.accepted_lines(tables.flight_lines(spark, sf0001)).collect():
        time, span = r.crsdeptime, r.crselapsedtime
        if (None in (r.org_id, r.dest_id, time, span) or offsets.get(r.org_id) is None or time % 1 or span % 1 or span <= 0
                or not 0 <= time <= 2359 or time % 100 >= 60):
            continue
        departs = dt.datetime.combine(r.fl_date, dt.time()) + dt.timedelta(
            hours=time // 100, minutes=time % 100 - offsets[r.org_id])
        legs.add((r.org_id, r.dest_id, departs, departs + dt.timedelta(minutes=span)))
    requests = tables.trip_requests(spark, sf0001).select("request_id", "requested_at", "origin_id", "dest_id").collect()
    found = trip_jobs.trip_request_next_flights(spark, sf0001).collect()
    assert sorted(map(tuple, found)) == sorted((r[0], *best(r, legs)) for r in map(tuple, requests))
