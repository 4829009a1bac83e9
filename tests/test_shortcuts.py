"""Paths of requested pairs over shortcuts, against plain searches and by the size of what is kept."""

import random

from aerograph.operators import paths as p
from aerograph.operators import shortcuts
from aerograph.plans import trip_jobs

EDGES = "src long, dst long, dist int"


def test_equal_to_a_search_from_every_airport(spark, monkeypatch):
    # Small whole distances, some of them 0, so that many best paths tie; ids of ten digits and of one.
    rng = random.Random(1)
    ids = [*range(8), *range(10**9, 10**9 + 32)]
    rows = {(a, rng.choice(ids[:8]), rng.randint(0, 4)) for a in ids for _ in range(rng.randint(0, 2))}
    rows |= {(b, a, w) for a, b, w in rows if rng.random() < 0.8} | {(rng.choice(ids), rng.choice(ids), 2) for _ in range(25)}
    edges = spark.createDataFrame([*rows, (77, 77, 0)], EDGES)
    ends = sorted({x for a, b, _ in rows for x in (a, b)} | {77, 99})
    pairs = spark.createDataFrame([(a, b) for a in ends for b in ends] + [(1, None)], "src long, dst long")
    monkeypatch.setattr(shortcuts, "CORE_LEGS", 60)
    for mode in (p.PATH, p.DISTANCE_HOPS):
        every = p.relax(edges, pairs.selectExpr("src as root"), mode=mode).state.collect()
        assert sorted(map(tuple, shortcuts.best_paths(edges, pairs, mode).collect())) == sorted(map(tuple, every))


def test_requests_do_not_search_the_network_from_each_origin(spark, monkeypatch):
    # 200 airports around 4 hubs.
    edges = spark.createDataFrame([leg for i in range(10, 210) for leg in ((i, i % 4, i), (i % 4, i, i))]
                                  + [(a, b, 5) for a in range(4) for b in range(4) if a != b], EDGES)
    requests = spark.createDataFrame([(i, i, 219 - i) for i in range(10, 210)], "request_id long, origin_id long, dest_id long")
    kept, plain = [], p.relax

    def counted(*args, **options):
        kept.append((found := plain(*args, **options)).state.count())
        return found

    monkeypatch.setattr(shortcuts, "CORE_LEGS", 20)
    monkeypatch.setattr(p, "relax", counted)
    monkeypatch.setattr(shortcuts, "relax", counted)
    assert trip_jobs.itineraries(edges, requests).where("distance = 224 and hops = 3").count() == 200
    assert trip_jobs.fares(edges, requests).where("legs = 3").count() == 200
    assert sum(kept) < 200
