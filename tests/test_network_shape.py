"""Backbone, core levels and clustering against plain single-machine versions."""

import random
from itertools import combinations

import pytest

from aerograph.operators.backbone import spanning_links
from aerograph.operators.cohesion import clustering, core_levels
from aerograph.plans import structure_jobs as sj
from tests.helpers import assert_same, duck_rows, spark_rows


def random_links(seed):
    rng = random.Random(seed)
    ids = rng.sample(range(-500, 500), 30)
    return [(rng.choice(ids), rng.choice(ids[:k]), rng.choice([None, -3, 0, 5, 5, 7, 90])) for k in (30, 6) for _ in range(20 + 30 * seed)]


CASES = [*map(random_links, range(3)),
         [(i, i + 1, 10) for i in range(12)] + [(20, 21, 1), (21, 22, 1), (22, 20, 1), (22, 23, 4), (30, 30, 0)],  # a chain, a triangle, a loop
         [(0, i, 20 - i) for i in range(1, 15)] + [(3, 4, 1), (5, 6, 2), (6, 7, 2), (7, 6, 1)]]                  # a hub


def neighbours(links):
    near = {v: set() for a, b, _ in links for v in (a, b)}
    for a, b, _ in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def shortest_forest(links):
    group = {v: v for v in neighbours(links)}
    found = []
    for dist, a, b in sorted((d or 0, min(a, b), max(a, b)) for a, b, d in links if a != b):
        if group[a] != group[b]:
            found.append((a, b, dist))
            group = {v: group[a] if g == group[b] else g for v, g in group.items()}
    return found


def levels(near):
    left, level, k = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        weak = [v for v, n in left.items() if len(n) <= k]
        if not weak:
            k += 1
        for v in weak:
            level[v] = k
            for other in left.pop(v):
                if other in left:
                    left[other].discard(v)
    return level


@pytest.mark.parametrize("links", CASES)
def test_against_plain_versions(spark, links):
    rows, near = spark.createDataFrame(links, "a long, b long, dist int"), neighbours(links)
    assert sorted(map(tuple, spanning_links(rows).collect())) == sorted(shortest_forest(links))
    assert sorted(map(tuple, core_levels(rows).collect())) == sorted((v, len(near[v]), k) for v, k in levels(near).items())
    expected = []
    for v, n in near.items():
        closed = sum(y in near[x] for x, y in combinations(n, 2))
        expected.append((v, len(n), closed, closed / (len(n) * (len(n) - 1) / 2) if len(n) > 1 else None))
    assert sorted(map(tuple, clustering(rows).collect())) == sorted(expected)


def test_without_links(spark):
    none = spark.createDataFrame([], "a long, b long, dist int")
    assert [f(none).count() for f in (spanning_links, core_levels, clustering)] == [0, 0, 0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_on_flights(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(spark_rows(sj.airport_clustering(spark, folder)), duck_rows(folder, sj.AIRPORT_CLUSTERING_SQL))
    groups = sj.airport_components(spark, folder)
    assert sj.network_backbone(spark, folder).count() == groups.count() - groups.select("component").distinct().count()
    core = sj.airport_core_levels(spark, folder)
    assert core.columns == ["id", "neighbours", "level"] and core.where("level > neighbours").count() == 0
