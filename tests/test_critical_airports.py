"""Critical airports against closing every airport in turn."""

import random

import pytest

from aerograph.operators.cuts import critical_vertices


def groups_without(closed, links):
    """Sizes of the groups that closing ``closed`` leaves of its component."""
    near = {v: set() for link in links for v in link}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    sizes, seen = [], {closed}
    for start in near[closed] - {closed}:
        size, todo = 0, [start]
        while todo:
            v = todo.pop()
            if v not in seen:
                seen.add(v)
                size += 1
                todo += near[v]
        if size:
            sizes.append(size)
    return sizes


def random_links(seed):
    rng = random.Random(seed)
    ids = rng.sample(range(1000), 40)
    return [(rng.choice(ids), rng.choice(ids[:k])) for k in (40, 8) for _ in range(16 + 4 * seed)]


CASES = [*map(random_links, range(3)),
         [(i, i + 1) for i in range(12)] + [(20, 21), (21, 22), (22, 20), (22, 23), (30, 30)],     # a chain, a triangle, a loop
         [(0, i) for i in range(1, 15)] + [(3, 4), (5, 6), (6, 7)]]                                 # a hub


@pytest.mark.parametrize("links", CASES)
def test_against_closing_each(spark, links):
    expected = set()
    for v in {v for link in links for v in link}:
        sizes = groups_without(v, links)
        if len(sizes) > 1:
            expected.add((v, len(sizes), sum(sizes) - max(sizes)))
    found = critical_vertices(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_without_links(spark):
    assert critical_vertices(spark.createDataFrame([], "a long, b long")).count() == 0
