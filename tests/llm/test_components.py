"""Connected components against a plain walk over made-up graphs."""

from __future__ import annotations

import random

import pytest

from marquee.llm import components
from marquee.llm.stored import Stored


def smallest_by_walking(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        left = [start]
        while left:
            node = left.pop()
            if node not in found:
                found[node] = start
                left += near[node]
    return found


def shuffled(links, seed=4):
    draws = random.Random(seed)
    return draws.sample([draws.choice([(a, b), (b, a)]) for a, b in links], len(links))


def chain(nodes):
    order = random.Random(nodes).sample(range(-nodes, nodes), nodes)
    return list(zip(order, order[1:]))


@pytest.mark.parametrize("links", [
    [], [(3, 3)], [(2, 1), (1, 2), (2, 1)], chain(700) + [(10**15, k) for k in range(10**6, 10**6 + 500)],
    [(draws.randrange(900), draws.randrange(900)) for draws in [random.Random(8)] for _ in range(500)],
])
def test_components_equal_a_plain_walk(spark, links, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 50)
    rows = spark.createDataFrame(shuffled(links), "a long, b long").repartition(7)
    got = components.smallest_reachable(rows, Stored(spark, "components")).collect()
    want = smallest_by_walking([(a, b) for a, b in links if a != b])
    assert sorted(map(tuple, got)) == sorted(want.items())


def test_long_chains_take_few_stored_tables(spark):
    store = Stored(spark, "components")
    rows = spark.createDataFrame(shuffled(chain(3000)), "a long, b long").repartition(8)
    assert {r.component for r in components.smallest_reachable(rows, store).collect()} == {min(map(min, chain(3000)))}
    assert store.count <= 8
