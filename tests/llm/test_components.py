"""Connected components against a walk over the links."""

from __future__ import annotations

import random

from fitlake.llm import components


def _roots(links):
    root = {x: x for link in links if link[0] != link[1] for x in link}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_roots_equal_a_walk(spark):
    pick = random.Random(1)
    links = [(pick.randrange(60), pick.randrange(60)) for _ in range(50)] + [(i, i + 1) for i in range(100, 130)]
    found = components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == sorted(_roots(links).items())


def test_stars_are_not_contracted_again(spark, monkeypatch):
    rounds, contract = [], components._stars
    monkeypatch.setattr(components, "_stars", lambda links: rounds.append(1) or contract(links))
    stars = [(1, 5), (7, 1), (2, 3), (3, 2), (4, 4)]
    found = components.components(spark.createDataFrame(stars, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 2), (3, 2), (5, 1), (7, 1)]
    assert not rounds
