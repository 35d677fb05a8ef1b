"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from hostwatch.llm import components


def _components(edges: list) -> dict:
    lowest = {i: i for e in edges if None not in e and e[0] != e[1] for i in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in lowest and b in lowest and lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    return lowest


def _graphs() -> dict:
    rng = random.Random(5)
    chain = list(range(300))
    rng.shuffle(chain)
    return {
        "random": [(rng.randrange(400), rng.randrange(400)) for _ in range(300)],
        "chain": list(zip(chain, chain[1:])),
        "stars": [(c, i) for c in (500, 0, 1000) for i in range(c + 1 if c < 1000 else 700, c + 200 if c < 1000 else 900)] + [(150, 550)],
        "odd": [(1, 1), (None, 2), (3, None), (5, 4), (4, 5), (5, 4), (-7, 5)],
        "empty": [],
    }


@pytest.mark.parametrize("name", list(_graphs()))
@pytest.mark.parametrize("most_hubs", [20, 10_000])
def test_components(spark, monkeypatch, name, most_hubs):
    monkeypatch.setattr(components, "MOST_HUBS", most_hubs)
    edges = _graphs()[name]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r["id"] for r in found})
    assert {r["id"]: r["component"] for r in found} == _components(edges)
