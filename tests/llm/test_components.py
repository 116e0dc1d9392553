"""Connected components against union by hand."""

from __future__ import annotations

import random

import pytest

from farebox.llm.components import connected_components


@pytest.mark.parametrize("kind", ["chain", "random", "none"])
def test_components(spark, kind):
    rng = random.Random(8)
    names = rng.sample(range(10_000), 600)
    links = [] if kind == "none" else list(zip(names, names[1:])) if kind == "chain" else [tuple(rng.sample(names, 2)) for _ in range(330)]
    least = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(least) and {r.node: r.component for r in found} == least
