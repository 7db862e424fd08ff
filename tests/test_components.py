"""Connected components against union-find on many small random graphs at once."""

import random

from entitrail.operators.components import connected_components


def smallest_reachable(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_random_graphs(spark):
    rng = random.Random(5)
    edges = [(0, 5), (1, 4), (2, 4), (2, 5)]
    for g in range(1, 400):
        n = rng.randint(2, 9)
        edges += [(10 * g + rng.randrange(n), 10 * g + rng.randrange(n)) for _ in range(rng.randint(1, 10))]
    edges = [e for e in edges if e[0] != e[1]]
    got = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == smallest_reachable(edges)


def test_no_links(spark):
    rows = spark.createDataFrame([(1, 1), (None, 2)], "x long, y long")
    assert connected_components(rows, "x", "y").collect() == []
