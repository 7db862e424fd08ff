"""Rings, effective ownership and common owners on random graphs, against plain computations.

All edges are made up for the tests.
"""

import random

import numpy as np
import pytest

from entitrail import schemas
from entitrail.functions.columns import share_pct
from entitrail.operators.common_owners import common_owners
from entitrail.operators.effective import effective_ownership
from tests.helpers import rows_of


def random_edges(seed, companies=40, extra=25):
    """Trees with some extra edges: rings, joint owners, self-loops, unreadable shares."""
    rng = random.Random(seed)
    pairs = {(rng.randrange(max(c, 1)), c) for c in range(1, companies) if rng.random() < 0.8}
    pairs |= {(rng.randrange(companies), rng.randrange(companies)) for _ in range(extra)}
    return [(f"{a:03d}", f"{b:03d}", rng.choice(["100%", "60", "33.3%", "0.5", "n/a", "0", None])) for a, b in sorted(pairs)]


GRAPHS = {f"random {seed}": random_edges(seed, extra=extra) for seed, extra in ((1, 25), (3, 60))} | {
    "long chain into a ring": [(f"{i:03d}", f"{i + 1:03d}", "100") for i in range(40)] + [("040", "036", "50%"), ("900", "020", "1%"), ("901", "900", "5")],
    "rings joined by one company": [("a", "b", "50"), ("b", "a", "50"), ("b", "c", "50"), ("c", "b", "9"), ("d", "e", "5"), ("c", "d", "5"), ("e", "d", "99.9999"), ("t", "a", "0.0001")],
    "no ring": [("a", "b", "5"), ("a", "a", "5"), ("b", "c", None)],
    "none": [],
}


@pytest.fixture(params=GRAPHS, scope="module")
def graph(request, spark):
    rows = GRAPHS[request.param]
    return rows, spark.createDataFrame(rows + rows[:2], schemas.EDGES)


def reach(rows):
    below = {}
    for a, b, _ in rows:
        below.setdefault(a, set()).add(b)
        below.setdefault(b, set())
    found = {}
    for start in below:
        seen, left = set(), [start]
        while left:
            new = below[left.pop()] - seen
            seen |= new
            left.extend(new)
        found[start] = seen
    return found


def test_effective_ownership(graph, spark):
    rows, edges = graph
    pct = {(r[0], r[1]): float(r[2] or 0) for r in edges.select("parent_id", "child_id", share_pct("basis")).collect() if r[0] != r[1]}
    names = sorted({n for r in rows for n in r[:2]})
    at = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for (a, b), p in pct.items():
        w[at[a], at[b]] = p / 100
    w /= np.maximum(w.sum(0), 1)
    down = reach([(a, b, p) for (a, b), p in pct.items() if p > 0])
    want = {}
    for root in {r[0] for r in rows} - {r[1] for r in rows}:
        below = sorted(down.get(root, ()))
        ids = [at[b] for b in below]
        direct = w[at[root], ids]
        shares = np.linalg.solve(np.eye(len(ids)) - w[np.ix_(ids, ids)].T, direct) if ids else []
        want |= {(root, b): 100 * s for b, s in zip(below, shares)}
    got = {(r[0], r[1]): r[2] for r in effective_ownership(edges).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_common_owners(graph):
    rows, edges = graph
    pct = {(r[0], r[1]): r[2] for r in edges.select("parent_id", "child_id", share_pct("basis")).collect() if r[0] != r[1]}
    owners = {}
    for (a, b), p in pct.items():
        owners.setdefault(b, []).append((1 if p is None else -p, a))

    def chain(c):
        found = [c]
        while c in owners and (c := min(owners[c])[1]) not in found:
            found.append(c)
        return found

    want = []
    for c, own in owners.items():
        if len(own) > 1:
            chains = [chain(o) for _, o in own]
            shared = set.intersection(*map(set, chains))
            want.append((c, len(own), min((next(x for x in ch if x in shared) for ch in chains), default=None) if shared else None))
    assert rows_of(common_owners(edges)) == sorted(want)
