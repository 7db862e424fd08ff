"""Ownership graph: paths, shares, cycles and components against brute force.

The graph is made up for the tests: a tree with a diamond, a cycle below a
root, a self-loop, a ring without a top company and a deep chain.
"""

from decimal import Decimal

import pytest

from entitrail import schemas
from entitrail.operators import hierarchy as H
from tests.helpers import no_broadcasts, rows_of

EDGES = [
    ("R1", "A", "100%"), ("R1", "B", "35 %"), ("B", "C", "17.5%"), ("A", "C", "33,5%"),
    ("C", "D", None), ("D", "B", "n/a"), ("C", "C", "1%"), ("R1", "A", "100%"),
    ("X", "Y", "50%"), ("Y", "Z", "50%"), ("Z", "X", "50%"),
    ("R2", "E", "1.2.3"), ("E", "F", "ca. 50%"),
] + [(f"L{i}", f"L{i + 1}", "99%") for i in range(60)]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, schemas.EDGES)


def brute_paths():
    out = {}
    distinct = sorted(set(EDGES), key=lambda e: (e[0], e[1], e[2] or ""))
    children = {e[1] for e in distinct}
    roots = sorted({e[0] for e in distinct} - children)

    def pct(basis):
        digits = "".join(ch for ch in (basis if basis is not None else "100") if ch in "0123456789.")
        if digits == "" or digits.count(".") > 1 or not any(ch.isdigit() for ch in digits):
            return None
        return Decimal(digits)

    def walk(path, frac):
        out[" > ".join(path)] = (path[0], path[-1], len(path) - 1, frac)
        for p, c, b in distinct:
            if p == path[-1] and c not in path:
                f = pct(b)
                walk(path + [c], None if frac is None or f is None else frac * f / 100)

    for r in roots:
        walk([r], Decimal(1))
    return out


def test_roots(edges):
    assert rows_of(H.group_roots(edges)) == [("L0",), ("R1",), ("R2",)]


def test_paths_match_brute_force(edges):
    want = brute_paths()
    got = {r["path"]: r for r in H.group_shares(H.trace_paths(edges)).collect()}
    assert set(got) == set(want)
    for path, (root, node, level, frac) in want.items():
        r = got[path]
        assert (r["root_id"], r["node_id"], r["level"]) == (root, node, level)
        expect = None if frac is None else (frac * 100).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert r["cumulative_pct"] == expect, path


def test_share_rounding_is_decimal(edges):
    got = {r["path"]: r["cumulative_pct"] for r in H.group_shares(H.trace_paths(edges)).collect()}
    assert got["R1 > B > C"] == Decimal("6.13")
    assert got["L0 > L1 > L2 > L3 > L4 > L5 > L6 > L7 > L8 > L9 > L10"] == Decimal("90.44")


def test_share_parse_examples(spark):
    texts = ["100%", "50.5 %", ">50%", "33,5%", "50-66%", "ca. 50%", "", "n/a", "1.2.3", ".", "ca. 50.5%", None]
    df = spark.createDataFrame([("P", f"C{i}", t) for i, t in enumerate(texts)], schemas.EDGES)
    got = {r["basis"]: (r["pct"], r["malformed"]) for r in H.parse_shares(df).collect()}
    assert got["100%"] == (Decimal("100"), False) and got[">50%"][0] == Decimal("50")
    assert got["33,5%"][0] == Decimal("335") and got["50-66%"][0] == Decimal("5066")
    assert got["ca. 50%"][0] == Decimal("0.5") and got[None][0] == Decimal("100")
    assert got[""] == (None, False) and got["n/a"] == (None, False)
    assert got["1.2.3"] == (None, True) and got["."] == (None, True) and got["ca. 50.5%"] == (None, True)


def test_cycle_steps_and_rootless(edges):
    traced = H.trace_paths(edges)
    dropped = rows_of(H.dropped_cycle_steps(traced, edges), "path", "child_id")
    assert ("R1 > B > C", "C") in dropped and ("R1 > B > C > D", "B") in dropped
    rootless = rows_of(H.rootless_nodes(edges))
    assert rootless == [("X",), ("Y",), ("Z",)]


def test_components_match_union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, c, _ in EDGES:
        a, b = find(p), find(c)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {n for e in EDGES for n in e[:2]}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = sorted((n, min(members[find(n)]), len(members[find(n)])) for n in nodes)
    assert rows_of(H.group_components(edges)) == want


def test_multi_parent_and_sizes(edges):
    mp = rows_of(H.multi_parent_children(edges))
    assert ("B", 2, ["D", "R1"], ["n/a", "35 %"]) in mp
    sizes = {r["root_id"]: r for r in H.group_sizes(H.group_paths(H.trace_paths(edges))).collect()}
    assert sizes["L0"]["max_level"] == 60 and sizes["L0"]["companies"] == 61


def test_reach_counts_distinct_nodes(edges):
    pairs = rows_of(H.reachable_pairs(edges))
    assert len([p for p in pairs if p[0] == "R1"]) == 5


def test_reachability_survives_many_diamonds(spark):
    """Thirty diamonds in a row have a billion paths but ninety-one companies."""
    rows = []
    for i in range(30):
        top, low = f"n{i:02}", f"n{i + 1:02}"
        rows += [(top, f"{top}l", "50%"), (top, f"{top}r", "50%"), (f"{top}l", low, "50%"), (f"{top}r", low, "50%")]
    rows += [("ring1", "ring2", None), ("ring2", "ring1", None)]
    edges = spark.createDataFrame(rows, "parent_id string, child_id string, basis string")
    assert rows_of(H.rootless_nodes(edges)) == [("ring1",), ("ring2",)]
    assert H.reachable_pairs(edges).where("root_id = 'n00'").count() == 91


def test_rounds_broadcast_nothing(spark, edges):
    few = edges.where("parent_id NOT LIKE 'L%'")
    with no_broadcasts(spark):
        traced = H.trace_paths(few)
        assert traced.count() > H.reachable_pairs(few).count() > 0
        assert H.dropped_cycle_steps(traced, few).count() > 0


def test_reach_is_estimated_one_company_at_a_time(spark):
    pair = spark.createDataFrame([("A", "B", "50%")], schemas.EDGES)
    for reach in (H.approx_group_reach(pair), H.reach_with_estimate(pair)):
        plan = reach._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" in plan and "HashAggregate" not in plan
