"""Edge history from group documents against a plain replay.  All groups are made up."""

import json
import random

from entitrail.operators.ownership import ownership_history
from tests.helpers import landed, rows_of, ts


def grow(rng, number, parent, depth):
    """A random node with its children."""
    node = {"organisasjonsnummer": number}
    if parent is not None:
        node |= {"parentOrganisasjonsnummer": parent, "grunnlag": rng.choice(["50%", "100%", None])}
    if depth:
        node["children"] = [grow(rng, f"n{rng.randrange(9)}", number, depth - 1) for _ in range(rng.randrange(4))]
    return node


def shown(node, nodes, edges):
    """Numbers of all nodes, and the last basis of every edge in preorder."""
    number, parent = node["organisasjonsnummer"], node.get("parentOrganisasjonsnummer")
    nodes.add(number)
    if parent is not None:
        edges[parent, number] = node["grunnlag"]
    for child in node.get("children", []):
        shown(child, nodes, edges)
    return nodes, edges


def replay(docs):
    """docs: (request key, body, instant) -> versions of every edge."""
    listings = {}
    for key, body, when in sorted(docs, key=lambda d: (d[2], d[0], d[1])):
        nodes, edges = shown(json.loads(body), set(), {})
        for owner in nodes:
            listings.setdefault(owner, {})[when] = {c: b for (p, c), b in edges.items() if p == owner}
    out = []
    for owner, by_time in listings.items():
        current = {}
        for when in sorted(by_time):
            listed = by_time[when]
            for child in [c for c, (basis, _) in current.items() if c not in listed or listed[c] != basis]:
                out.append((owner, child, *current.pop(child), when, False))
            for child, basis in listed.items():
                current.setdefault(child, (basis, when))
        out += [(owner, child, *version, None, True) for child, version in current.items()]
    return out


def test_edges_last_until_a_document_drops_them(spark):
    rng = random.Random(2)
    docs = []
    for _ in range(60):
        top = f"n{rng.randrange(9)}"
        docs.append((top, json.dumps(grow(rng, top, None, 3)), f"2026-09-{rng.randint(1, 28):02d} 00:00:00"))
    rows = [(key, 200, body, when) for key, body, when in docs]
    noise = [("n1", 404, None, "2026-09-05 00:00:00"), ("n1", 200, "<html>", "2026-09-06 00:00:00")]
    got = ownership_history(landed(spark, rows + rows[:9] + noise))
    want = [tuple(ts(x) if isinstance(x, str) and x.startswith("2026") else x for x in v) for v in replay(docs)]
    assert rows_of(got) == rows_of(spark.createDataFrame(want, got.schema))
    assert len(want) > 100


def test_no_documents_give_no_edges(spark):
    assert ownership_history(landed(spark, [])).count() == 0
