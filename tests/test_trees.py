"""Group-structure documents flattened into edges, deduplicated and upserted.

Documents and numbers here are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from entitrail import schemas
from entitrail.operators import trees as TR
from tests.helpers import landed, rows_of


def node(num, parent=..., basis=..., children=...):
    n = {"organisasjonsnummer": num, "navn": f"Selskap {num}"}
    if parent is not ...:
        n["parentOrganisasjonsnummer"] = parent
    if basis is not ...:
        n["grunnlag"] = basis
    if children is not ...:
        n["children"] = children
    return n


def deep_chain(depth):
    leaf = node(f"9{depth:08d}", f"9{depth - 1:08d}", "100%")
    for i in range(depth - 1, 0, -1):
        leaf = node(f"9{i:08d}", f"9{i - 1:08d}", "100%", [leaf])
    return leaf


def test_flatten_preorder_any_depth(spark):
    doc = node("900000000", children=[
        node("800000001", "900000000", "60%", [node("800000003", "800000001", None)]),
        node(None, "900000000", "10%", [node("800000004", "800000002", "5%")]),
        node("800000002", "900000000", "40%", None),
        deep_chain(55),
    ])
    docs = landed(spark, [("900000000", 200, json.dumps(doc), "2026-09-01 00:00:00")])
    flat = TR.flatten_trees(docs.select("request_key", "received_at", "body"), ["request_key", "received_at"])
    got = rows_of(flat, "node_pos", "parent_id", "child_id", "basis")
    assert got[:4] == [
        (1, "900000000", "800000001", "60%"),
        (2, "800000001", "800000003", None),
        (4, "800000002", "800000004", "5%"),  # parent field, not the enclosing node
        (5, "900000000", "800000002", "40%"),
    ]
    assert len(got) == 4 + 55 and got[-1][0] == 5 + 55


def test_very_deep_and_broken_documents(spark):
    """Chains of made-up companies, the deepest beyond what Python's own parser reads."""
    def chain(depth):
        opened = "".join(f'{{"organisasjonsnummer":"{i}","parentOrganisasjonsnummer":"{i - 1}","grunnlag":"\\u00e6 {i}","children":[' for i in range(depth))
        return opened + "]}" * depth

    bodies = {"a": chain(2000), "b": chain(30000), "broken": chain(30000)[:-7], "short": chain(3)[:-1], "list": "[]", "text": "x", "none": None}
    docs = landed(spark, [(k, 200, b, "2026-09-01 00:00:00") for k, b in bodies.items()])
    edges = TR.flatten_trees(docs.select("request_key", "body"), ["request_key"])
    per_doc = {r["request_key"]: (r["n"], r["last"]) for r in edges.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("node_pos", "child_id", "basis")).alias("last")).collect()}
    assert {k: (n, tuple(last)) for k, (n, last) in per_doc.items()} == {
        "a": (1999, (1999, "1999", "æ 1999")), "b": (29999, (29999, "29999", "æ 29999"))}


def test_dedupe_last_wins_and_upsert_keeps_edges(spark):
    flat = spark.createDataFrame(
        [(1, 1, "P", "C", "10%"), (1, 2, "P", "C", None), (2, 1, "P", "D", "5%")],
        "seed_pos int, node_pos int, parent_id string, child_id string, basis string",
    )
    dd = TR.dedupe_edges(flat, ["seed_pos", "node_pos"])
    assert rows_of(dd) == [("P", "C", None), ("P", "D", "5%")]
    stored = spark.createDataFrame([("P", "C", "99%"), ("Q", "C", "1%"), ("Q", "C", "1%")], schemas.EDGES)
    assert rows_of(TR.upsert_edges(stored, dd)) == [("P", "C", None), ("P", "D", "5%"), ("Q", "C", "1%")]


def test_seeds_caps_and_flags(spark):
    hits = [{"organisasjonsnummer": f"8{i:08d}", "naeringskode1": {"kode": "68.100" if i % 5 else "41.0"},
             "konkurs": False, "erIKonsern": [True, "true", 1, None][i % 4]} for i in range(300)]
    pages = [json.dumps({"_embedded": {"enheter": hits[i:i + 100]}}) for i in range(0, 300, 100)]
    df = landed(spark, [(f"{n:010d}", 200, p, "2026-09-01 00:00:00") for n, p in enumerate(pages)])
    seeds = rows_of(TR.group_seeds(df), "seed_pos", "entity_id")
    expected = [f"8{i:08d}" for i in range(300) if i % 5 and i % 4 == 0]
    first100 = [f"8{i:08d}" for i in range(300) if i % 5][:100]
    want = [e for e in expected if e in first100][:20]
    assert [s[1] for s in seeds] == want and [s[0] for s in seeds] == list(range(1, len(want) + 1))
    assert len(rows_of(TR.group_seeds_all(df))) == len(expected)
