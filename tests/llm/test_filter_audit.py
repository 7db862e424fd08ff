"""The filter audit against a plain replay of every order."""

import re
from collections import Counter
from itertools import permutations

from entitrail.llm.filter_audit import audit_text_filters, filter_interactions


def replay(marked, filters):
    """marked: (part, failed letters, good, toxic) per document."""
    found = {}
    for part in {m[0] for m in marked}:
        own, removed_by = [m for m in marked if m[0] == part], Counter()
        for order in permutations(filters):
            left = own
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[1]]
                left = [m for m in left if f not in m[1]]
                removed_by[f] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in m[1] for m in own) - len(gone), sum(m[1] == {f} for m in own),
                    sum(m[2] for m in gone), sum(m[3] for m in gone),
                ]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {(*k, *v) for k, v in found.items()}


def failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    conditions = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in earlier,
    }
    return {k for k, v in conditions.items() if v}


def test_audit_equals_a_replay(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [
        prose, prose + " 5%", prose.upper(), "word " * 70, None, "", "short", prose, prose, "SHORT #",
        prose.replace(" ", " "), " ".join(f"é{i}É" for i in range(50)), "\x1c".join(prose.split()), prose + "\n" * 9,
    ]
    rows = [(i * 7 % 15, t, None if i % 4 == 0 else "" if i % 4 == 1 else "web") for i, t in enumerate(texts)]
    labels = [(i, i % 2, (i + 1) % 3) for i in range(0, 14, 2)] + [(0, 1, None), (99, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, part string").repartition(3)
    got = audit_text_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    marked = [
        (s or "", failed(t or "", {u or "" for j, u, _ in rows if j < i}), any(a == i and b == 1 for a, b, _ in labels),
         any(a == i and c == 1 for a, _, c in labels))
        for i, t, s in rows
    ]
    assert {tuple(r) for r in got.collect()} == replay(marked, "ABCDE")
    assert got.count() == 2 * 600


def test_large_counts_do_not_run_over(spark):
    many = spark.range(100_000).selectExpr("'a' part", "3 failed", "true good", "false toxic")
    rows = {(r["filter_order"], r["step"]): r for r in filter_interactions(many, "XY").collect()}
    assert rows["XY", 1]["removed"] == rows["XY", 2]["redundant"] == rows["YX", 1]["good_lost"] == rows["YX", 1]["shapley"] == 100_000
    assert rows["XY", 2]["removed"] == rows["XY", 1]["kept"] == rows["XY", 1]["toxic_lost"] == 0


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_text_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
