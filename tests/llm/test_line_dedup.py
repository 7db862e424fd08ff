"""Line passages that repeat are removed after their first occurrence, and nothing else is."""

import random

from entitrail.llm.line_dedup import covering, cut, drop_repeated_passages, passage_report


def texts():
    rng = random.Random(8)
    line = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(8))
    passage = "\n".join(line() for _ in range(30))
    made = [None, "", "\n\n\n", "one\ntwo", passage]
    for _ in range(20):
        own = [line() for _ in range(rng.randint(0, 12))]
        own.insert(rng.randint(0, len(own)), passage)
        made.append("\n".join(own))
    few = ["a", "b", "c", "", " "]
    made += ["\n".join(rng.choice(few) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    return made + [made[7], made[7], "d\nd", "e\ne\ne", "f\nf\nf\nf\nf"]


def by_hand(docs):
    """One pass in order: a line goes if it is in a pair that has stood before, apart from this one."""
    first, out = {}, {}
    for i, text in sorted(docs):
        lines = (text or "").split("\n")
        worded = [n for n, x in enumerate(lines) if x.strip()]
        gone = set()
        for a, b in zip(worded, worded[1:]):
            doc, end = first.setdefault("\n".join(lines[a : b + 1]), (i, b))
            if doc != i or end < a:
                gone.update(range(a, b + 1))
        ended = [x + "\n" for x in lines[:-1]] + lines[-1:]
        out[i] = "".join(x for n, x in enumerate(ended) if n not in gone), len(gone)
    return out


def test_matches_one_pass_in_order(spark):
    docs = list(enumerate(texts()))
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    for lines_per_chunk in (3, 8):
        report = passage_report(rows, lines_per_chunk=lines_per_chunk).collect()
        assert {r.doc_id: (r.kept or "", r.n_removed) for r in report} == by_hand(docs)


def test_short_passages_go_whole_wherever_they_stand(spark):
    rng = random.Random(5)
    line = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(6))
    docs, own = [], {}
    for length in range(2, 7):
        for _ in range(12):
            passage = [line() for _ in range(length)]
            for _ in range(2):
                before, after = ([line() for _ in range(rng.randint(0, 4))] for _ in range(2))
                own[len(docs)] = before + after
                docs.append((len(docs), "\n".join(before + passage + after)))
    got = drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))
    for r in got.collect():
        if r.doc_id % 2:
            assert [x for x in r.text.split("\n") if x] == own[r.doc_id]
        else:
            assert r.text == docs[r.doc_id][1]


def test_passage_at_the_end_of_one_text_and_inside_another(spark):
    footer = "\n".join(f"terms of use, part {i}" for i in range(40))
    docs = [(1, footer), (2, footer + "\nmore")]
    got = drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {1: footer, 2: "more"}


def test_covering_keeps_every_line():
    rng = random.Random(2)
    held = lambda spans: {i for a, b in spans for i in range(a, b + 1)}
    for _ in range(500):
        spans = [(a, a + rng.randint(1, 5)) for a in (rng.randrange(20) for _ in range(rng.randint(0, 9)))]
        assert held(covering(spans)) == held(spans)
    assert covering([(1, 2), (2, 3), (3, 4)]) == [(1, 2), (3, 4)]


def test_cut_keeps_every_character():
    for text in texts():
        assert "".join(cut(text or "", 3)) == (text or "")


def test_odd_rows(spark):
    text = "\n".join(f"line {i}" for i in range(40))
    docs = [(1, text, "a"), (1, text, "a"), (None, text, "b"), (2, None, None)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, no string")
    got = drop_repeated_passages(rows)
    assert got.columns == rows.columns
    kept = {(r.doc_id, r.no): r.text for r in got.collect()}
    assert kept[None, "b"] == text and len(kept[1, "a"]) < len(text) and kept[2, None] is None
    assert got.count() == 4 and drop_repeated_passages(rows.limit(0)).count() == 0
