"""Removal of repeated byte strings against a search over every position."""

import random
from collections import Counter

import pytest

from entitrail.llm.repeated_strings import drop_repeated_strings, repeated_strings


def by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), spans))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (30, 60, 120)]
    made = [None, "", "short", "é" * 700, "ab" * 400, prose(300), "x" * 199, "y" * 200]
    made += [prose(rng.randint(0, 80)) + rng.choice(shared) + prose(rng.randint(0, 80)) for _ in range(40)]
    for t in [made[5]] * 8:  # near copies: a character or two differ
        t = list(t)
        for _ in range(rng.randint(1, 4)):
            t[rng.randrange(len(t))] = "Z"
        made.append("".join(t))
    return made + [made[9], made[9], shared[2][:201], shared[2][1:202]]


@pytest.mark.parametrize("length", [200, 71])
def test_matches_search_over_all_positions(spark, texts, length):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeated_strings(rows, length).collect()}
    assert got == dict(enumerate(by_hand(texts, length)))


def test_rows_keep_their_columns(spark, texts):
    docs = [(1, "a" * 300 + "é", 5, "k"), (2, None, 0, None), (3, "b", 1, None), (None, "c" * 10, 10, "row")]
    rows = spark.createDataFrame(docs, "doc_id long, text string, n_chars int, key string")
    got = drop_repeated_strings(rows)
    assert got.schema.names == rows.schema.names
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "é", 1, "k"), (2, None, None, None), (3, "b", 1, None), (None, "c" * 10, 10, "row")], key=str
    )


def test_empty_table(spark):
    assert repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
