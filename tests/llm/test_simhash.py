"""Fingerprints and groups against a comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from entitrail.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_pairs


def by_hand(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def texts():
    rng = random.Random(2)
    made = [None, "", " \n", "ONE two", "one TWO", "É é İ one"]
    for _ in range(25):
        words = [f"W{rng.randrange(900)}" for _ in range(rng.randint(150, 400))]
        for _ in range(4):
            made.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    return made


def test_fingerprints():
    for text in texts():
        assert fingerprint(text, 3) % (1 << 64) == by_hand(text)


def test_all_close_pairs_are_found_once(spark):
    rng = random.Random(4)
    numbers = {0, -1, 1, -(1 << 63)}
    for _ in range(60):
        n = rng.getrandbits(64)
        for _ in range(4):
            numbers.add(n - (1 << 64) if n >> 63 else n)
            for _ in range(rng.randint(1, 2)):
                n ^= 1 << rng.randrange(64)
    got = [tuple(r) for r in near_pairs(spark.createDataFrame([(n,) for n in numbers], "print long")).collect()]
    want = {(a, b) for a in numbers for b in numbers if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert len(got) == len(set(got)) and set(got) == want


def test_groups(spark):
    docs = list(enumerate(texts()))
    group = {i: i for i, _ in docs}
    prints = {i: by_hand(t) for i, t in docs}
    for _ in docs:
        for i in group:
            group[i] = min(group[j] for j in group if (prints[i] ^ prints[j]).bit_count() <= 3)
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in near_duplicates(rows).collect()}
    assert got == group and len(set(group.values())) < 80
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_odd_rows(spark):
    docs = [(5, "same text here", 1), (5, "same text here", 1), (None, "same text here", 2), (6, None, 3), (7, "", 4)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, print int")
    assert sorted((str(r.doc_id), r.component_id) for r in near_duplicates(rows).collect()) == [
        ("5", None), ("5", None), ("6", 6), ("7", 6), ("None", None),
    ]
    assert sorted(r.print for r in drop_near_duplicates(rows).collect()) == [2, 3]
    assert near_duplicates(rows.limit(0)).count() == 0


def test_no_index_is_broadcast(spark):
    prints = spark.range(50).select(F.xxhash64("id").alias("print"))
    plan = near_pairs(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
