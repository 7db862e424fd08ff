"""Owners at a bankruptcy, against a plain walk upwards.  All companies are made up."""

import random

from entitrail import schemas
from entitrail.operators.bankruptcies import bankruptcy_owners
from tests.helpers import at, no_broadcasts, rows_of, ts

EDGES = "parent_id STRING, child_id STRING, valid_from TIMESTAMP, valid_to TIMESTAMP"


def day(n):
    return f"2026-09-{n:02d} 00:00:00"


def version(n, company, name, bankrupt, start, end):
    return (n, company, name, *[None] * 5, bankrupt, None, at(day(start)), end and at(day(end)), end is None)


def valid(start, end, when):
    return start <= when and (end is None or when < end)


def walk(company, when, edges):
    levels, queue = {company: 0}, [company]
    for node in queue:
        for parent, child, start, end in edges:
            if child == node and parent not in levels and valid(start, end, when):
                levels[parent] = levels[node] + 1
                queue.append(parent)
    return {owner: level for owner, level in levels.items() if level}


def test_owners_equal_a_plain_walk(spark):
    rng = random.Random(4)
    names = [f"c{i}" for i in range(25)]
    versions, events = [], []
    for i, company in enumerate(names):
        cuts = sorted(rng.sample(range(1, 28), 4))
        was = None
        for j, start in enumerate(cuts[:-1]):
            bankrupt = rng.choice([True, False, None])
            # Every third company has no version left open.
            end = cuts[j + 1] if j < 2 or i % 3 == 0 else None
            versions.append((len(versions), company, f"{company} v{j}", bankrupt, start, end))
            if bankrupt and j and not was:
                events.append((company, start))
            was = bankrupt
    edges = []
    for _ in range(60):
        start = rng.randint(1, 20)
        edges.append((rng.choice(names), rng.choice(names), start, rng.choice([None, start + rng.randint(1, 8)])))
    # A chain longer than the rounds that are kept apart, and a ring above it.
    edges += [(f"up{i + 1}", f"up{i}", 1, None) for i in range(12)] + [("up0", events[0][0], 1, None), ("up5", "up12", 1, None)]

    want = []
    for company, when in events:
        for owner, level in walk(company, when, edges).items():
            top = not any(c == owner and p != owner and valid(s, e, when) for p, c, s, e in edges)
            name = next((v[2] for v in versions if v[1] == owner and valid(v[4], v[5], when)), None)
            want.append((company, ts(day(when)), owner, level, top, name))
    history = spark.createDataFrame([version(*v) for v in versions], schemas.HISTORY)
    held = spark.createDataFrame([(p, c, at(day(s)), e and at(day(e))) for p, c, s, e in edges], EDGES)
    with no_broadcasts(spark):
        got = bankruptcy_owners(history, held)
    assert len(want) > 30
    assert sorted(rows_of(got), key=str) == sorted(want, key=str)
    assert bankruptcy_owners(history.limit(0), held).count() == 0
