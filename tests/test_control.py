"""Control over companies and the error of estimated reach.  All holdings are made up."""

import random
from collections import defaultdict
from decimal import Decimal

from entitrail import schemas
from entitrail.operators.control import controlled_companies
from entitrail.operators.hierarchy import reach_with_estimate
from tests.helpers import rows_of


def held_by(owner, controlled, pct):
    held = defaultdict(Decimal)
    for (a, b), share in pct.items():
        if a != b != owner and a in controlled | {owner}:
            held[b] += share
    return {b: s for b, s in held.items() if s > 50}


def smallest_control(pct):
    out = []
    for owner in {a for a, _ in pct}:
        controlled = set()
        while set(found := held_by(owner, controlled, pct)) != controlled:
            controlled = set(found)
        out += [(owner, b, s) for b, s in found.items()]
    return sorted(out)


def control(spark, pct):
    rows = [(a, b, f"{s}%") for (a, b), s in pct.items()]
    return rows_of(controlled_companies(spark.createDataFrame(rows, schemas.EDGES)))


def test_control_through_a_subsidiary(spark):
    pct = {("a", "b"): Decimal(60), ("a", "c"): Decimal(30), ("b", "c"): Decimal(25)}
    assert control(spark, pct) == [("a", "b", Decimal(60)), ("a", "c", Decimal(55))]


def test_control_matches_a_plain_search(spark):
    """Many small random graphs side by side in one table, with rings, self-holdings and joint owners."""
    rng = random.Random(11)
    pct = {
        (f"{g}-{rng.randrange(7)}", f"{g}-{rng.randrange(7)}"): Decimal(rng.choice([10, 30, 40, 51, 100]))
        for g in range(60)
        for _ in range(12)
    }
    assert control(spark, pct) == smallest_control(pct)


def test_unreadable_share_holds_nothing(spark):
    edges = spark.createDataFrame([("a", "b", "n/a"), ("a", "c", None), ("a", "c", None)], schemas.EDGES)
    assert rows_of(controlled_companies(edges)) == [("a", "c", Decimal(100))]


def test_reach_counts_each_company_once(spark):
    edges = [("t", "a", None), ("t", "b", None), ("a", "c", None), ("b", "c", None), ("c", "a", None)]
    got = rows_of(reach_with_estimate(spark.createDataFrame(edges, schemas.EDGES)))
    assert [r[:2] for r in got] == [("t", 4)] and abs(got[0][3]) <= 0.05
