"""The version valid at each update, against a search by hand.  All rows are made up."""

import datetime as dt
import random

from entitrail import schemas
from entitrail.operators.valid_at import update_versions
from tests.helpers import UTC

START = dt.datetime(2026, 8, 1, tzinfo=UTC)


def moment(rng):
    return START + dt.timedelta(hours=6 * rng.randrange(60))


def test_equals_a_search_by_hand(spark):
    rng, history = random.Random(2), []
    for i in range(160):  # overlapping, empty and open versions of few companies
        start, end = moment(rng), None if rng.random() < 0.3 else moment(rng)
        history.append((i, f"c{rng.randrange(9)}", f"n{i}", None, "68", None, None, None, None, i % 2 == 0, start, end, end is None))
    updates = [(i, rng.choice(["hot", "c0"] * 3 + [f"c{j}" for j in range(12)]), None if i % 17 == 0 else moment(rng), "Endring") for i in range(500)]
    want = []
    for u in updates:
        valid = [v for v in history if v[1] == u[1] and u[2] and v[10] <= u[2] and (v[11] is None or u[2] < v[11])]
        v = max(valid, key=lambda v: (v[10], v[0]), default=None)
        want.append((*u[:2], v and v[0], v and v[2], v and v[9]))
    got = update_versions(spark.createDataFrame(updates, schemas.FEED_UPDATES), spark.createDataFrame(history, schemas.HISTORY))
    assert sorted((r["update_id"], r["entity_id"], r["version_id"], r["name"], r["in_liquidation"]) for r in got.collect()) == want
    assert sum(w[2] is not None for w in want) > 100
