"""Changed companies per window of days, from sketches, against exact counts.  All updates are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from entitrail import schemas
from entitrail.operators.activity import companies_between, daily_sketches, rolling_companies
from tests.helpers import UTC

START = dt.date(2026, 8, 1)


@pytest.fixture(scope="module")
def changed():
    """Day number -> companies; days 20 to 60 are quiet."""
    rng = random.Random(1)
    return {d: {f"{rng.randrange(30000):05d}" for _ in range(2500)} for d in (*range(20), *range(61, 75))}


@pytest.fixture(scope="module")
def daily(spark, changed):
    rows = [(0, c, dt.datetime(2026, 8, 1, 12, tzinfo=UTC) + dt.timedelta(d), "Ny") for d, cs in changed.items() for c in cs]
    rows += rows[:50] + [(1, "late", None, "Ny")]
    return daily_sketches(spark.createDataFrame(rows, schemas.FEED_UPDATES)).cache()


def between(changed, first, last):
    return set().union(*(changed.get(d, set()) for d in range(first, last + 1)))


def test_rolling_windows(changed, daily):
    rows = {(r["day"] - START).days: r for r in rolling_companies(daily).collect()}
    assert sorted(rows) == list(range(75))
    for day, r in rows.items():
        now, earlier = between(changed, day - 29, day), between(changed, day - 59, day - 30)
        assert abs(r["companies_est"] - len(now)) <= 0.05 * len(now)
        assert abs(r["returning_est"] - len(now & earlier)) <= 0.05 * len(now | earlier)


def test_any_range(changed, daily):
    for first, last in ((3, 9), (0, 74), (30, 40)):
        sketch = companies_between(daily, F.lit(START + dt.timedelta(first)), F.lit(START + dt.timedelta(last)))
        estimate, exact = sketch.select(F.theta_sketch_estimate("companies")).first()[0] or 0, len(between(changed, first, last))
        assert abs(estimate - exact) <= 0.05 * exact


def test_no_updates(daily):
    assert rolling_companies(daily.where("false")).collect() == []
