"""Survival curves against a count day by day.  All companies are made up."""

import datetime as dt
import json
import math
import random
from collections import Counter

from entitrail.operators.survival import lifetimes, survival_curves
from tests.helpers import landed

DAY = dt.timedelta(1)


def test_equals_a_count_day_by_day(spark):
    rng, rows, exposure, ended = random.Random(6), [], Counter(), Counter()
    for i in range(80):
        company, born = f"8{i:08d}", dt.date(2026, 9, 1) - dt.timedelta(rng.randrange(-20, 1500))
        states, day = [], dt.date(2026, 8, 1) + dt.timedelta(rng.randrange(10))
        for _ in range(rng.randrange(1, 6)):
            kind = rng.choice(["live", "live", "gone", "dated"])
            gone_on = day - dt.timedelta(rng.randrange(4)) if kind == "dated" else None
            body = {"organisasjonsnummer": company, "naeringskode1": {"kode": rng.choice(["68.100", "41"])}}
            body |= {"registreringsdatoEnhetsregisteret": str(born)} if i % 9 else {}
            body |= {"slettedato": str(gone_on)} if gone_on else {}
            rows.append((company, 410, None, f"{day} 10:00:00") if kind == "gone" else (company, 200, json.dumps(body), f"{day} 10:00:00"))
            states.append((day, kind != "live", gone_on, None if kind == "gone" else body["naeringskode1"]["kode"][:2]))
            day += dt.timedelta(rng.randrange(1, 15))
        known = [s for s in states if s[3]]
        if not i % 9 or not known:
            continue
        last = None
        for s in states:
            last = None if not s[1] else last or s[2] or s[0]
        day, division = states[0][0] + DAY, known[-1][3]
        while day <= (last or dt.date(2026, 10, 20)):
            age = (day - born).days // 365
            exposure[division, age] += 1
            ended[division, age] += day == last
            day += DAY
    rows.append(("x", 404, None, "2026-10-20 00:00:00"))
    want = {}
    for division, age in exposure:
        hazard = sum(365 * ended[k] / exposure[k] for k in exposure if k[0] == division and k[1] <= age)
        want[division, age] = (exposure[division, age], ended[division, age], math.exp(-hazard))
    got = {(r[0], r[1]): tuple(r)[2:] for r in survival_curves(lifetimes(landed(spark, rows))).collect()}
    assert got.keys() == want.keys() and sum(ended.values()) > 10
    assert all(got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2]) for k in want)
