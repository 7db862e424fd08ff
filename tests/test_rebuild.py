"""History rebuilt from lookups, against a plain replay.  All companies are made up."""

import json
import random

from entitrail import schemas
from entitrail.operators.history import integrity
from entitrail.operators.rebuild import company_states, rebuild_history, repair_history
from tests.helpers import at, landed, rows_of, ts

A = "812345670"


def lookup(name, deleted=False, num=A):
    doc = {"organisasjonsnummer": num, "navn": name}
    return json.dumps(doc | ({"respons_klasse": "SlettetEnhet"} if deleted else {}))


def replay(states):
    """(name or None when deleted, instant) in time order -> versions (name, from, to)."""
    versions, current = [], None
    for name, when in states:
        if current is not None and current[0] != name:
            versions.append((*current, when))
            current = None
        if current is None and name is not None:
            current = (name, when)
    return versions + ([(*current, None)] if current else [])


def test_every_change_of_state_makes_a_version(spark):
    rng = random.Random(3)
    rows, want = [], []
    for company in range(30):
        num = f"8{company:08d}"
        times = sorted(rng.sample(range(24 * 6), rng.randint(1, 25)))
        states = []
        for t in times:
            when = f"2026-09-{t // 24 + 1:02d} {t % 24:02d}:00:00"
            name = rng.choice(["", "x", "y", None])
            states.append((name, ts(when)))
            rows.append((num, 410, None, when) if name is None and rng.random() < 0.5
                        else (num, 200, lookup(name or "", name is None, num), when))
            rows += [rows[-1]] * rng.randint(0, 1) + [(num, 404, None, when), (num, 200, "<html>", when)]
        want += [(num, *v) for v in replay(states)]
    got = rows_of(rebuild_history(landed(spark, rows)), "entity_id", "name", "valid_from", "valid_to")
    assert got == sorted(want, key=lambda r: r[:3])


def test_greatest_lookup_of_one_instant_counts(spark):
    when = "2026-09-01 00:00:00"
    got = rebuild_history(landed(spark, [(A, 200, lookup("a"), when), (A, 200, lookup("b"), when)]))
    assert rows_of(got, "name") == [("b",)]
    assert rebuild_history(landed(spark, [])).count() == 0


def test_repair_leaves_no_issue_and_is_final(spark):
    rng = random.Random(5)
    rows = []
    for v in range(300):
        start = rng.randint(1, 25)
        end = rng.choice([None, rng.randint(1, 28)])
        rows.append((v, f"c{v % 60}", *[None] * 8, at(f"2026-09-{start:02d} 00:00:00"),
                     end and at(f"2026-09-{end:02d} 00:00:00"), end is None))
    once = repair_history(spark.createDataFrame(rows, schemas.HISTORY)).where("NOT removed").drop("removed")
    assert integrity(once).count() == 0
    again = repair_history(once)
    assert again.where("removed").count() == 0
    assert rows_of(again.drop("removed"), *once.columns) == rows_of(once)


def test_a_body_is_parsed_only_once(spark, capsys):
    company_states(landed(spark, [(A, 200, lookup("First"), "2026-09-01 09:00:00")])).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    # The text is written twice, for the object and for the length of its list, but in one step, which shares it.
    assert plan.count("from_json(") == 2
