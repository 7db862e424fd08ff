"""Companies under a new number, against a comparison of all names.  All companies are made up."""

import json
import random

from entitrail.operators.returned import returned_companies
from tests.helpers import landed, rows_of

DAY = "2026-09-10 00:00:00"


def lookup(number, name, area, registered, deleted=False, when=DAY):
    doc = {
        "organisasjonsnummer": number,
        "navn": name,
        "registreringsdatoEnhetsregisteret": registered,
        "forretningsadresse": {"postnummer": area},
    }
    return (number, 200, json.dumps(doc | ({"respons_klasse": "SlettetEnhet"} if deleted else {})), when)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_a_comparison_of_all_names(spark):
    rng = random.Random(8)
    companies = []
    for i in range(500):
        if companies and rng.random() < 0.7:
            name = list(rng.choice(companies)[1])
            for _ in range(rng.randint(0, 1 + len(name) // 4)):
                at = rng.randint(0, len(name))
                name[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "ø", " ", "b"])
            name = "".join(name)
        else:
            name = "".join(rng.choice("abø ") for _ in range(rng.choice([0, 1, 2, 4, 5, 9, 20, 60]))) + rng.choice(["", " as"])
        companies.append((f"8{i:08d}", name, rng.choice(["0001", "0002", None]), f"20{rng.randint(10, 20)}-01-01", rng.random() < 0.4))
    rows = []
    for number, name, area, on, gone in companies:
        rows.append(lookup(number, f" {name.upper()}\t", area, on))
        if gone:
            rows.append((number, 410, None, "2026-09-11 00:00:00"))
    want = []
    for o in (c for c in companies if c[4]):
        for n in (c for c in companies if not c[4] and c[2] == o[2] is not None and c[3] > o[3]):
            a, b = " ".join(o[1].split()), " ".join(n[1].split())
            distance = edits(a, b)
            if a and b and 5 * distance <= max(len(a), len(b)):
                want.append((o[0], n[0], distance))
    assert len(want) > 100 and len({d for *_, d in want}) > 3
    assert rows_of(returned_companies(landed(spark, rows))) == sorted(want)


def test_companies_never_seen_alive_are_left_out(spark):
    rows = [lookup("1", "Same AS", "0001", "2010-01-01", deleted=True), lookup("2", "Same AS", "0001", "2011-01-01")]
    assert returned_companies(landed(spark, rows)).count() == 0
    assert returned_companies(landed(spark, [])).count() == 0
