"""Company lookups: routing, quarantine, normalisation, point-in-time lookup and staging.

All company numbers, names and documents here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from entitrail import schemas
from entitrail.operators import entities as EN
from entitrail.sources.landed import latest_per_key
from tests.helpers import at, landed, rows_of, ts

A, B, C, D, M = "812345670", "912345678", "823456781", "934567892", "845678903"


def doc(num, name="Eksempel AS", **extra):
    body = {
        "organisasjonsnummer": num,
        "navn": name,
        "respons_klasse": "Enhet",
        "organisasjonsform": {"kode": "AS", "beskrivelse": "Aksjeselskap"},
        "naeringskode1": {"kode": "68.209", "beskrivelse": "Utleie"},
        "forretningsadresse": {"adresse": ["Gate 1", None, "Bygg B"], "postnummer": "0150",
                               "poststed": "OSLO", "kommunenummer": "0301"},
        "konkurs": False,
        "underAvvikling": None,
        "registreringsdatoEnhetsregisteret": "2001-02-03",
    }
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


@pytest.fixture(scope="module")
def responses(spark):
    return landed(
        spark,
        [
            (A, 200, doc(A, "  Første Navn  "), "2026-08-01 00:00:00"),
            (A, 200, doc(A, "Andre Navn"), "2026-09-01 00:00:00"),
            (A, 200, doc(A, "Andre Navn"), "2026-09-01 00:00:00"),  # exact duplicate
            (B, 410, None, "2026-08-05 00:00:00"),
            (C, 404, '{"error":"not found"}', "2026-08-05 00:00:00"),
            (D, 503, "<html><body>Service Unavailable</body></html>", "2026-08-05 00:00:00"),
            (D, 200, doc(D, forretningsadresse=None, slettedato="2026-07-01",
                         respons_klasse="SlettetEnhet"), "2026-08-05 00:10:00"),
            (M, 200, doc(A, "Fusjonert AS"), "2026-08-06 00:00:00"),  # names another number
            ("856789014", 200, doc("856789014", registreringsdatoEnhetsregisteret="2001-02-30"), "2026-08-06 00:00:00"),
            ("867890125", 200, json.dumps({"navn": "Uten nummer"}), "2026-08-06 00:00:00"),
            ("878901236", 200, "[1, 2", "2026-08-06 00:00:00"),
        ],
    )


def test_routing(responses):
    got = rows_of(EN.route_responses(responses), "request_key", "status", "action")
    assert (A, 200, "parse") in got and (B, 410, "tombstone") in got
    assert (C, 404, "skip") in got and (D, 503, "fail") in got
    assert len([r for r in got if r[0] == A]) == 2  # duplicates appear once


def test_quarantine_reasons(responses):
    got = rows_of(EN.quarantine(responses), "request_key", "reason")
    assert got == [
        ("856789014", "bad_date"),
        ("867890125", "no_key"),
        ("878901236", "not_json"),
        (D, "status"),
    ]


def test_normalize_keeps_text_and_folds_address(responses):
    rows = {r["received_at"]: r for r in EN.normalize_entities(responses).where(F.col("request_key") == A).collect()}
    first = rows[ts("2026-08-01 00:00:00")]
    assert first["name"] == "  Første Navn  "
    assert first["address"] == "Gate 1, Bygg B"
    assert first["bankrupt"] is False and first["in_liquidation"] is None
    assert first["registered_on"] == dt.date(2001, 2, 3) and first["is_deleted"] is False
    d = EN.normalize_entities(responses).where(F.col("request_key") == D).first()
    assert d["address"] == "" and d["postal_code"] is None
    assert d["is_deleted"] is True and d["deleted_on"] == dt.date(2026, 7, 1)


def test_deletions_and_redirects(responses):
    dels = rows_of(EN.deletions(responses), "entity_id", "marker")
    assert dels == [(B, "gone"), (D, "both")]
    assert rows_of(EN.redirected(responses), "request_key", "body_id") == [(M, A)]


def test_lookup_latest_by_run_time(spark, responses):
    keys = spark.createDataFrame([(A,), (B,), (C,), (D,), ("899999990",)], "entity_id string")
    early = {r["entity_id"]: r for r in EN.lookup(keys, responses, at("2026-08-20 00:00:00")).collect()}
    assert early[A]["received_at"] == ts("2026-08-01 00:00:00") and early[A]["usable"]
    assert early[B]["usable"] and early[C]["usable"]
    assert early[D]["status"] == 200 and early[D]["usable"]
    assert early["899999990"]["status"] is None and not early["899999990"]["usable"]
    late = {r["entity_id"]: r for r in EN.lookup(keys, responses, at("2026-11-01 00:00:00")).collect()}
    assert late[A]["received_at"] == ts("2026-09-01 00:00:00")


def test_staging_rows_tombstones_and_merged_keys(spark, responses):
    keys = spark.createDataFrame([(A,), (B,), (C,), (M,)], "entity_id string")
    run_ts = at("2026-11-01 00:00:00")
    rows = {r["entity_id"]: r for r in EN.staging_rows(EN.lookup(keys, responses, run_ts), run_ts).collect()}
    assert set(rows) == {A, B}  # 404 gives nothing; M's document is A's
    assert rows[A]["name"] == "Fusjonert AS"  # the greater key (M > A) wins
    assert rows[B]["is_deleted"] is True and rows[B]["name"] is None and rows[B]["address"] is None
    assert rows[A]["fetched_at"] == ts("2026-11-01 00:00:00")


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, responses):
    old = spark.createDataFrame(
        [(A, "Gammel", None, None, None, "x", None, None, None, True, None, None, at("2026-08-01 00:00:00"), None, None),
         (C, "Urørt", None, None, None, None, None, None, None, None, None, None, at("2026-08-01 00:00:00"), False, None)],
        schemas.STAGING,
    )
    keys = spark.createDataFrame([(A,), (B,)], "entity_id string")
    run_ts = at("2026-11-01 00:00:00")
    rows = EN.staging_rows(EN.lookup(keys, responses, run_ts), run_ts)
    once = EN.upsert_staging(old, rows)
    twice = EN.upsert_staging(once, rows)
    assert rows_of(once) == rows_of(twice)
    got = {r["entity_id"]: r for r in once.collect()}
    assert got[A]["name"] == "Andre Navn" and got[A]["bankrupt"] is False
    assert got[C]["name"] == "Urørt" and got[B]["is_deleted"] is True


def test_latest_response_breaks_ties_by_status_then_body(spark):
    t = "2026-09-01 00:00:00"
    rows = [("1", 200, "a", t), ("1", 200, "b", t), ("1", 200, None, t), ("1", 200, "b", t), ("1", 500, "z", "2026-08-01 00:00:00"),
            ("2", 200, "x", t), ("2", 410, None, t), ("3", 200, None, t)]
    latest = latest_per_key(landed(spark, rows))
    assert rows_of(latest, "request_key", "status", "body") == [("1", 200, "b"), ("2", 410, None), ("3", 200, None)]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "Sort" in x and "body" in x]


def test_mistyped_field_and_trailing_text(spark):
    # Made-up bodies: an address given as text, and a page appended to an object.
    t = "2026-09-01 00:00:00"
    good = '{"organisasjonsnummer": "1", "navn": "A", "forretningsadresse": "Gata 1", "konkurs": false}'
    rows = [("1", 200, good, t), ("2", 200, good + "<html></html>", t), ("3", 200, "[1]", t), ("4", 200, "{broken}", t), ("5", 200, None, t)]
    assert rows_of(EN.normalize_entities(landed(spark, rows)), "request_key", "entity_id", "name", "address") == [("1", "1", "A", "")]
    assert rows_of(EN.quarantine(landed(spark, rows)), "request_key", "reason") == [(k, "not_json") for k in "2345"]
