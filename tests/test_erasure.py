"""Legal erasure.  All companies, names and addresses are made up for the tests."""

import json

import pytest

from entitrail import schemas
from entitrail.functions.redact_json import redact
from entitrail.plans.history_jobs import erase_companies
from entitrail.sources.tables import TableStore
from tests.helpers import at, data_folder, landed, rows_of, ts

GONE, LIVE, BACK = "811111111", "822222222", "833333333"
DAY = "2026-09-10 00:00:00"
RUN = at("2026-10-01 00:00:00")


def company(number, name, **more):
    return {"organisasjonsnummer": number, "navn": name, "forretningsadresse": {"adresse": [f"{name} road"]}, **more}


def test_only_the_erased_companys_values_go():
    body = '{ "navn" : "Secret \\" AS", "organisasjonsnummer":"1", "slettedato":"2026-01-01", "children": [{"organisasjonsnummer":"2","navn":"Kept"}]}'
    assert redact(body, {"1"}) == body.replace('"Secret \\" AS"', "null")
    assert redact(body, {"2"}) == body.replace('"Kept"', "null")
    assert redact(body, {"3"}) == body
    nested = json.dumps(company("1", "Secret"))
    assert "Secret" not in redact(nested, {"1"}) and json.loads(redact(nested, {"1"}))["forretningsadresse"] is None
    assert redact('{"organisasjonsnummer":7,"navn":"Secret', {"7"}) == '{"organisasjonsnummer":7,"navn":null'


def test_lookups_without_a_number_belong_to_the_company_asked_for():
    assert redact('{"navn":"Secret"}', {"1"}, "1") == '{"navn":null}'
    assert redact('{"navn":"Other"}', {"1"}, "2") == '{"navn":"Other"}'
    assert redact("<p>Secret</p>", {"1"}, "1") is None
    assert redact(None, {"1"}, "1") is None


def test_very_deep_documents():
    depth = 5000
    body = "".join(f'{{"organisasjonsnummer":"{i}","navn":"n{i}","children":[' for i in range(depth)) + "]}" * depth
    assert redact(body, {"4000"}) == body.replace('"n4000"', "null")


@pytest.fixture
def folder(spark, tmp_path):
    lookups = [
        (GONE, 200, json.dumps(company(GONE, "Secret")), DAY),
        (GONE, 200, "Secret <html>", DAY),
        (GONE, 410, None, "2026-09-20 00:00:00"),
        (GONE, 200, json.dumps(company(GONE, "Secret")), "2026-09-20 00:00:00"),
        (GONE, 503, "Secret", "2026-09-21 00:00:00"),
        (LIVE, 200, json.dumps(company(GONE, "Secret")), DAY),
        (LIVE, 200, json.dumps(company(LIVE, "Living")), "2026-09-12 00:00:00"),
        (LIVE, 410, None, "2026-10-02 00:00:00"),
        (BACK, 410, None, DAY),
        (BACK, 200, json.dumps(company(BACK, "Returned")), "2026-09-11 00:00:00"),
    ]
    page = {"_embedded": {"enheter": [company(GONE, "Secret"), company(LIVE, "Living")]}}
    tree = company(LIVE, "Living", children=[company(GONE, "Secret", children=[company(BACK, "Returned")])])
    version = [None, None, "Secret road", None, None, True, None]
    history = [
        (1, GONE, "Secret old", *version, at("2026-08-01 00:00:00"), at(DAY), False),
        (2, GONE, "Secret", *version, at(DAY), None, True),
        (3, LIVE, "Living", *version[:2], "Living road", *version[3:], at(DAY), None, True),
    ]
    staged = [(n, name, None, None, None, f"{name} road", *[None] * 5, None, at(DAY), False, None)
              for n, name in ((GONE, "Secret"), (LIVE, "Living"))]
    return data_folder(
        spark,
        tmp_path / "in",
        entity_responses=landed(spark, lookups),
        search_pages=landed(spark, [("0", 200, json.dumps(page), DAY), ("1", 500, None, DAY)]),
        group_documents=landed(spark, [(LIVE, 200, json.dumps(tree), DAY)]),
        entity_history=spark.createDataFrame(history, schemas.HISTORY),
        entity_staging=spark.createDataFrame(staged, schemas.STAGING),
    )


def test_no_table_holds_an_erased_company_and_a_second_run_changes_nothing(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    history = erase_companies(spark, folder, store, RUN)
    assert rows_of(history, "version_id", "name", "bankrupt", "valid_to", "is_current") == [
        (1, None, None, ts(DAY), False),
        (2, None, None, ts("2026-10-01 00:00:00"), False),
        (3, "Living", True, None, True),
    ]
    assert rows_of(store.read("erased_companies"), "entity_id") == [(GONE,)]
    tables = ["entity_history", "entity_staging", "entity_responses", "search_pages", "group_documents"]
    after = {t: rows_of(store.read(t)) for t in tables}
    assert "Secret" not in str(after)
    for t in tables:
        before = spark.read.parquet(f"{folder}/{t}.parquet")
        assert len(after[t]) == before.count()
        for name in ("Living", "Returned"):
            assert str(after[t]).count(name) == str(before.collect()).count(name)

    again = data_folder(spark, tmp_path / "again", **{t: store.read(t) for t in tables})
    second = TableStore(spark, str(tmp_path / "out2"))
    erase_companies(spark, again, second, RUN)
    assert {t: rows_of(second.read(t)) for t in tables} == after
