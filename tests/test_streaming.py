"""Stream jobs over a hand-made landing folder: daily batches, cursor and replay.

Pages, lookups and numbers here are made up for the tests.
"""

import json
import os

import pytest

from entitrail import schemas
from entitrail.sources.tables import TableStore
from tests.helpers import at, feed_page, landed, rows_of

A, B = "812345670", "912345678"


def land(spark, folder, day_rows):
    """Write one Parquet file per day, stamped in day order."""
    for i, rows in enumerate(day_rows):
        path = os.path.join(folder, f"day={i:03d}")
        landed(spark, rows).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))


def company(num, name):
    return json.dumps({"organisasjonsnummer": num, "navn": name, "konkurs": False,
                       "forretningsadresse": {"adresse": ["Gate 1"]}})


@pytest.fixture()
def feed_landing(spark, tmp_path):
    days = [
        [("000000000001", 200, feed_page([(5, None, A, "Ny"), (6, None, B, "Ny")]), "2026-09-01 10:00:00")],
        [("000000000002", 200, feed_page([(6, None, B, "Ny"), (7, None, A, "Endring")]), "2026-09-02 10:00:00"),
         ("000000000001", 200, feed_page([(5, None, A, "Ny"), (6, None, B, "Ny")]), "2026-09-02 11:00:00")],
        [("000000000000", 200, feed_page([(3, None, B, "Endring")]), "2026-09-03 10:00:00"),
         ("000000000003", 503, None, "2026-09-03 10:00:00")],
    ]
    folder = str(tmp_path / "landing")
    land(spark, folder, days)
    return folder


def seeded(spark, tmp_path, cursor_id=4):
    seed = tmp_path / "seed"
    spark.createDataFrame([("enheter", at("2026-08-20 00:00:00"), cursor_id)], schemas.CURSOR).write.parquet(
        str(seed / "load_cursor"))
    spark.createDataFrame([], schemas.STAGING).write.parquet(str(seed / "entity_staging"))
    spark.createDataFrame([], schemas.HISTORY).write.parquet(str(seed / "entity_history"))
    return TableStore(spark, str(tmp_path / "tables"),
                      seed={t: str(seed / t) for t in ("load_cursor", "entity_staging", "entity_history")})


def test_daily_catch_up_resumes_after_stop(spark, tmp_path, feed_landing):
    from entitrail.plans.catch_up import catch_up_daily
    from entitrail.plans.sync import prepared_elements

    pages = spark.read.schema(schemas.LANDED).parquet(feed_landing)
    responses = landed(spark, [
        (A, 200, company(A, "Første"), "2026-09-01 12:00:00"),
        (B, 200, company(B, "Andre"), "2026-09-01 12:00:00"),
        (A, 200, company(A, "Nytt navn"), "2026-09-02 12:00:00"),
    ])
    elements = prepared_elements(pages)
    first = at("2026-09-02 00:00:00")
    clean = seeded(spark, tmp_path / "clean")
    want = rows_of(catch_up_daily(clean, elements, responses, first, 3))
    store = seeded(spark, tmp_path / "stopped")
    catch_up_daily(store, elements, responses, first, 1)  # stops after the first run
    assert rows_of(catch_up_daily(store, elements, responses, first, 3)) == want
    assert rows_of(store.read("load_cursor"), "last_id") == [(7,)]
