"""Change-feed unwrapping, paging, cursor and reports, on hand-built pages.

All company numbers and pages here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from entitrail import schemas
from entitrail.operators import feed as FD
from entitrail.sources import landed as LD
from tests.helpers import at, feed_page, landed, rows_of, ts

A, B, C = "812345670", "912345678", " 812345670 "


@pytest.fixture(scope="module")
def pages(spark):
    p1 = feed_page([(1, "2026-08-10T10:00:00.000Z", A, "Ny"), (2, "2026-08-12T00:00:00.000Z", B, "Endring")])
    p2 = feed_page([(2, "2026-08-12T00:00:00.000Z", B, "Endring"), (3, None, C, "Sletting")])
    p2_relanded = feed_page([(2, "2026-08-12T00:00:00.000Z", B, "Fjernet"), (3, None, C, "Sletting")])
    return landed(
        spark,
        [
            ("000000000001", 200, p1, "2026-08-12 01:00:00"),
            ("000000000001", 200, p1, "2026-08-12 01:00:00"),  # exact duplicate row
            ("000000000002", 500, "<html>oops</html>", "2026-08-12 02:00:00"),
            ("000000000002", 200, p2, "2026-08-12 02:05:00"),
            ("000000000002", 200, p2_relanded, "2026-08-15 00:00:00"),  # landed again, later
            ("000000000003", 200, "{}", "2026-08-16 00:00:00"),
            ("000000000004", 200, '{"_embedded":{"oppdaterteEnheter":[]}}', "2026-08-16 00:00:00"),
            ("000000000005", 200, None, "2026-08-16 00:00:00"),
            ("000000000006", 200, "not json", "2026-08-16 00:00:00"),
        ],
    )


def test_updates_once_per_id_latest_copy_wins(pages):
    got = rows_of(LD.feed_updates(pages), "update_id", "entity_id", "change_type", "first_received_at")
    assert got == [
        (1, A, "Ny", ts("2026-08-12 01:00:00")),
        (2, B, "Fjernet", ts("2026-08-12 01:00:00")),
        (3, C, "Sletting", ts("2026-08-12 02:05:00")),
    ]


def test_missing_dato_is_null_and_padding_kept(pages):
    row = LD.feed_updates(pages).where("update_id = 3").first()
    assert row["updated_at"] is None and row["entity_id"] == C


def test_page_reasons(pages):
    bad = LD.feed_page_reason(pages.distinct()).where(F.col("reason").isNotNull())
    assert rows_of(bad, "request_key", "reason") == [
        ("000000000002", "status"),
        ("000000000003", "no_envelope"),
        ("000000000005", "not_json"),
        ("000000000006", "not_json"),
    ]


def test_element_without_id_fails(spark):
    from pyspark.errors import PySparkException

    body = '{"_embedded":{"oppdaterteEnheter":[{"organisasjonsnummer":"812345670"}]}}'
    df = landed(spark, [("000000000001", 200, body, "2026-08-12 00:00:00")])
    with pytest.raises((PySparkException, Exception)):
        LD.feed_updates(df).collect()


def test_cursor_zero_is_real_and_null_bootstraps(pages):
    ups = LD.feed_updates(pages)
    assert [r[0] for r in rows_of(FD.pending_updates(ups, 0), "update_id")] == [1, 2, 3]
    assert [r[0] for r in rows_of(FD.pending_updates(ups, 1), "update_id")] == [2, 3]
    # Without a cursor only updates at or after the start instant, NULL excluded.
    assert [r[0] for r in rows_of(FD.pending_updates(ups, None), "update_id")] == [2]


def test_next_page_caps_lowest_ids(pages):
    ups = LD.feed_updates(pages)
    assert [r[0] for r in rows_of(FD.next_page(FD.pending_updates(ups, 0), 2), "update_id")] == [1, 2]


def test_changed_keys_exact_text_order(pages):
    keys = FD.changed_keys(LD.feed_updates(pages))
    assert rows_of(keys, "key_order", "entity_id") == [(1, C), (2, A), (3, B)]


def cursor_df(spark, last_id, saved="2026-08-20 00:00:00"):
    return spark.createDataFrame(
        [("enheter", at(saved), last_id), ("konsern", None, None)], schemas.CURSOR
    )


def test_advance_cursor(spark, pages):
    ups = LD.feed_updates(pages)
    run_ts = at("2026-11-01 00:00:00")
    moved = FD.advance_cursor(cursor_df(spark, 1), FD.next_page(FD.pending_updates(ups, 1)), run_ts)
    assert rows_of(moved) == [("enheter", ts("2026-11-01 00:00:00"), 3), ("konsern", None, None)]
    empty = ups.where(F.lit(False))
    kept = FD.advance_cursor(cursor_df(spark, 7), empty, run_ts)
    assert rows_of(kept) == [("enheter", ts("2026-11-01 00:00:00"), 7), ("konsern", None, None)]
    null_mark = FD.advance_cursor(cursor_df(spark, None), empty, run_ts)
    assert rows_of(null_mark) == rows_of(cursor_df(spark, None))


def test_late_updates_use_first_landing(pages):
    ups = LD.feed_updates(pages)
    late = FD.late_updates(ups, 3, at("2026-08-12 01:30:00"))
    assert [r[0] for r in rows_of(late, "update_id")] == [3]


def test_backlog_batches_match_successive_pages(spark):
    ups = spark.range(1, 451).select(
        F.col("id").alias("update_id"),
        (F.col("id") % 7).cast("string").alias("entity_id"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit("Endring").alias("change_type"),
    )
    got = rows_of(FD.backlog_batches(ups), "run_no", "first_id", "last_id", "updates", "companies")
    assert got == [(1, 1, 200, 200, 7), (2, 201, 400, 200, 7), (3, 401, 450, 50, 7)]


def test_top_and_heavy_hitters(spark):
    ups = spark.createDataFrame(
        [(i, A if i <= 6 else (B if i <= 9 else C), None, "Endring") for i in range(1, 11)],
        schemas.FEED_UPDATES,
    )
    assert rows_of(FD.top_updated(ups, 2), "rank", "entity_id", "updates") == [(1, A, 6), (2, B, 3)]
    hh = rows_of(FD.heavy_hitters(ups, 0.25), "entity_id", "share_est")
    assert hh == [(A, 0.6), (B, 0.3)]


def test_volume_daily_null_day_group(pages):
    got = rows_of(FD.update_volume_daily(LD.feed_updates(pages)), "day", "change_type", "updates")
    assert (None, "Sletting", 1) in got and (dt.date(2026, 8, 10), "Ny", 1) in got


ODD_BODIES = {  # body -> reason, deliberately broken for the test
    '{"_embedded":{"oppdaterteEnheter":[]}} oops}': "not_json",
    '{"_embedded":{"oppdaterteEnheter":[]}}{"a":1}': "not_json",
    '{"_embedded":{"oppdaterteEnheter":[]}},{"a":1}': "not_json",
    '{"_embedded":{"oppdaterteEnheter":[]}}]': "not_json",
    '{"_embedded":{"oppdaterteEnheter":[': "not_json",
    "": "not_json",
    "<html>": "not_json",
    "[]": "no_envelope",
    "123": "no_envelope",
    '"x"': "no_envelope",
    "null": "no_envelope",
    "{}": "no_envelope",
    '{"_embedded":{"oppdaterteEnheter":7}}': "no_envelope",
    ' {"_embedded":{"oppdaterteEnheter":[]}}\n': None,
}


def test_a_page_is_exactly_one_json_value(spark):
    pages = landed(spark, [(b, 200, b, "2026-09-01 00:00:00") for b in ODD_BODIES])
    assert {r["body"]: r["reason"] for r in LD.feed_page_reason(pages).collect()} == ODD_BODIES


def test_text_after_a_page_hides_its_updates(spark):
    good = feed_page([(1, None, "81", "Ny")])
    pages = landed(spark, [("1", 200, good, "2026-09-01 00:00:00"), ("2", 200, good.replace("81", "82") + "x", "2026-09-01 00:00:00")])
    assert rows_of(LD.feed_elements(pages), "entity_id") == [("81",)]


def test_an_update_that_is_no_object_fails_the_job(spark):
    page = feed_page([(1, None, "81", "Ny")]).replace("[{", "[5, {", 1)
    with pytest.raises(Exception, match="feed element without"):
        LD.feed_elements(landed(spark, [("1", 200, page, "2026-09-01 00:00:00")])).collect()
