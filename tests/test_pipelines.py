"""Whole jobs over a small made-up register: syncs that fail, go on and resume, and group refreshes."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from entitrail import schemas
from entitrail.plans import pipeline_jobs as PJ
from entitrail.plans import history_jobs
from entitrail.plans.sync import SyncFailed, prepared_elements, seeded_store, sync_entities
from entitrail.sources.tables import TableStore, read_landed
from tests.helpers import at, data_folder, feed_page, landed, rows_of
from tests.test_streaming import company
from tests.test_trees import node

COMPANIES = 450
UNANSWERED = 430
OLD = at("2026-08-01 00:00:00")


def number(i):
    return f"8{i:08d}"


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory):
    """Update i changes company i; company 430 has no answer, and company 1 was known by another name."""
    updates = [(i, None, number(i), "Ny") for i in range(1, COMPANIES + 1)]
    pages = [(f"{n:012d}", 200, feed_page(updates[n : n + 150]), "2026-09-01 00:00:00") for n in range(0, COMPANIES, 150)]
    answers = [
        (number(i), 200, company(number(i), f"Selskap {i}"), "2026-09-01 12:00:00")
        for i in range(1, COMPANIES + 1)
        if i != UNANSWERED
    ]
    hits = [{"organisasjonsnummer": number(i), "naeringskode1": {"kode": "68.1"}, "konkurs": False, "erIKonsern": i < 3} for i in (1, 2, 3)]
    trees = [node(number(i), children=[node(number(10 * i), number(i), "50%")]) for i in (1, 2, 3)]
    version = (7, number(1), "Old", None, None, None, None, None, False, False, OLD, None, True)
    return data_folder(
        spark,
        tmp_path_factory.mktemp("register"),
        feed_pages=landed(spark, pages),
        entity_responses=landed(spark, answers),
        search_pages=landed(spark, [("0", 200, json.dumps({"_embedded": {"enheter": hits}}), "2026-09-01 00:00:00")]),
        group_documents=landed(spark, [(t["organisasjonsnummer"], 200, json.dumps(t), "2026-09-01 00:00:00") for t in trees]),
        entity_history=spark.createDataFrame([version], schemas.HISTORY),
        group_edges=spark.createDataFrame([(number(10), number(99), "50%"), (number(1), number(10), "1%")], schemas.EDGES),
        load_cursor=spark.createDataFrame([("enheter", OLD, 0)], schemas.CURSOR),
    )


def versions(history):
    return rows_of(history, "entity_id", "name", "valid_from", "valid_to", "is_current")


def after_runs(*runs):
    """Versions after runs over companies ``first`` to ``last`` at a run time."""
    start = runs[0][2].replace(tzinfo=None)
    opened = [(number(i), f"Selskap {i}", t.replace(tzinfo=None), None, True) for a, b, t in runs for i in range(a, b + 1)]
    return sorted([(number(1), "Old", OLD.replace(tzinfo=None), start, False), *opened], key=lambda r: r[:2])


def test_sync_takes_one_page_and_may_stop_before_its_cursor(spark, register):
    want = after_runs((1, 200, PJ.SYNC_RUN_TS))
    assert versions(PJ.entity_sync_run(spark, register)) == want
    assert versions(PJ.entity_sync_resume(spark, register)) == want
    assert rows_of(PJ.entity_sync_cursor(spark, register), "source", "last_id") == [("enheter", 200)]


def test_sync_with_an_unanswered_key_writes_nothing(spark, register, tmp_path):
    store = seeded_store(spark, str(tmp_path), register)
    elements = prepared_elements(read_landed(spark, register, "feed_pages"))
    with pytest.raises(SyncFailed, match=number(UNANSWERED)):
        sync_entities(store, elements, read_landed(spark, register, "entity_responses"), PJ.SYNC_RUN_TS, page_size=COMPANIES)
    assert not any(store.versions(t) for t in ("entity_staging", "entity_history", "load_cursor", "quarantine"))


def test_a_sync_writes_no_more_for_a_larger_register(spark, register, tmp_path):
    """Thousands of made-up companies in staging and history that the page does not touch."""
    def written_rows(others):
        data, run = f"{tmp_path}/data-{others}", f"{tmp_path}/run-{others}"
        ids = spark.range(others).selectExpr("id + 1000000 AS version_id", "cast(id + 810000000 AS string) AS entity_id")
        now = F.lit(at("2026-08-01 00:00:00"))
        history = ids.select(*[F.col(f.name) if f.name in ids.columns else
                               {"valid_from": now, "is_current": F.lit(True)}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.HISTORY])
        staging = ids.select(*[F.col("entity_id") if f.name == "entity_id" else
                               (F.lit(False) if f.name == "is_deleted" else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.STAGING])
        data_folder(spark, data, entity_history=history, entity_staging=staging,
                    feed_pages=read_landed(spark, register, "feed_pages"), entity_responses=read_landed(spark, register, "entity_responses"))
        store = seeded_store(spark, run, data)
        sync_entities(store, prepared_elements(read_landed(spark, data, "feed_pages")), read_landed(spark, data, "entity_responses"), PJ.SYNC_RUN_TS)
        assert store.read("entity_staging").count() >= others
        return [spark.read.parquet(*map(str, tmp_path.glob(f"run-{others}/{t}/v=*"))).count() for t in ("entity_staging", "entity_history")]

    assert written_rows(10) == written_rows(5000)


def test_capped_backlog_stops_at_the_failing_page(spark, register):
    hour = dt.timedelta(hours=1)
    want = after_runs((1, 200, PJ.SYNC_RUN_TS), (201, 400, PJ.SYNC_RUN_TS + hour))
    assert versions(PJ.entity_sync_capped_backlog(spark, register)) == want


def test_daily_replay_resumes_in_its_folder(spark, register, tmp_path, monkeypatch):
    monkeypatch.setattr(PJ, "DAILY_FIRST_TS", at("2026-09-01 00:00:00"))
    monkeypatch.setattr(PJ, "DAILY_RUNS", 4)
    whole = versions(PJ.entity_sync_daily(spark, register))
    upsert = TableStore.upsert

    def stop_on_third_day(store, name, rows, tag=None):
        if (name, tag) == ("entity_history", "0000000002"):
            raise InterruptedError
        return upsert(store, name, rows, tag)

    with monkeypatch.context() as stopped:
        stopped.setattr(TableStore, "upsert", stop_on_third_day)
        with pytest.raises(InterruptedError):
            PJ.entity_sync_daily(spark, register, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert store.versions("load_cursor") == ["0000000000", "0000000001"]
    assert versions(PJ.entity_sync_daily(spark, register, str(tmp_path))) == whole
    assert len(store.versions("load_cursor")) == 4


def test_group_refresh_reads_the_trees_of_its_seeds(spark, register):
    edges = [(number(1), number(10), "50%"), (number(2), number(20), "50%"), (number(10), number(99), "50%")]
    assert rows_of(PJ.group_refresh_edges(spark, register)) == edges
    shares = rows_of(PJ.group_refresh_run(spark, register), "root_id", "node_id", "level", "cumulative_pct")
    assert (number(1), number(99), 2, 25) in [(*r[:3], float(r[3])) for r in shares if r[3] is not None]


def test_run_counts(spark, register):
    got = PJ.run_counts(spark, register).first().asDict()
    paths = PJ.group_refresh_run(spark, register).count()
    loaded = COMPANIES - 1
    assert got == {"updates": COMPANIES, "keys": COMPANIES, "loaded": loaded, "total_versions": loaded + 1,
                   "current_versions": loaded, "seeds": 2, "edges": 2, "paths": paths}


def test_stored_tables_survive_a_round_trip(spark, register):
    got = rows_of(history_jobs.table_round_trip(spark, register))
    assert got == [("entity_history", 1, 1, True), ("entity_staging", 0, 0, True),
                   ("group_edges", 2, 2, True), ("load_cursor", 1, 1, True)]
