"""End-to-end jobs: entity syncs, group refreshes and their summaries.

Every job starts a fresh table store under the shared work folder, seeded
with the stored state of ``data_dir``, and returns the table it names as it
was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitrail.operators import trees as TR
from entitrail.operators.ownership import ownership_history as edge_history
from entitrail.operators.tree_changes import document_changes
from entitrail.plans.catch_up import catch_up_daily
from entitrail.plans.refresh import ownership_report, refresh_groups
from entitrail.plans.sync import SyncFailed, prepared_elements, seeded_store, sync_entities
from entitrail.session import run_folder
from entitrail.sources.landed import latest_per_key
from entitrail.sources.tables import TableStore, read_landed

UTC = dt.timezone.utc
# Run time of a single entity sync: the end of the landed data.
SYNC_RUN_TS = dt.datetime(2026, 11, 1, tzinfo=UTC)
# Run time of a group refresh.
REFRESH_RUN_TS = dt.datetime(2026, 10, 1, tzinfo=UTC)
# First day and count of the daily catch-up replay.
DAILY_FIRST_TS = dt.datetime(2026, 8, 21, tzinfo=UTC)
DAILY_RUNS = 73


def _sync_inputs(spark: SparkSession, data_dir: str):
    elements = prepared_elements(read_landed(spark, data_dir, "feed_pages"))
    responses = read_landed(spark, data_dir, "entity_responses")
    return elements, responses


def _one_sync(spark: SparkSession, data_dir: str, job: str, **kw):
    store = seeded_store(spark, run_folder(spark, job), data_dir)
    elements, responses = _sync_inputs(spark, data_dir)
    try:
        run = sync_entities(store, elements, responses, SYNC_RUN_TS, **kw)
    except SyncFailed:
        run = None
    return store, run


def entity_sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled sync of up to 200 updates; returns the merged history.

    When the run fails on a bad lookup nothing is written and the stored
    history stands.
    """
    store, _ = _one_sync(spark, data_dir, "entity_sync_run")
    return store.read("entity_history")


def entity_sync_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table written by one scheduled sync."""
    store, _ = _one_sync(spark, data_dir, "entity_sync_staging")
    return store.read("entity_staging")


def entity_sync_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cursor table written last by one scheduled sync."""
    store, _ = _one_sync(spark, data_dir, "entity_sync_cursor")
    return store.read("load_cursor")


def entity_sync_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sync stopped before its cursor write, then rerun an hour later.

    The rerun reads the same page and the tables the stopped run wrote; the
    merge finds nothing left to do, so history equals a clean run's.
    """
    store = seeded_store(spark, run_folder(spark, "entity_sync_resume"), data_dir)
    elements, responses = _sync_inputs(spark, data_dir)
    try:
        sync_entities(store, elements, responses, SYNC_RUN_TS, write_cursor=False)
        sync_entities(store, elements, responses, SYNC_RUN_TS + dt.timedelta(hours=1))
    except SyncFailed:
        pass
    return store.read("entity_history")


def entity_sync_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sync over every pending update; bad lookups are quarantined."""
    store, _ = _one_sync(spark, data_dir, "entity_sync_uncapped", page_size=None, quarantine=True)
    return store.read("entity_history")


def entity_sync_daily(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Catch-up replay: one uncapped sync per day, each seeing only what had landed.

    Tables go to ``folder``, by default a new one.  Called again with the
    folder of a stopped replay, it resumes after the last completed day.
    """
    store = seeded_store(spark, folder or run_folder(spark, "entity_sync_daily"), data_dir)
    elements, responses = _sync_inputs(spark, data_dir)
    return catch_up_daily(store, elements, responses, DAILY_FIRST_TS, DAILY_RUNS)


def entity_sync_capped_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly capped syncs replayed until the feed is drained or a run fails."""
    store = seeded_store(spark, run_folder(spark, "entity_sync_capped_backlog"), data_dir)
    elements, responses = _sync_inputs(spark, data_dir)
    n = 0
    while True:
        run_ts = SYNC_RUN_TS + dt.timedelta(hours=n)
        try:
            run = sync_entities(store, elements, responses, run_ts)
        except SyncFailed:
            break
        drained = run.page_empty
        if drained:
            break
        n += 1
    return store.read("entity_history")


# --- group refresh ----------------------------------------------------------------

def group_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds of one refresh: 100 filtered hits, group members, first 20."""
    return TR.group_seeds(read_landed(spark, data_dir, "search_pages"))


def group_seeds_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group member in the whole search, without caps."""
    return TR.group_seeds_all(read_landed(spark, data_dir, "search_pages"))


def _flat_documents(spark: SparkSession, data_dir: str, run_ts: dt.datetime = REFRESH_RUN_TS) -> DataFrame:
    docs = read_landed(spark, data_dir, "group_documents")
    latest = latest_per_key(docs, run_ts).where(F.col("status") == 200)
    return TR.flatten_trees(latest.select("request_key", "received_at", "body"), ["request_key", "received_at"])


def tree_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest structure document flattened into edges in preorder."""
    return _flat_documents(spark, data_dir).select(
        "request_key", "node_pos", "parent_id", "child_id", "basis"
    )


def edge_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per pair from the flattened trees; the last occurrence wins."""
    return TR.dedupe_edges(_flat_documents(spark, data_dir), ["received_at", "request_key", "node_pos"])


def edge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored edge table with the deduplicated tree edges upserted, written out."""
    rows = edge_dedupe(spark, data_dir)
    store = seeded_store(spark, run_folder(spark, "edge_upsert"), data_dir)
    return store.upsert("group_edges", rows).distinct()


def _refresh(spark: SparkSession, data_dir: str, job: str, capped: bool):
    store = seeded_store(spark, run_folder(spark, job), data_dir)
    return refresh_groups(
        store,
        read_landed(spark, data_dir, "search_pages"),
        read_landed(spark, data_dir, "group_documents"),
        REFRESH_RUN_TS,
        capped=capped,
    )


def group_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One group refresh; returns every ownership path over the upserted edges."""
    return ownership_report(_refresh(spark, data_dir, "group_refresh_run", True).edges)


def group_refresh_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table written by one group refresh."""
    return _refresh(spark, data_dir, "group_refresh_edges", True).edges


def group_refresh_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table after a refresh over every group member in the search."""
    return _refresh(spark, data_dir, "group_refresh_uncapped", False).edges


def group_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table after a refresh that stopped once its edges were written, then ran again.

    The second run starts from the edges the first one wrote and upserts the
    same ones, so none is lost or doubled.  It then writes every ownership path.
    """
    store = seeded_store(spark, run_folder(spark, "group_refresh_resume"), data_dir)
    search, documents = (read_landed(spark, data_dir, t) for t in ("search_pages", "group_documents"))
    refresh_groups(store, search, documents, REFRESH_RUN_TS)
    edges = refresh_groups(store, search, documents, REFRESH_RUN_TS).edges
    store.write("ownership_paths", ownership_report(edges))
    return edges


def ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who owned whom and when, from all group documents, written as a table."""
    store = TableStore(spark, run_folder(spark, "ownership_history"))
    return store.write("ownership_history", edge_history(read_landed(spark, data_dir, "group_documents")))


def group_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in each group's structure document since it was last fetched."""
    return document_changes(read_landed(spark, data_dir, "group_documents"))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary figures of one uncapped entity sync and one group refresh."""
    store, run = _one_sync(spark, data_dir, "run_counts", page_size=None, quarantine=True)
    history = store.read("entity_history")
    versions = history.agg(
        F.count(F.lit(1)).alias("t"), F.count_if(F.col("is_current")).alias("c")
    ).first()
    refresh = _refresh(spark, data_dir, "run_counts_refresh", True)
    paths = ownership_report(refresh.edges).count()
    row = (
        run.updates if run else 0,
        run.keys if run else 0,
        run.loaded if run else 0,
        versions["t"],
        versions["c"],
        refresh.seeds.count(),
        refresh.edges_flat.count(),
        paths,
    )
    names = ["updates", "keys", "loaded", "total_versions", "current_versions", "seeds", "edges", "paths"]
    schema = T.StructType([T.StructField(n, T.LongType()) for n in names])
    return spark.createDataFrame([row], schema)

