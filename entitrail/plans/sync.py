"""The incremental entity sync: feed page → lookups → staging → history → cursor.

One run reads the pending feed updates past the stored cursor (one page of
200 by default, or all of them), looks up each changed company as of the run
time, upserts staging, merges type 2 history and saves the cursor.  State
lives in a :class:`TableStore`; staging and history are written before the
cursor, so a run that stops early is redone from the same page, and because
the merge is idempotent the redo adds no versions.

A capped run fails before writing anything when a key has no usable lookup.
The uncapped variant instead writes unusable keys, with their reason, to a
quarantine table and loads the rest.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail import schemas
from entitrail.operators import entities as EN
from entitrail.operators import feed as FD
from entitrail.operators import history as HI
from entitrail.session import written
from entitrail.sources.landed import feed_elements
from entitrail.sources.tables import TableStore

UTC = dt.timezone.utc
# Keys a run could not load.
QUARANTINE = "entity_id STRING, status INT, received_at TIMESTAMP, run_ts TIMESTAMP, reason STRING"


class SyncFailed(RuntimeError):
    """A capped run met a key without a usable lookup; nothing was written."""


@dataclass
class SyncRun:
    """What one run did.  Counts are computed only when asked for."""

    run_ts: dt.datetime
    page: DataFrame
    keys_df: DataFrame
    rows: DataFrame
    history: DataFrame | None
    staging: DataFrame | None
    cursor: DataFrame | None

    @property
    def updates(self) -> int:
        return self.page.count()

    @property
    def keys(self) -> int:
        return self.keys_df.count()

    @property
    def loaded(self) -> int:
        return self.rows.count()

    @property
    def page_empty(self) -> bool:
        return self.page.isEmpty()


def visible_updates(elements: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Feed updates as a run at ``run_ts`` sees them: from pages landed by then."""
    el = elements.where(F.col("received_at") <= F.lit(run_ts))
    latest = F.max(F.struct("received_at", "request_key", "entity_id", "updated_at", "change_type"))
    return el.groupBy("update_id").agg(latest.alias("l")).select(
        "update_id", "l.entity_id", "l.updated_at", "l.change_type"
    )


def prepared_elements(pages: DataFrame) -> DataFrame:
    """Feed elements parsed once and checkpointed for a series of runs."""
    return feed_elements(pages).checkpoint()


def sync_entities(
    store: TableStore,
    elements: DataFrame,
    responses: DataFrame,
    run_ts: dt.datetime,
    page_size: int | None = FD.PAGE_SIZE,
    quarantine: bool = False,
    tag: str | None = None,
    before: str | None = None,
    write_cursor: bool = True,
    page: DataFrame | None = None,
) -> SyncRun:
    """One sync run at ``run_ts`` against the tables in ``store``.

    ``elements`` are parsed feed elements (see :func:`prepared_elements`).
    ``page`` overrides the page read from the cursor (a stream batch).
    ``tag`` names the versions written (a stream batch id), and ``before``
    makes the run read the state older than that tag, for redone batches.
    ``write_cursor=False`` stops after the history write, as a crash would.
    """
    cursor = store.read("load_cursor", before)
    history = store.read("entity_history", before)

    last_id, _ = FD.cursor_mark(cursor)
    if page is None:
        pending = FD.pending_updates(visible_updates(elements, run_ts), last_id)
        page = FD.next_page(pending, page_size)
    # Written rather than cached: a cached table keeps all partitions of its last
    # shuffle, and with a page of few companies most of a run's tasks would be empty.
    page = written(page, "sync-page")
    keys = page.select("entity_id").distinct()
    lookups = written(EN.lookup(keys, responses, run_ts), "sync-lookups")

    unusable = lookups.where(~F.col("usable"))
    if not quarantine:
        bad = unusable.limit(1).collect()
        if bad:
            raise SyncFailed(
                f"key {bad[0]['entity_id']!r}: status {bad[0]['status']}, reason {bad[0]['reason']}"
            )

    rows = written(EN.staging_rows(lookups, run_ts), "sync-rows")
    # Until a store has merged once, staging and history may differ in any company; after that only in these.
    merged_before = any(before is None or t < before for t in store.versions("entity_history"))
    # Each table is written on its own; the cursor follows once all are done.
    with ThreadPoolExecutor(2) as side:
        staged = side.submit(store.upsert, "entity_staging", rows, tag)
        set_aside = None
        if quarantine:
            at = F.lit(run_ts).cast("timestamp").alias("run_ts")
            failed = unusable.select("entity_id", "status", "received_at", at, "reason")
            set_aside = side.submit(store.write, "quarantine", failed, tag)
        merged = rows if merged_before else staged.result()
        new_history = store.upsert("entity_history", HI.merge_rows(history, merged, run_ts), tag)
        new_staging = staged.result()
        if set_aside:
            set_aside.result()
    new_cursor = None
    if write_cursor:
        new_cursor = store.write(
            "load_cursor", FD.advance_cursor(cursor, page, run_ts, old_id=last_id), tag
        )
    return SyncRun(
        run_ts=run_ts,
        page=page,
        keys_df=keys,
        rows=rows,
        history=new_history,
        staging=new_staging,
        cursor=new_cursor,
    )


def seeded_store(spark, root: str, data_dir: str) -> TableStore:
    """A store whose tables start from the stored state in ``data_dir``."""
    return TableStore(
        spark,
        root,
        seed={t: f"{data_dir}/{t}.parquet" for t in schemas.STORED_TABLES},
    )
