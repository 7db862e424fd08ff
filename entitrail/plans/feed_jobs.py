"""Change-feed jobs over a data folder's landed feed pages and cursor table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitrail.operators import feed as FD
from entitrail.operators.activity import daily_sketches, rolling_companies
from entitrail.session import run_folder
from entitrail.sources import landed
from entitrail.sources.tables import TableStore, read_landed, read_stored

UTC = dt.timezone.utc
# Run time the feed jobs use unless told otherwise: the end of the landed data.
DEFAULT_RUN_TS = dt.datetime(2026, 11, 1, tzinfo=UTC)


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.feed_updates(read_landed(spark, data_dir, "feed_pages"))


def _mark(spark: SparkSession, data_dir: str):
    return FD.cursor_mark(read_stored(spark, data_dir, "load_cursor"))


def feed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the landed feed once, whatever pages carried it."""
    return _updates(spark, data_dir)


def feed_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed pages without a usable update list, written apart for refetching."""
    pages = read_landed(spark, data_dir, "feed_pages")
    bad = (
        landed.feed_page_reason(pages)
        .where(F.col("reason").isNotNull())
        .select("request_key", "status", "received_at", "reason", landed.body_digest())
        .distinct()
        .drop("_digest")
    )
    store = TableStore(spark, run_folder(spark, "feed_page_quarantine"))
    return store.write("feed_page_quarantine", bad)


def feed_after_cursor_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update above the stored cursor (or from the start instant without one)."""
    last_id, _ = _mark(spark, data_dir)
    return FD.pending_updates(_updates(spark, data_dir), last_id)


def feed_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next page: the 200 lowest update ids above the cursor."""
    return FD.next_page(feed_after_cursor_all(spark, data_dir))


def feed_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first page when no cursor exists: 200 lowest ids from the start instant."""
    return FD.next_page(FD.pending_updates(_updates(spark, data_dir), None))


def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct company numbers of the next page in lookup order."""
    return FD.changed_keys(feed_incremental(spark, data_dir))


def cursor_advance(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The cursor table after consuming the next page at ``run_ts``, written out."""
    cursor = read_stored(spark, data_dir, "load_cursor")
    page = feed_incremental(spark, data_dir)
    store = TableStore(spark, run_folder(spark, "cursor_advance"))
    return store.write("load_cursor", FD.advance_cursor(cursor, page, run_ts))


def late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that first landed after the cursor had already passed their id."""
    last_id, saved_at = _mark(spark, data_dir)
    return FD.late_updates(_updates(spark, data_dir), last_id, saved_at)


def feed_backlog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending backlog cut into the successive capped runs that would read it."""
    return FD.backlog_batches(feed_after_cursor_all(spark, data_dir))


def update_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and distinct companies per UTC day and change type."""
    return FD.update_volume_daily(_updates(spark, data_dir))


def top_updated_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty companies with the most feed updates."""
    return FD.top_updated(_updates(spark, data_dir))


def approx_changed_entities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct companies changed per day."""
    return FD.changed_entities_daily_estimate(_updates(spark, data_dir))


def approx_changed_entities_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies changed in the 30 days up to each day, from a written table of daily sketches."""
    store = TableStore(spark, run_folder(spark, "changed_entities"))
    return rolling_companies(store.write("changed_entities_daily", daily_sketches(_updates(spark, data_dir))))


def approx_top_updated_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies holding at least 1% of all feed updates, with their share."""
    return FD.heavy_hitters(_updates(spark, data_dir))


# --- reference SQL (DuckDB, over the tables registered as views by name) ------

# Every update once by id; the copy in the page received last wins.
FEED_UPDATES_SQL = """
WITH el AS (
  SELECT received_at, request_key,
         unnest(from_json(json_extract(body, '$._embedded.oppdaterteEnheter'),
           '[{"oppdateringsid":"BIGINT","dato":"VARCHAR","organisasjonsnummer":"VARCHAR","endringstype":"VARCHAR"}]')) AS u
  FROM feed_pages WHERE status = 200 AND json_valid(body)
), ranked AS (
  SELECT u.oppdateringsid AS update_id, u.organisasjonsnummer AS entity_id,
         TRY_CAST(u.dato AS TIMESTAMPTZ) AS updated_at, u.endringstype AS change_type,
         min(received_at) OVER (PARTITION BY u.oppdateringsid) AS first_received_at,
         row_number() OVER (PARTITION BY u.oppdateringsid ORDER BY received_at DESC, request_key DESC) AS rn
  FROM el
)
SELECT update_id, entity_id, updated_at, change_type, first_received_at FROM ranked WHERE rn = 1
"""

_CURSOR_SQL = "(SELECT max(last_id) FROM load_cursor WHERE source = 'enheter')"

# Updates above the 'enheter' mark, or from the start instant without one.
FEED_AFTER_CURSOR_ALL_SQL = f"""
WITH u AS ({FEED_UPDATES_SQL})
SELECT update_id, entity_id, updated_at, change_type FROM u
WHERE CASE WHEN {_CURSOR_SQL} IS NULL THEN updated_at >= TIMESTAMPTZ '2026-08-12 00:00:00+00'
           ELSE update_id > {_CURSOR_SQL} END
"""

# The 200 lowest pending ids.
FEED_INCREMENTAL_SQL = f"SELECT * FROM ({FEED_AFTER_CURSOR_ALL_SQL}) ORDER BY update_id LIMIT 200"

# The 200 lowest ids updated at or after the start instant.
FEED_BOOTSTRAP_SQL = f"""
SELECT update_id, entity_id, updated_at, change_type FROM ({FEED_UPDATES_SQL})
WHERE updated_at >= TIMESTAMPTZ '2026-08-12 00:00:00+00' ORDER BY update_id LIMIT 200
"""

# Distinct keys of the next page in code-point order.
CHANGED_KEYS_SQL = f"""
SELECT entity_id, CAST(row_number() OVER (ORDER BY entity_id COLLATE "C") AS INTEGER) AS key_order,
       count(*) AS updates
FROM ({FEED_INCREMENTAL_SQL}) GROUP BY entity_id
"""

# Updates at or below the mark whose first copy landed after it was saved.
LATE_UPDATES_SQL = f"""
SELECT update_id, entity_id, updated_at, first_received_at FROM ({FEED_UPDATES_SQL})
WHERE update_id <= (SELECT max(last_id) FROM load_cursor WHERE source = 'enheter')
  AND first_received_at > (SELECT max(saved_at) FROM load_cursor WHERE source = 'enheter')
"""

# Pending updates cut into runs of 200 by rank.
FEED_BACKLOG_BATCHES_SQL = f"""
WITH r AS (SELECT update_id, entity_id, row_number() OVER (ORDER BY update_id) AS rn
           FROM ({FEED_AFTER_CURSOR_ALL_SQL}))
SELECT CAST((rn - 1) // 200 + 1 AS BIGINT) AS run_no, min(update_id) AS first_id, max(update_id) AS last_id,
       count(*) AS updates, count(DISTINCT entity_id) AS companies
FROM r GROUP BY 1
"""

# Updates and distinct companies per UTC day and change type.
UPDATE_VOLUME_DAILY_SQL = f"""
SELECT CAST(updated_at AS DATE) AS day, change_type, count(DISTINCT update_id) AS updates,
       count(DISTINCT entity_id) AS companies
FROM ({FEED_UPDATES_SQL}) GROUP BY 1, 2
"""

# Twenty companies with the most updates, ties by number.
TOP_UPDATED_ENTITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, entity_id COLLATE "C") AS INTEGER) AS rank,
       entity_id, count(*) AS updates
FROM ({FEED_UPDATES_SQL}) GROUP BY entity_id
ORDER BY updates DESC, entity_id COLLATE "C" LIMIT 20
"""

# Distinct pages without a usable update list, with the first reason.
FEED_PAGE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT DISTINCT request_key, status, received_at,
    CASE WHEN status <> 200 THEN 'status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
         WHEN json_type(json_extract(body, '$._embedded.oppdaterteEnheter')) IS DISTINCT FROM 'ARRAY'
           THEN 'no_envelope' END AS reason
  FROM feed_pages) WHERE reason IS NOT NULL
"""
