"""Company-lookup jobs over a data folder's landed responses and staging table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from entitrail.operators import entities as EN
from entitrail.plans.feed_jobs import (
    DEFAULT_RUN_TS,
    FEED_AFTER_CURSOR_ALL_SQL,
    FEED_UPDATES_SQL,
    feed_after_cursor_all,
    feed_updates,
)
from entitrail.session import run_folder
from entitrail.sources.tables import TableStore, read_landed, read_stored


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "entity_responses")


def response_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct lookup with its action: parse, tombstone, skip or fail."""
    return EN.route_responses(_responses(spark, data_dir))


def entity_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loadable company document flattened into the staging columns."""
    return EN.normalize_entities(_responses(spark, data_dir))


def entity_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups that report a company as deleted, with the kind of marker."""
    return EN.deletions(_responses(spark, data_dir))


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups that cannot be loaded, with the reason, written apart for repair."""
    store = TableStore(spark, run_folder(spark, "response_quarantine"))
    return store.write("response_quarantine", EN.quarantine(_responses(spark, data_dir)))


def redirected_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups whose document names another company number than requested."""
    return EN.redirected(_responses(spark, data_dir))


def pending_lookups(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    keys = feed_after_cursor_all(spark, data_dir).select("entity_id").distinct()
    return EN.lookup(keys, _responses(spark, data_dir), run_ts)


def entity_lookup(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The present lookup of every company with pending feed updates."""
    return pending_lookups(spark, data_dir, run_ts).select("entity_id", "status", "received_at", "usable")


def staging_upsert(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Staging after applying the latest usable lookups of all pending companies."""
    rows = EN.staging_rows(pending_lookups(spark, data_dir, run_ts), run_ts)
    staged = EN.upsert_staging(read_stored(spark, data_dir, "entity_staging"), rows)
    store = TableStore(spark, run_folder(spark, "staging_upsert"))
    return store.write("entity_staging", staged)


def lookup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies to look up again: no usable answer has landed since their newest feed update."""
    return EN.lookup_worklist(feed_updates(spark, data_dir), _responses(spark, data_dir))


# --- reference SQL (DuckDB, over the tables registered as views by name) ------

# Distinct lookups with the quarantine reason, first match wins.
_DOCS_SQL = """
WITH r AS (SELECT DISTINCT request_key, status, body, received_at FROM entity_responses),
d AS (
  SELECT *, CASE WHEN is_obj THEN body END AS doc,
         json_extract_string(CASE WHEN is_obj THEN body END, '$.registreringsdatoEnhetsregisteret') AS reg_text,
         json_extract_string(CASE WHEN is_obj THEN body END, '$.slettedato') AS del_text
  FROM (SELECT *, coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj FROM r)
)
SELECT *,
  CASE WHEN status NOT IN (200, 404, 410) THEN 'status'
       WHEN status <> 200 THEN NULL
       WHEN NOT is_obj THEN 'not_json'
       WHEN json_extract_string(doc, '$.organisasjonsnummer') IS NULL THEN 'no_key'
       WHEN (reg_text IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(reg_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN reg_text END AS DATE) IS NULL)
         OR (del_text IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(del_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN del_text END AS DATE) IS NULL)
         THEN 'bad_date' END AS reason
FROM d
"""

# Lookups that cannot be loaded.
RESPONSE_QUARANTINE_SQL = f"""
SELECT request_key, status, received_at, reason FROM ({_DOCS_SQL}) WHERE reason IS NOT NULL
"""

# Each distinct lookup with its action.
RESPONSE_ROUTING_SQL = """
SELECT request_key, status, received_at,
  CASE WHEN status = 200 THEN 'parse' WHEN status = 410 THEN 'tombstone' WHEN status = 404 THEN 'skip' ELSE 'fail' END AS action
FROM (SELECT DISTINCT * FROM entity_responses)
"""

# Staging columns of one parsed document (``body`` in scope).
_DOC_COLUMNS_SQL = """
  json_extract_string(doc, '$.navn') AS name,
  json_extract_string(doc, '$.organisasjonsform.kode') AS legal_form,
  json_extract_string(doc, '$.naeringskode1.kode') AS industry_code,
  json_extract_string(doc, '$.naeringskode1.beskrivelse') AS industry_desc,
  coalesce(array_to_string(list_filter(from_json(json_extract(doc, '$.forretningsadresse.adresse'), '["VARCHAR"]'), lambda x: x IS NOT NULL), ', '), '') AS address,
  json_extract_string(doc, '$.forretningsadresse.postnummer') AS postal_code,
  json_extract_string(doc, '$.forretningsadresse.poststed') AS postal_place,
  json_extract_string(doc, '$.forretningsadresse.kommunenummer') AS municipality,
  TRY_CAST(json_extract(doc, '$.konkurs') AS BOOLEAN) AS bankrupt,
  TRY_CAST(json_extract(doc, '$.underAvvikling') AS BOOLEAN) AS in_liquidation,
  TRY_CAST(reg_text AS DATE) AS registered_on,
  coalesce(json_extract_string(doc, '$.respons_klasse') = 'SlettetEnhet', false) OR del_text IS NOT NULL AS is_deleted,
  TRY_CAST(del_text AS DATE) AS deleted_on
"""

# Every loadable 200 lookup flattened into the staging columns.
ENTITY_NORMALIZE_SQL = f"""
SELECT request_key, received_at, json_extract_string(doc, '$.organisasjonsnummer') AS entity_id,
{_DOC_COLUMNS_SQL}
FROM ({_DOCS_SQL}) WHERE status = 200 AND reason IS NULL
"""

# Deletion markers in 200 documents, and 410 Gone.
ENTITY_DELETIONS_SQL = f"""
SELECT json_extract_string(doc, '$.organisasjonsnummer') AS entity_id, received_at, status,
       TRY_CAST(del_text AS DATE) AS deleted_on,
       CASE WHEN json_extract_string(doc, '$.respons_klasse') = 'SlettetEnhet' AND del_text IS NOT NULL THEN 'both'
            WHEN json_extract_string(doc, '$.respons_klasse') = 'SlettetEnhet' THEN 'class' ELSE 'date' END AS marker
FROM ({_DOCS_SQL})
WHERE status = 200 AND reason IS NULL
  AND (json_extract_string(doc, '$.respons_klasse') = 'SlettetEnhet' OR del_text IS NOT NULL)
UNION ALL
SELECT request_key, received_at, status, NULL::DATE, 'gone' FROM ({_DOCS_SQL}) WHERE status = 410
"""

# 200 documents naming another company than requested.
REDIRECTED_LOOKUPS_SQL = f"""
SELECT request_key, json_extract_string(doc, '$.organisasjonsnummer') AS body_id, received_at
FROM ({_DOCS_SQL})
WHERE status = 200 AND is_obj AND json_extract_string(doc, '$.organisasjonsnummer') IS NOT NULL
  AND json_extract_string(doc, '$.organisasjonsnummer') <> request_key
"""


def _lookup_sql(pending_sql: str, run_ts_sql: str) -> str:
    return f"""
WITH keys AS (SELECT DISTINCT entity_id FROM ({pending_sql})),
docs AS ({_DOCS_SQL.replace("SELECT DISTINCT request_key, status, body, received_at FROM entity_responses",
                            f"SELECT request_key, status, body, received_at FROM entity_responses WHERE received_at <= {run_ts_sql}")}),
best AS (
  SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY received_at DESC, status DESC, body DESC NULLS LAST) AS rn
  FROM docs WHERE request_key IN (SELECT entity_id FROM keys)
)
SELECT k.entity_id, b.status, b.received_at,
       coalesce(b.status IN (404, 410) OR (b.status = 200 AND b.reason IS NULL), false) AS usable,
       b.doc, b.reg_text, b.del_text
FROM keys k LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON k.entity_id = b.request_key
"""


_RUN_TS_SQL = "TIMESTAMPTZ '2026-11-01 00:00:00+00'"
_LOOKUP_SQL = _lookup_sql(FEED_AFTER_CURSOR_ALL_SQL, _RUN_TS_SQL)

# The present lookup of every pending company.
ENTITY_LOOKUP_SQL = f"SELECT entity_id, status, received_at, usable FROM ({_LOOKUP_SQL})"

# Staging with the usable lookups of all pending companies upserted.
STAGING_UPSERT_SQL = f"""
WITH l AS ({_LOOKUP_SQL}),
rows AS (
  SELECT entity_id AS key, json_extract_string(doc, '$.organisasjonsnummer') AS entity_id, {_DOC_COLUMNS_SQL}
  FROM l WHERE usable AND status = 200
  UNION ALL
  SELECT entity_id, entity_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true, NULL
  FROM l WHERE usable AND status = 410
),
won AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY key COLLATE "C" DESC) AS rn FROM rows) WHERE rn = 1)
SELECT entity_id, name, legal_form, industry_code, industry_desc, address, postal_code, postal_place,
       municipality, bankrupt, in_liquidation, registered_on, fetched_at, is_deleted, deleted_on
FROM entity_staging WHERE entity_id NOT IN (SELECT entity_id FROM won)
UNION ALL
SELECT entity_id, name, legal_form, industry_code, industry_desc, address, postal_code, postal_place,
       municipality, bankrupt, in_liquidation, registered_on, {_RUN_TS_SQL}, is_deleted, deleted_on
FROM won
"""

# Companies whose newest usable answer is older than their newest feed update, with the failures since.
LOOKUP_WORKLIST_SQL = f"""
WITH u AS (
  SELECT entity_id, max(coalesce(updated_at, first_received_at)) AS last_update_at FROM ({FEED_UPDATES_SQL}) GROUP BY entity_id
), d AS ({_DOCS_SQL}),
a AS (
  SELECT u.*, (SELECT max(received_at) FROM d WHERE request_key = entity_id AND reason IS NULL) AS last_answer_at FROM u
)
SELECT *, (SELECT count(*) FROM d WHERE request_key = entity_id AND reason IS NOT NULL AND received_at >= last_update_at) AS failures
FROM a WHERE last_answer_at IS NULL OR last_answer_at < last_update_at
"""
