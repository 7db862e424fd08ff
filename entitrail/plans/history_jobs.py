"""History and stored-table jobs over a data folder's staging and history tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from entitrail import schemas
from entitrail.operators import checks, erasure
from entitrail.operators import history as HI
from entitrail.operators.bankruptcies import bankruptcy_owners as owners_at_bankruptcy
from entitrail.operators.demography import monthly_demography
from entitrail.operators.entities import quarantine
from entitrail.operators.ownership import ownership_history
from entitrail.operators.rebuild import rebuild_history, repair_history
from entitrail.operators.returned import returned_companies as carried_on
from entitrail.operators.survival import lifetimes, survival_curves
from entitrail.operators.valid_at import update_versions as versions_at_updates
from entitrail.plans.feed_jobs import FEED_UPDATES_SQL
from entitrail.session import run_folder, written
from entitrail.sources.landed import feed_updates
from entitrail.sources.tables import TableStore, add_columns, read_landed, read_parquet, read_stored

UTC = dt.timezone.utc
# Run time of the merge jobs: the day after the stored state was taken.
MERGE_RUN_TS = dt.datetime(2026, 8, 21, tzinfo=UTC)
# Instant the point-in-time view is taken at.
AS_OF_TS = dt.datetime(2026, 6, 30, tzinfo=UTC)
# Companies removed from the register by then are erased.
ERASURE_RUN_TS = dt.datetime(2026, 10, 1, tzinfo=UTC)


def _hs(spark: SparkSession, data_dir: str):
    return read_stored(spark, data_dir, "entity_history"), read_stored(spark, data_dir, "entity_staging")


def change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions whose live staged company differs, with the columns that differ."""
    return HI.change_detect(*_hs(spark, data_dir))


def scd2_close_deleted(spark: SparkSession, data_dir: str, run_ts: dt.datetime = MERGE_RUN_TS) -> DataFrame:
    """Open versions of companies staged as deleted, closed at the run time."""
    return HI.close_deleted(*_hs(spark, data_dir), run_ts)


def scd2_close_changed(spark: SparkSession, data_dir: str, run_ts: dt.datetime = MERGE_RUN_TS) -> DataFrame:
    """Open versions of live companies whose tracked values changed, closed at the run time."""
    return HI.close_changed(*_hs(spark, data_dir), run_ts)


def _opened(spark: SparkSession, data_dir: str, run_ts: dt.datetime, job: str) -> DataFrame:
    history, staging = _hs(spark, data_dir)
    store = TableStore(spark, run_folder(spark, job))
    # Ids are fixed by writing them once.
    return store.write("opened_versions", HI.new_versions(history, staging, run_ts))


def scd2_open_versions(spark: SparkSession, data_dir: str, run_ts: dt.datetime = MERGE_RUN_TS) -> DataFrame:
    """New open versions for live companies left without one: new, changed or revived."""
    return _opened(spark, data_dir, run_ts, "scd2_open_versions")


def scd2_version_ids(spark: SparkSession, data_dir: str, run_ts: dt.datetime = MERGE_RUN_TS) -> DataFrame:
    """The surrogate ids given to the versions a merge opens."""
    return _opened(spark, data_dir, run_ts, "scd2_version_ids").select("entity_id", "version_id")


def merged_history(spark: SparkSession, data_dir: str, run_ts: dt.datetime, job: str) -> DataFrame:
    history, staging = _hs(spark, data_dir)
    merged = HI.merge(history, staging, run_ts)
    store = TableStore(spark, run_folder(spark, job))
    return store.write("entity_history", merged)


def scd2_merge(spark: SparkSession, data_dir: str, run_ts: dt.datetime = MERGE_RUN_TS) -> DataFrame:
    """History after one type 2 merge, written whole as a new table version."""
    return merged_history(spark, data_dir, run_ts, "scd2_merge")


def history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open versions of the history."""
    return HI.current(read_stored(spark, data_dir, "entity_history"))


def history_counts(spark: SparkSession, data_dir: str, run_ts: dt.datetime = MERGE_RUN_TS) -> DataFrame:
    """Row, open-row and company counts of the history before and after one merge."""
    before = HI.counts(read_stored(spark, data_dir, "entity_history")).first()
    after = HI.counts(merged_history(spark, data_dir, run_ts, "history_counts")).first()
    row = (
        after["total_rows"],
        after["current_rows"],
        after["entities"],
        before["total_rows"],
        before["current_rows"],
        before["entities"],
    )
    schema = T.StructType(
        [
            T.StructField(n, T.LongType())
            for n in (
                "total_rows",
                "current_rows",
                "entities",
                "before_total",
                "before_current",
                "before_entities",
            )
        ]
    )
    return spark.createDataFrame([row], schema)


def history_as_of(spark: SparkSession, data_dir: str, t: dt.datetime = AS_OF_TS) -> DataFrame:
    """The versions that were valid at instant ``t``."""
    return HI.as_of(read_stored(spark, data_dir, "entity_history"), t)


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, each broken temporal promise of the history, written as a table."""
    store = TableStore(spark, run_folder(spark, "history_integrity"))
    return store.write("history_issues", HI.integrity(read_stored(spark, data_dir, "entity_history")))


def attribute_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each tracked attribute changed between consecutive versions."""
    return HI.attribute_change_counts(read_stored(spark, data_dir, "entity_history"))


def update_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stored history said about the company at the moment of each feed update."""
    updates = written(feed_updates(read_landed(spark, data_dir, "feed_pages")), "feed-updates")
    return versions_at_updates(updates, read_stored(spark, data_dir, "entity_history"))


def company_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of companies still registered at each age, per industry division."""
    return survival_curves(lifetimes(read_landed(spark, data_dir, "entity_responses")))


def schema_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging of the old layout brought up to date with the deletion columns."""
    raw = read_parquet(spark, f"{data_dir}/entity_staging.parquet", schemas.STAGING)
    old = raw.drop("is_deleted", "deleted_on")
    return add_columns(old, schemas.STAGING, schemas.STAGING_DELETION_DEFAULTS)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, required-column and open-version violations of the four stored tables."""
    out = None
    for table in ("entity_staging", "entity_history", "group_edges", "load_cursor"):
        df = read_parquet(spark, f"{data_dir}/{table}.parquet", schemas.STORED_TABLES[table])
        v = checks.violations(df, table)
        out = v if out is None else out.unionByName(v)
    return out


def history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history every landed lookup together tells, written as a new table.

    Lookups that cannot be loaded are written to a quarantine table.
    """
    responses = read_landed(spark, data_dir, "entity_responses")
    store = TableStore(spark, run_folder(spark, "history_rebuild"))
    store.write("quarantine", quarantine(responses))
    return store.write("entity_history", rebuild_history(responses))


def bankruptcy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone who owned a company when it went bankrupt, directly or through others."""
    versions = written(rebuild_history(read_landed(spark, data_dir, "entity_responses")), "bankruptcy-versions")
    edges = written(ownership_history(read_landed(spark, data_dir, "group_documents")), "bankruptcy-edges")
    return owners_at_bankruptcy(versions, edges)


def returned_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted companies that seem to carry on under a new number."""
    return carried_on(read_landed(spark, data_dir, "entity_responses"))


def erase_companies(spark: SparkSession, data_dir: str, store: TableStore, run_ts: dt.datetime = ERASURE_RUN_TS) -> DataFrame:
    """Write every table that can name a company to ``store`` without the erased ones, and return the history.

    The table ``erased_companies`` lists them.  Running again on the written
    tables changes nothing.
    """
    responses = read_landed(spark, data_dir, "entity_responses")
    history, staging = _hs(spark, data_dir)
    erased = store.write("erased_companies", erasure.erased_companies(responses, run_ts))
    store.write("entity_responses", erasure.erase_bodies(responses, erased, by_company=True))
    for name in ("search_pages", "group_documents"):
        store.write(name, erasure.erase_bodies(read_landed(spark, data_dir, name), erased))
    store.write("entity_staging", erasure.erase_staging(staging, erased))
    return store.write("entity_history", erasure.erase_history(history, erased, run_ts))


def legal_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after erasing companies that were removed from the register for legal reasons."""
    return erase_companies(spark, data_dir, TableStore(spark, run_folder(spark, "legal_erasure")))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history without double open or overlapping versions, written as a new table.

    Versions left without any time are written to a quarantine table.
    """
    mended = written(repair_history(read_stored(spark, data_dir, "entity_history")), "history_repair_steps")
    store = TableStore(spark, run_folder(spark, "history_repair"))
    store.write("quarantine", mended.where("removed").drop("removed"))
    return store.write("entity_history", mended.where("NOT removed").drop("removed"))


def company_demography_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies per month and industry division, with arrivals, departures and bankruptcies."""
    return monthly_demography(read_stored(spark, data_dir, "entity_history"))


def table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stored table to a new run folder, read it back and compare."""
    store = TableStore(spark, run_folder(spark, "table_round_trip"))
    rows = []
    for table in ("entity_staging", "entity_history", "group_edges", "load_cursor"):
        written = read_stored(spark, data_dir, table)
        back = store.write(table, written)
        n_w, n_r = written.count(), back.count()
        same = n_w == n_r and written.exceptAll(back).isEmpty() and back.exceptAll(written).isEmpty()
        rows.append((table, n_w, n_r, same))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("rows_written", T.LongType()),
            T.StructField("rows_read", T.LongType()),
            T.StructField("same", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)



# --- reference SQL (DuckDB, over the tables registered as views by name) ------

_HISTORY_COLS_SQL = (
    "version_id, entity_id, name, legal_form, industry_code, address, postal_code, postal_place, "
    "bankrupt, in_liquidation, valid_from, valid_to, is_current"
)
_CLOSED_COLS_SQL = (
    "h.version_id, h.entity_id, h.name, h.legal_form, h.industry_code, h.address, h.postal_code, "
    "h.postal_place, h.bankrupt, h.in_liquidation, h.valid_from, "
    "TIMESTAMPTZ '2026-08-21 00:00:00+00' AS valid_to, false AS is_current"
)

# Open versions paired with their live staged row, with the differing columns.
CHANGE_DETECT_SQL = """
SELECT version_id, entity_id, changed FROM (
  SELECT h.version_id, h.entity_id, list_filter([
    CASE WHEN coalesce(h.name, '') <> coalesce(s.name, '') THEN 'name' END,
    CASE WHEN coalesce(h.legal_form, '') <> coalesce(s.legal_form, '') THEN 'legal_form' END,
    CASE WHEN coalesce(h.industry_code, '') <> coalesce(s.industry_code, '') THEN 'industry_code' END,
    CASE WHEN coalesce(h.address, '') <> coalesce(s.address, '') THEN 'address' END,
    CASE WHEN coalesce(h.postal_code, '') <> coalesce(s.postal_code, '') THEN 'postal_code' END,
    CASE WHEN coalesce(h.postal_place, '') <> coalesce(s.postal_place, '') THEN 'postal_place' END,
    CASE WHEN coalesce(h.bankrupt, false) <> coalesce(s.bankrupt, false) THEN 'bankrupt' END,
    CASE WHEN coalesce(h.in_liquidation, false) <> coalesce(s.in_liquidation, false) THEN 'in_liquidation' END
  ], lambda c: c IS NOT NULL) AS changed
  FROM entity_history h JOIN entity_staging s ON h.entity_id = s.entity_id
  WHERE h.is_current AND s.is_deleted = false
) WHERE len(changed) > 0
""".replace("changed FROM (", "changed AS changed_columns FROM (")

# Open versions of companies staged as deleted, closed at the run time.
SCD2_CLOSE_DELETED_SQL = f"""
SELECT {_CLOSED_COLS_SQL} FROM entity_history h
WHERE h.is_current AND h.entity_id IN (SELECT entity_id FROM entity_staging WHERE is_deleted)
"""

# Open versions named by change detection, closed at the run time.
SCD2_CLOSE_CHANGED_SQL = f"""
SELECT {_CLOSED_COLS_SQL} FROM entity_history h
WHERE h.version_id IN (SELECT version_id FROM ({CHANGE_DETECT_SQL}))
"""

# The open versions.
HISTORY_CURRENT_SQL = f"SELECT {_HISTORY_COLS_SQL} FROM entity_history WHERE is_current"

# Versions valid at 2026-06-30T00:00:00Z.
HISTORY_AS_OF_SQL = f"""
SELECT {_HISTORY_COLS_SQL} FROM entity_history
WHERE valid_from <= TIMESTAMPTZ '2026-06-30 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2026-06-30 00:00:00+00' < valid_to)
"""

# Per company and issue, the versions involved.  Overlap pairs rows of one
# company, which is fine for a check on small tables but not for the job itself.
HISTORY_INTEGRITY_SQL = """
WITH h AS (SELECT *, coalesce(valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS end_ts FROM entity_history)
SELECT entity_id, 'multiple_open' AS issue, count(*) AS versions FROM h WHERE is_current
GROUP BY entity_id HAVING count(*) > 1
UNION ALL
SELECT entity_id, 'flag_mismatch', count(*) FROM h
WHERE (is_current AND valid_to IS NOT NULL) OR (NOT is_current AND valid_to IS NULL) GROUP BY entity_id
UNION ALL
SELECT entity_id, 'empty_interval', count(*) FROM h WHERE valid_to <= valid_from GROUP BY entity_id
UNION ALL
SELECT a.entity_id, 'overlap', count(DISTINCT a.version_id) FROM h a JOIN h b
  ON a.entity_id = b.entity_id AND a.version_id <> b.version_id
 AND a.valid_from < b.end_ts AND b.valid_from < a.end_ts
 AND a.end_ts > a.valid_from AND b.end_ts > b.valid_from
GROUP BY a.entity_id
"""

# Changes per tracked column over consecutive versions.
ATTRIBUTE_CHANGE_COUNTS_SQL = """
WITH p AS (SELECT a.*, b.name AS b_name, b.legal_form AS b_legal_form, b.industry_code AS b_industry_code,
                  b.address AS b_address, b.postal_code AS b_postal_code, b.postal_place AS b_postal_place,
                  b.bankrupt AS b_bankrupt, b.in_liquidation AS b_in_liquidation
           FROM entity_history a JOIN entity_history b ON a.entity_id = b.entity_id AND a.valid_to = b.valid_from)
SELECT 'name' AS column_name, count(*) FILTER (WHERE coalesce(name, '') <> coalesce(b_name, '')) AS changes FROM p
UNION ALL SELECT 'legal_form', count(*) FILTER (WHERE coalesce(legal_form, '') <> coalesce(b_legal_form, '')) FROM p
UNION ALL SELECT 'industry_code', count(*) FILTER (WHERE coalesce(industry_code, '') <> coalesce(b_industry_code, '')) FROM p
UNION ALL SELECT 'address', count(*) FILTER (WHERE coalesce(address, '') <> coalesce(b_address, '')) FROM p
UNION ALL SELECT 'postal_code', count(*) FILTER (WHERE coalesce(postal_code, '') <> coalesce(b_postal_code, '')) FROM p
UNION ALL SELECT 'postal_place', count(*) FILTER (WHERE coalesce(postal_place, '') <> coalesce(b_postal_place, '')) FROM p
UNION ALL SELECT 'bankrupt', count(*) FILTER (WHERE coalesce(bankrupt, false) <> coalesce(b_bankrupt, false)) FROM p
UNION ALL SELECT 'in_liquidation', count(*) FILTER (WHERE coalesce(in_liquidation, false) <> coalesce(b_in_liquidation, false)) FROM p
"""

# Old-layout staging brought up to date.
SCHEMA_ADD_COLUMNS_SQL = """
SELECT entity_id, name, legal_form, industry_code, industry_desc, address, postal_code, postal_place,
       municipality, bankrupt, in_liquidation, registered_on, fetched_at, false AS is_deleted, NULL::DATE AS deleted_on
FROM entity_staging
"""

# Key, required-column and open-version violations.
CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'entity_staging' AS table_name, 'null_key' AS rule, NULL::VARCHAR AS key_value, NULL::VARCHAR AS column_name, count(*) AS rows
FROM entity_staging WHERE entity_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'entity_staging', 'duplicate_key', entity_id, NULL, count(*) FROM entity_staging
WHERE entity_id IS NOT NULL GROUP BY entity_id HAVING count(*) > 1
UNION ALL SELECT 'entity_history', 'null_key', NULL, NULL, count(*) FROM entity_history WHERE version_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'entity_history', 'duplicate_key', CAST(version_id AS VARCHAR), NULL, count(*) FROM entity_history
WHERE version_id IS NOT NULL GROUP BY version_id HAVING count(*) > 1
UNION ALL SELECT 'entity_history', 'null_required', CAST(version_id AS VARCHAR), c, count(*) FROM (
  SELECT version_id, 'entity_id' AS c FROM entity_history WHERE entity_id IS NULL
  UNION ALL SELECT version_id, 'valid_from' FROM entity_history WHERE valid_from IS NULL
  UNION ALL SELECT version_id, 'is_current' FROM entity_history WHERE is_current IS NULL) GROUP BY 3, 4
UNION ALL SELECT 'entity_history', 'multiple_open', entity_id, NULL, count(*) FROM entity_history
WHERE is_current GROUP BY entity_id HAVING count(*) > 1
UNION ALL SELECT 'group_edges', 'null_key', NULL, NULL, count(*) FROM group_edges
WHERE parent_id IS NULL OR child_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'group_edges', 'duplicate_key', parent_id || '|' || child_id, NULL, count(*) FROM group_edges
WHERE parent_id IS NOT NULL AND child_id IS NOT NULL GROUP BY parent_id, child_id HAVING count(*) > 1
UNION ALL SELECT 'load_cursor', 'null_key', NULL, NULL, count(*) FROM load_cursor WHERE source IS NULL HAVING count(*) > 0
UNION ALL SELECT 'load_cursor', 'duplicate_key', source, NULL, count(*) FROM load_cursor
WHERE source IS NOT NULL GROUP BY source HAVING count(*) > 1
"""

# Versions after the repair: each ends where the next of its company starts.
HISTORY_REPAIR_SQL = """
WITH o AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY entity_id ORDER BY valid_from, version_id) AS nxt FROM entity_history
), m AS (
  SELECT * REPLACE (
    CASE WHEN nxt IS NOT NULL THEN least(coalesce(valid_to, nxt), nxt) WHEN is_current THEN NULL ELSE valid_to END AS valid_to,
    nxt IS NULL AND is_current AS is_current) FROM o
)
SELECT * EXCLUDE (nxt) FROM m WHERE valid_to IS NULL OR valid_to > valid_from
"""

# Companies at both ends of each month, counted afresh from the versions valid then.
COMPANY_DEMOGRAPHY_MONTHLY_SQL = """
WITH span AS (
  SELECT date_trunc('month', min(valid_from)) AS a, date_trunc('month', max(greatest(valid_from, valid_to))) AS b FROM entity_history
), months AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS m FROM span),
ends AS (
  SELECT m, is_end, left(industry_code, 2) AS division, entity_id, bool_or(coalesce(bankrupt, false)) AS bankrupt
  FROM months CROSS JOIN (VALUES (0), (1)) e(is_end) JOIN entity_history
    ON valid_from <= m + is_end * INTERVAL 1 MONTH AND (valid_to IS NULL OR m + is_end * INTERVAL 1 MONTH < valid_to)
  GROUP BY ALL
), both_ends AS (
  SELECT m, division, entity_id, max(is_end) AS at_end, min(is_end) = 0 AS at_start,
         bool_or(bankrupt AND is_end = 1) AS bankrupt FROM ends GROUP BY ALL
)
SELECT CAST(m AS DATE) AS month, division, sum(at_end)::BIGINT AS companies, count_if(bankrupt)::BIGINT AS bankrupt,
       count_if(at_end = 1 AND NOT at_start)::BIGINT AS entered, count_if(at_end = 0)::BIGINT AS departed
FROM both_ends GROUP BY m, division
"""

# The latest-started version valid at each update.
UPDATE_VERSIONS_SQL = f"""
SELECT u.update_id, u.entity_id, u.updated_at, u.change_type,
       h.version_id, h.name, h.legal_form, h.industry_code, h.bankrupt, h.in_liquidation
FROM ({FEED_UPDATES_SQL}) u LEFT JOIN entity_history h
  ON h.entity_id = u.entity_id AND h.valid_from <= u.updated_at AND (h.valid_to IS NULL OR u.updated_at < h.valid_to)
QUALIFY row_number() OVER (PARTITION BY u.update_id ORDER BY h.valid_from DESC, h.version_id DESC) = 1
"""
