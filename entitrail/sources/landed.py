"""Landed HTTP responses parsed into rows.

Each of the register's four endpoints is landed as rows of
``(request_key, status, body, received_at)``.  The functions here unwrap those
bodies with declared schemas.  They are lazy DataFrame transformations; the
only shuffle in this module is the deduplication of feed updates by id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitrail import schemas
from entitrail.functions.columns import bad_date

_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def parse_object(body: str | Column, ddl: str) -> Column:
    """The JSON object in a body, read with a declared schema; NULL when the body is anything else.

    The body is parsed as the first of two list items.  Text after the object,
    a second object or a cut-off one breaks the list or changes its length.  A
    field of another type than declared is read as NULL.
    """
    text = F.col(body) if isinstance(body, str) else body
    items = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"ARRAY<STRUCT<{ddl}>>", _STRICT)
    return F.when(F.size(items) == 2, items[0])


def is_json(body: str) -> Column:
    """True when the body is exactly one JSON value of any kind; never NULL."""
    items = F.from_json(F.concat(F.lit("["), F.col(body), F.lit(",{}]")), "ARRAY<STRING>", _STRICT)
    return F.coalesce(F.size(items) == 2, F.lit(False))


def body_digest(body: str = "body") -> Column:
    """SHA-256 of a body (NULL stays NULL), to tell rows apart without shuffling bodies.

    Deduplicating landed rows on (request_key, status, received_at, digest)
    after parsing map-side moves 32 bytes per row through the shuffle instead
    of the raw document.
    """
    return F.sha2(F.col(body), 256).alias("_digest")


def latest_per_key(landed: DataFrame, run_ts: dt.datetime | None = None, key: str = "request_key") -> DataFrame:
    """The latest landed row per request key, received at or before ``run_ts``.

    Ties on ``received_at`` go to the greater status, then the greater body
    (NULL lowest).  The winning instant and status are found without the
    bodies, by a partial aggregate, so a key holding many responses never
    gathers in one task; then only the winners' bodies are fetched.
    """
    if run_ts is not None:
        landed = landed.where(F.col("received_at") <= F.lit(run_ts))
    newest = landed.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct("received_at", "status")).alias("_best"))
    won = (
        (F.col(key) == F.col("_key"))
        & (F.col("received_at") == F.col("_best.received_at"))
        & (F.col("status") == F.col("_best.status"))
    )
    winners = landed.join(newest.hint("shuffle_hash"), won, "left_semi")
    bodies = F.array_max(F.collect_set("body")).alias("body")
    return winners.groupBy(key, "received_at", "status").agg(bodies)


# --- change feed ---------------------------------------------------------------

def feed_page_reason(pages: DataFrame) -> DataFrame:
    """Add ``reason``: why a landed feed page carries no usable update list.

    'status' for a non-200 page, 'not_json' when the body is NULL or not JSON,
    'no_envelope' when the JSON has no update list.  Pages with a present list,
    empty or not, get NULL.
    """
    updates = parse_object("body", schemas.FEED_PAGE_RAW)["_embedded"]["oppdaterteEnheter"]
    return pages.withColumn(
        "reason",
        F.when(F.col("status") != 200, F.lit("status"))
        .when(updates.isNotNull(), F.lit(None))
        .when(is_json("body"), F.lit("no_envelope"))
        .otherwise(F.lit("not_json")),
    )


def _page_updates() -> Column:
    """The updates of a page; only where the list can't be read whole are they read one by one."""
    whole = parse_object("body", schemas.FEED_PAGE_BODY)["_embedded"]["oppdaterteEnheter"]
    items = parse_object("body", schemas.FEED_PAGE_RAW)["_embedded"]["oppdaterteEnheter"]
    return F.coalesce(whole, F.transform(items, lambda x: F.from_json(x, schemas.FEED_UPDATE)))


def feed_elements(pages: DataFrame) -> DataFrame:
    """One row per update element of every 200 page with a JSON body, copies included.

    A mistyped field affects no other.  An element without a usable update id
    or a company number fails the job.
    """
    el = pages.where(F.col("status") == 200).select("request_key", "received_at", F.explode(_page_updates()).alias("u"))
    update_id = F.col("u.oppdateringsid").try_cast("bigint")
    entity_id = F.col("u.organisasjonsnummer")
    checked_id = F.when(
        update_id.isNull() | entity_id.isNull(),
        F.raise_error(F.lit("feed element without oppdateringsid or organisasjonsnummer")),
    ).otherwise(update_id)
    return el.select(
        checked_id.alias("update_id"),
        entity_id.alias("entity_id"),
        F.col("u.dato").try_cast("timestamp").alias("updated_at"),
        F.col("u.endringstype").alias("change_type"),
        "received_at",
        "request_key",
    )


def feed_updates(pages: DataFrame) -> DataFrame:
    """Every update of the landed feed once, by update id.

    ``first_received_at`` is the earliest landing of any copy; when copies
    disagree, the copy from the page received last wins.
    """
    el = feed_elements(pages)
    latest = F.max(
        F.struct("received_at", "request_key", "entity_id", "updated_at", "change_type")
    )
    return el.groupBy("update_id").agg(
        latest.alias("l"), F.min("received_at").alias("first_received_at")
    ).select(
        "update_id",
        "l.entity_id",
        "l.updated_at",
        "l.change_type",
        "first_received_at",
    )


# --- company lookups -----------------------------------------------------------

def entity_documents(responses: DataFrame) -> DataFrame:
    """Parse 200 bodies and add the quarantine ``reason`` for every response.

    Reasons, first match wins: 'status' (not 200, 404 or 410), 'not_json'
    (a 200 whose body is NULL or not a JSON object),
    'no_key' (no company number), 'bad_date' (a present date that is not a
    real YYYY-MM-DD day).  Loadable rows get NULL.
    """
    doc = F.when(F.col("status") == 200, parse_object("body", schemas.ENTITY_BODY))
    d = F.col("doc")
    return responses.withColumn("doc", doc).withColumn(
        "reason",
        F.when(~F.col("status").isin(200, 404, 410), F.lit("status"))
        .when(F.col("status") != 200, F.lit(None))
        .when(d.isNull(), F.lit("not_json"))
        .when(d["organisasjonsnummer"].isNull(), F.lit("no_key"))
        .when(
            bad_date(d["registreringsdatoEnhetsregisteret"]) | bad_date(d["slettedato"]),
            F.lit("bad_date"),
        ),
    )


# --- search --------------------------------------------------------------------

def search_hits(pages: DataFrame) -> DataFrame:
    """One row per hit of the search pages, with page number and position.

    ``page_no`` is the request key read as a number; ``hit_pos`` the position
    within the page's list.  ``konkurs`` and ``in_group`` are true only for a
    JSON boolean true: text, numbers, NULL or a missing field do not count.
    """
    j = parse_object("body", schemas.SEARCH_PAGE_BODY)
    exploded = pages.select(
        F.col("request_key").cast("decimal(38,0)").alias("page_no"),
        F.posexplode(j["_embedded"]["enheter"]).alias("hit_pos", "hit"),
    )
    hit = F.from_json("hit", schemas.SEARCH_HIT)
    return exploded.select(
        "page_no",
        "hit_pos",
        hit["organisasjonsnummer"].alias("entity_id"),
        hit["naeringskode1"]["kode"].alias("industry_code"),
        F.from_json("hit", schemas.SEARCH_HIT_KONKURS)["konkurs"].alias("bankrupt"),
        F.from_json("hit", schemas.SEARCH_HIT_IN_GROUP)["erIKonsern"].alias("in_group"),
    )


def search_page_ok() -> Column:
    """True for a 200 search page with a JSON body."""
    return (F.col("status") == 200) & is_json("body")

