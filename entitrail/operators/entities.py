"""Company lookups: routing, normalisation, deletions, point-in-time lookup and staging.

A lookup of one company number lands as a response row.  Status 200 carries
the company document; 410 means the company was removed and becomes a
deletion tombstone; 404 (unknown or hidden) is skipped; anything else fails
the batch that needs it, or, in the quarantining sync, sets the key aside.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitrail import schemas
from entitrail.functions.columns import DELETED_CLASS, join_address, json_flag, strict_date
from entitrail.sources.landed import body_digest, entity_documents, latest_per_key
from entitrail.sources.tables import upsert

STAGING_DATA = [f.name for f in schemas.STAGING.fields if f.name not in ("entity_id", "fetched_at")]


def route_responses(responses: DataFrame) -> DataFrame:
    """Each distinct landed lookup with its action: parse, tombstone, skip or fail."""
    s = F.col("status")
    action = (
        F.when(s == 200, F.lit("parse"))
        .when(s == 410, F.lit("tombstone"))
        .when(s == 404, F.lit("skip"))
        .otherwise(F.lit("fail"))
    )
    rows = responses.select("request_key", "status", "received_at", body_digest()).distinct()
    return rows.select("request_key", "status", "received_at", action.alias("action"))


def _deleted(d: Column) -> Column:
    return d["respons_klasse"].eqNullSafe(DELETED_CLASS) | d["slettedato"].isNotNull()


def document_columns(d: Column) -> list[Column]:
    """The staging data columns read from a parsed company document."""
    fa = d["forretningsadresse"]
    return [
        d["navn"].alias("name"),
        d["organisasjonsform"]["kode"].alias("legal_form"),
        d["naeringskode1"]["kode"].alias("industry_code"),
        d["naeringskode1"]["beskrivelse"].alias("industry_desc"),
        join_address(fa["adresse"]).alias("address"),
        fa["postnummer"].alias("postal_code"),
        fa["poststed"].alias("postal_place"),
        fa["kommunenummer"].alias("municipality"),
        json_flag(d["konkurs"]).alias("bankrupt"),
        json_flag(d["underAvvikling"]).alias("in_liquidation"),
        strict_date(d["registreringsdatoEnhetsregisteret"]).alias("registered_on"),
        _deleted(d).alias("is_deleted"),
        strict_date(d["slettedato"]).alias("deleted_on"),
    ]


def _distinct_parsed(docs: DataFrame, *cols) -> DataFrame:
    """Rows of parsed lookups, one per distinct landed row, bodies left out."""
    return docs.select(*cols, body_digest()).distinct().drop("_digest")


def normalize_entities(responses: DataFrame) -> DataFrame:
    """Each distinct loadable 200 lookup flattened into the staging columns."""
    docs = entity_documents(responses).where((F.col("status") == 200) & F.col("reason").isNull())
    d = F.col("doc")
    return _distinct_parsed(
        docs,
        "request_key",
        "received_at",
        d["organisasjonsnummer"].alias("entity_id"),
        *document_columns(d),
    )


def quarantine(responses: DataFrame) -> DataFrame:
    """Distinct lookups that cannot be loaded, with the first reason that applies."""
    bad = entity_documents(responses).where(F.col("reason").isNotNull())
    return _distinct_parsed(bad, "request_key", "status", "received_at", "reason")


def deletions(responses: DataFrame) -> DataFrame:
    """Lookups reporting a deletion: a marker in a 200 document, or 410 Gone."""
    docs = entity_documents(responses)
    d = F.col("doc")
    by_class = d["respons_klasse"].eqNullSafe(DELETED_CLASS)
    by_date = d["slettedato"].isNotNull()
    marked = _distinct_parsed(
        docs.where((F.col("status") == 200) & F.col("reason").isNull() & (by_class | by_date)),
        "request_key",
        d["organisasjonsnummer"].alias("entity_id"),
        "received_at",
        "status",
        strict_date(d["slettedato"]).alias("deleted_on"),
        F.when(by_class & by_date, "both").when(by_class, "class").otherwise("date").alias("marker"),
    ).drop("request_key")
    gone = _distinct_parsed(
        docs.where(F.col("status") == 410),
        F.col("request_key").alias("entity_id"),
        "received_at",
        "status",
        F.lit(None).cast("date").alias("deleted_on"),
        F.lit("gone").alias("marker"),
    )
    return marked.unionByName(gone)


def redirected(responses: DataFrame) -> DataFrame:
    """200 lookups whose document names another company number than requested."""
    docs = entity_documents(responses)
    d = F.col("doc")
    body_id = d["organisasjonsnummer"]
    moved = docs.where(
        (F.col("status") == 200)
        & body_id.isNotNull()
        & (body_id != F.col("request_key"))
    )
    return _distinct_parsed(moved, "request_key", body_id.alias("body_id"), "received_at")


def lookup(keys: DataFrame, responses: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The present lookup of each key: its latest response received by ``run_ts``.

    ``keys`` has one column, ``entity_id``, one row per key.  The result has
    the key, the chosen response (status, received_at, body, parsed ``doc``),
    its quarantine ``reason`` and ``usable``.  A key with no response has NULL
    status and is not usable.
    """
    wanted = responses.join(keys.select(F.col("entity_id").alias("request_key")), "request_key", "left_semi")
    found = entity_documents(latest_per_key(wanted, run_ts))
    return judged(keys.join(found, keys.entity_id == found.request_key, "left").drop("request_key"))


def judged(lookups: DataFrame) -> DataFrame:
    """Keys with their chosen response, marked ``usable`` or not, with a ``reason`` where there is none."""
    usable = F.coalesce(
        F.col("status").isin(404, 410) | ((F.col("status") == 200) & F.col("reason").isNull()),
        F.lit(False),
    )
    reason = F.when(F.col("status").isNull(), F.lit("no_response")).otherwise(F.col("reason"))
    return lookups.withColumn("usable", usable).withColumn("reason", reason)


def lookup_worklist(updates: DataFrame, responses: DataFrame) -> DataFrame:
    """Companies without a usable answer since their newest feed update.

    ``updates`` are feed updates with ``first_received_at``, which stands in for
    a missing update time.  ``failures`` counts the distinct unusable answers
    received since that update.
    """
    newest = updates.groupBy("entity_id").agg(
        F.max(F.coalesce("updated_at", "first_received_at")).alias("last_update_at")
    )
    answers = entity_documents(responses).select(
        F.col("request_key").alias("entity_id"), "status", "received_at", body_digest(), F.col("reason").isNull().alias("ok")
    )
    usable = answers.where("ok").groupBy("entity_id").agg(F.max("received_at").alias("last_answer_at"))
    waiting = newest.join(usable, "entity_id", "left").where(
        F.col("last_answer_at").isNull() | (F.col("last_answer_at") < F.col("last_update_at"))
    )
    failed = (
        answers.where("NOT ok")
        .distinct()
        .join(waiting.select("entity_id", "last_update_at"), "entity_id")
        .where(F.col("received_at") >= F.col("last_update_at"))
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    return waiting.join(failed, "entity_id", "left").select(
        "entity_id", "last_update_at", "last_answer_at", F.coalesce("failures", F.lit(0)).alias("failures")
    )


def staging_rows(lookups: DataFrame, run_ts: dt.datetime | Column, by: Sequence[str] = ()) -> DataFrame:
    """Whole staging rows to upsert from usable lookups.

    A 200 gives its document, keyed by the document's own number; a 410 a
    tombstone keyed by the requested number (deleted, every other column
    NULL); a 404 nothing.  When several keys yield one number, the greatest
    key wins, within each value of the ``by`` columns, which come first.
    """
    d = F.col("doc")
    doc_rows = lookups.where(F.col("usable") & (F.col("status") == 200)).select(
        *by,
        F.col("entity_id").alias("key"),
        d["organisasjonsnummer"].alias("entity_id"),
        *document_columns(d),
    )
    null_cols = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schemas.STAGING.fields
        if f.name not in ("entity_id", "fetched_at", "is_deleted")
    }
    tomb = lookups.where(F.col("usable") & (F.col("status") == 410)).select(
        *by,
        F.col("entity_id").alias("key"),
        F.col("entity_id"),
        *[null_cols[c].alias(c) for c in STAGING_DATA if c in null_cols],
        F.lit(True).alias("is_deleted"),
    )
    rows = doc_rows.unionByName(tomb)
    winner = F.max(F.struct(F.col("key"), *[F.col(c) for c in STAGING_DATA])).alias("w")
    picked = rows.groupBy(*by, "entity_id").agg(winner)
    at = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    return picked.select(
        *by,
        "entity_id",
        *[F.col(f"w.{c}").alias(c) for c in STAGING_DATA if c not in ("is_deleted", "deleted_on")],
        at.alias("fetched_at"),
        F.col("w.is_deleted").alias("is_deleted"),
        F.col("w.deleted_on").alias("deleted_on"),
    ).select(*by, *[f.name for f in schemas.STAGING.fields])


def upsert_staging(staging: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace or insert whole staging rows by company number."""
    return upsert(staging.select([f.name for f in schemas.STAGING.fields]), rows, ["entity_id"])
