"""Erasure of companies that the register removed for legal reasons.

Of an erased company only numbers and dates stay, in the stored tables as well
as in the landed bodies they came from, whichever request brought them.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitrail import schemas
from entitrail.functions.redact_json import NUMBER, redact
from entitrail.sources.landed import body_digest, entity_documents

_NUMBERS = rf'"{NUMBER}"\s*:\s*("[^"]*"|[^\s,\}}\]"]+)'


def erased_companies(responses: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Companies whose latest usable lookup by ``run_ts`` is a 410: (entity_id, removed_at)."""
    usable = entity_documents(responses.where(F.col("received_at") <= F.lit(run_ts))).where(F.col("reason").isNull())
    latest = F.max(F.struct("received_at", (F.col("status") == 410).alias("gone"))).alias("l")
    by_key = usable.groupBy(F.col("request_key").alias("entity_id")).agg(latest)
    return by_key.where("l.gone").select("entity_id", F.col("l.received_at").alias("removed_at"))


def erase_history(history: DataFrame, erased: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every version; those of erased companies without tracked values, and closed at ``run_ts`` if open."""
    gone = F.col("_gone").isNotNull()
    new = {c: F.when(~gone, F.col(c)) for c in schemas.TRACKED}
    new["valid_to"] = F.when(gone & F.col("is_current"), F.lit(run_ts)).otherwise(F.col("valid_to"))
    new["is_current"] = F.col("is_current") & ~gone
    return _marked(history, erased).select([new.get(c, F.col(c)).alias(c) for c in schemas.HISTORY.names])


def erase_staging(staging: DataFrame, erased: DataFrame) -> DataFrame:
    """Every staged company; the erased ones as deletion markers with their dates only."""
    gone = F.col("_gone").isNotNull()
    stays = ("entity_id", "registered_on", "fetched_at", "deleted_on")
    new = {c: F.when(~gone, F.col(c)) for c in schemas.STAGING.names if c not in stays}
    new["is_deleted"] = F.when(gone, F.lit(True)).otherwise(F.col("is_deleted"))
    return _marked(staging, erased).select([new.get(c, F.col(c)).alias(c) for c in schemas.STAGING.names])


def _marked(table: DataFrame, erased: DataFrame) -> DataFrame:
    return table.join(erased.select("entity_id", F.lit(True).alias("_gone")), "entity_id", "left")


@F.pandas_udf(T.StringType())
def _redacted(body: pd.Series, erased: pd.Series, owner: pd.Series) -> pd.Series:
    rows = zip(body, erased, owner)
    return pd.Series([None if e is None else redact(b, set(e), o) for b, e, o in rows], dtype=object)


def erase_bodies(landed: DataFrame, erased: DataFrame, by_company: bool = False) -> DataFrame:
    """Landed responses without the particulars of erased companies; all other bodies stay as they are.

    ``by_company`` says that the request keys are company numbers, as in lookups.
    Only bodies that name an erased company are rewritten.
    """
    numbers = F.transform(F.regexp_extract_all("body", F.lit(_NUMBERS), F.lit(1)), lambda n: F.btrim(n, F.lit('"')))
    named = F.concat(F.array("request_key"), numbers) if by_company else numbers
    rows = landed.withColumn("_digest", body_digest())
    with_body = rows.where(F.col("body").isNotNull())
    mentions = with_body.select("request_key", "_digest", F.explode(named).alias("entity_id")).distinct()
    # A list holds at most the companies that one body names.
    hit = mentions.join(erased, "entity_id", "left_semi").groupBy("request_key", "_digest").agg(F.collect_set("entity_id").alias("_erased"))
    owner = F.col("request_key") if by_company else F.lit(None).cast("string")
    touched = F.col("_erased").isNotNull()
    body = F.when(touched, _redacted(F.when(touched, F.col("body")), "_erased", owner)).otherwise(F.col("body"))
    return rows.join(hit, ["request_key", "_digest"], "left").select(
        "request_key", "status", body.alias("body"), "received_at"
    )
