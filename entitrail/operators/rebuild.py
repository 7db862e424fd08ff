"""Type 2 history made anew from every landed lookup, or mended where it overlaps.

A sync sees one state per company and run, so what a company was between two
runs is lost.  Landed lookups keep every state; replaying all of them gives a
version for each change, dated by the lookups themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitrail import schemas
from entitrail.functions.columns import fold_flag, fold_text
from entitrail.operators.entities import document_columns
from entitrail.operators.history import HISTORY_COLS, is_open
from entitrail.sources.landed import entity_documents


def company_states(responses: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """What each usable lookup says of a company: ``entity_id``, ``received_at``, tracked columns, ``deleted``.

    A 410 is a deleted state of the number asked for.  Of several states of one
    company at one instant, the greatest by request key, status and body counts.
    """
    parsed = entity_documents(responses.where(F.col("status").isin(200, 410)))
    # A condition on the parsed document itself would be tested before it, parsing the body again for each field it reads.
    once = F.explode(F.array(F.struct("doc", "reason"))).alias("parsed")
    docs = parsed.select("request_key", "status", "received_at", "body", once).select("*", "parsed.*").where("parsed.reason IS NULL")
    d = F.col("doc")
    data = {c: col for c, col in zip(_DATA, document_columns(d))}
    rows = docs.select(
        F.when(F.col("status") == 200, d["organisasjonsnummer"]).otherwise(F.col("request_key")).alias("entity_id"),
        "received_at",
        F.struct(
            "request_key",
            "status",
            "body",
            *[data[c].alias(c) for c in (*schemas.TRACKED, *also)],
            ((F.col("status") == 410) | data["is_deleted"]).alias("deleted"),
        ).alias("state"),
    )
    won = rows.groupBy("entity_id", "received_at").agg(F.max("state").alias("s"))
    return won.select("entity_id", "received_at", *[F.col(f"s.{c}") for c in (*schemas.TRACKED, *also)], "s.deleted")


_DATA = [f.name for f in schemas.STAGING.fields if f.name not in ("entity_id", "fetched_at")]


def _changes(states: DataFrame, *keys: str) -> DataFrame:
    """States that differ from the one before them within ``keys``, and the first of each."""
    w = Window.partitionBy(*keys).orderBy("received_at")
    before = F.lag("_value").over(w)
    return states.withColumn("_same", before.eqNullSafe(F.col("_value"))).where(~F.col("_same")).drop("_same")


def rebuild_history(responses: DataFrame) -> DataFrame:
    """One version for each state a company was found in, from all landed lookups.

    Repeated states are first folded within each day, so a company looked up
    very often brings one row a day and its changes to the final pass.
    """
    folded = [fold_flag(c) if c in schemas.TRACKED_FLAGS else fold_text(c) for c in schemas.TRACKED]
    states = company_states(responses).withColumn(
        "_value",
        F.struct("deleted", *[F.when(~F.col("deleted"), f).alias(c) for f, c in zip(folded, schemas.TRACKED)]),
    )
    daily = _changes(states.withColumn("_day", F.to_date("received_at")), "entity_id", "_day")
    w = Window.partitionBy("entity_id").orderBy("received_at")
    steps = _changes(daily, "entity_id").withColumn("valid_to", F.lead("received_at").over(w))
    return steps.where(~F.col("deleted")).select(
        (F.monotonically_increasing_id() + 1).alias("version_id"),
        "entity_id",
        *schemas.TRACKED,
        F.col("received_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def repair_history(history: DataFrame) -> DataFrame:
    """Every version with its end and flag mended, and ``removed`` where no time is left to it.

    A version ends at the latest where the next one of its company starts, and
    only the last can be open.  A closed last version without an end stays as it is.
    """
    w = Window.partitionBy("entity_id").orderBy("valid_from", "version_id")
    has_next = F.col("_next").isNotNull()
    mended = history.withColumn("_next", F.lead("valid_from").over(w)).select(
        *[F.col(c) for c in HISTORY_COLS if c not in ("valid_to", "is_current")],
        F.when(has_next, F.least("valid_to", "_next")).when(~is_open(), F.col("valid_to")).alias("valid_to"),
        (~has_next & is_open()).alias("is_current"),
    )
    removed = F.coalesce(F.col("valid_to") <= F.col("valid_from"), F.lit(False))
    return mended.select(*HISTORY_COLS, removed.alias("removed"))
