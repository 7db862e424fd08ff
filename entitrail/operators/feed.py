"""Change-feed operators: the cursor, pending updates, pages and volume reports.

The feed is an ordered log of (update id, company number).  A sync reads the
updates above its stored high-water mark (the cursor), or, with no cursor,
those on or after a fixed start instant.  One scheduled run takes one page:
the 200 lowest pending ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitrail import schemas
from entitrail.operators.ranking import global_row_number

UTC = dt.timezone.utc
# The register source whose mark the entity sync keeps in the cursor table.
FEED_SOURCE = "enheter"
# Updates one scheduled run reads.
PAGE_SIZE = 200
# Where the feed is read from when no cursor has been saved yet.
FEED_START = dt.datetime(2026, 8, 12, tzinfo=UTC)


def cursor_mark(cursor: DataFrame, source: str = FEED_SOURCE) -> tuple[int | None, dt.datetime | None]:
    """The (last_id, saved_at) of one source; (None, None) when it has no row.

    The cursor table has one row per source, so this brings one row to the
    driver.
    """
    row = (
        cursor.where(F.col("source") == source)
        .agg(F.max("last_id").alias("last_id"), F.max("saved_at").alias("saved_at"))
        .first()
    )
    return (row["last_id"], row["saved_at"]) if row else (None, None)


def pending_updates(updates: DataFrame, last_id: int | None, start: dt.datetime = FEED_START) -> DataFrame:
    """Updates a sync has not read yet.

    With a cursor (0 included) these are the ids above it; late updates with
    smaller ids are never read.  Without one, those updated at or after
    ``start``; a missing update time never qualifies.
    """
    cols = [f.name for f in schemas.FEED_UPDATES.fields]
    if last_id is None:
        return updates.where(F.col("updated_at") >= F.lit(start)).select(cols)
    return updates.where(F.col("update_id") > F.lit(last_id)).select(cols)


def next_page(pending: DataFrame, size: int | None = PAGE_SIZE) -> DataFrame:
    """The ``size`` lowest pending ids (all of them when ``size`` is None)."""
    if size is None:
        return pending
    return pending.orderBy("update_id").limit(size)


def changed_keys(page: DataFrame) -> DataFrame:
    """Distinct company numbers of a page, numbered in code-point order."""
    counts = page.groupBy("entity_id").agg(F.count(F.lit(1)).alias("updates"))
    return counts.select(
        "entity_id",
        F.row_number().over(Window.orderBy("entity_id")).alias("key_order"),
        "updates",
    )


def advance_cursor(
    cursor: DataFrame,
    page: DataFrame,
    run_ts: dt.datetime,
    source: str = FEED_SOURCE,
    old_id: int | None = None,
) -> DataFrame:
    """The cursor table after consuming ``page`` at ``run_ts``.

    A non-empty page moves the mark to the greater of the old mark (0 when
    NULL) and the page's largest id.  An empty page saves a non-NULL mark
    again with the new time and writes nothing for a NULL one.  Other
    sources' rows are unchanged.  ``old_id`` saves reading the mark again
    when the caller already has it.
    """
    if old_id is None:
        old_id, _ = cursor_mark(cursor, source)
    page_max = page.agg(F.max("update_id")).first()[0]
    return set_mark(cursor, run_ts, next_mark(old_id, page_max), source)


def next_mark(old_id: int | None, page_max: int | None) -> int | None:
    """The mark after a page whose largest id is ``page_max`` (None when empty)."""
    if page_max is not None:
        return max(old_id or 0, page_max)
    return old_id


def set_mark(cursor: DataFrame, run_ts: dt.datetime, new_id: int | None, source: str = FEED_SOURCE) -> DataFrame:
    """The cursor table with ``source`` saved at ``new_id``; unchanged when that is None."""
    if new_id is None:
        return cursor
    spark = cursor.sparkSession
    row = spark.createDataFrame([(source, run_ts, new_id)], schemas.CURSOR)
    return cursor.where(F.col("source") != source).unionByName(row)


def late_updates(updates: DataFrame, last_id: int | None, saved_at: dt.datetime | None) -> DataFrame:
    """Updates at or below the mark whose first copy landed after it was saved."""
    if last_id is None or saved_at is None:
        return updates.where(F.lit(False)).select(
            "update_id", "entity_id", "updated_at", "first_received_at"
        )
    return updates.where(
        (F.col("update_id") <= F.lit(last_id)) & (F.col("first_received_at") > F.lit(saved_at))
    ).select("update_id", "entity_id", "updated_at", "first_received_at")


def backlog_batches(pending: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """How the backlog splits into successive capped runs of ``size`` updates."""
    ranked = global_row_number(pending.select("update_id", "entity_id"), [F.col("update_id")], "rn")
    run_no = (F.floor((F.col("rn") - 1) / size) + 1).cast(T.LongType())
    return ranked.groupBy(run_no.alias("run_no")).agg(
        F.min("update_id").alias("first_id"),
        F.max("update_id").alias("last_id"),
        F.count(F.lit(1)).alias("updates"),
        F.count_distinct("entity_id").alias("companies"),
    )


def update_volume_daily(updates: DataFrame) -> DataFrame:
    """Updates and distinct companies per UTC day and change type."""
    return updates.groupBy(
        F.to_date("updated_at").alias("day"), F.col("change_type")
    ).agg(
        F.count_distinct("update_id").alias("updates"),
        F.count_distinct("entity_id").alias("companies"),
    )


def top_updated(updates: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` companies with the most updates, ties by number."""
    counts = updates.groupBy("entity_id").agg(F.count(F.lit(1)).alias("updates"))
    order = [F.col("updates").desc(), F.col("entity_id")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "entity_id", "updates"
    )


def changed_entities_daily_estimate(updates: DataFrame) -> DataFrame:
    """Estimated distinct companies changed per day (HyperLogLog++, 1% error)."""
    return (
        updates.where(F.col("updated_at").isNotNull())
        .groupBy(F.to_date("updated_at").alias("day"))
        .agg(F.approx_count_distinct("entity_id", rsd=0.01).cast("double").alias("companies_est"))
    )


def heavy_hitters(updates: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Companies holding at least ``min_share`` of all updates, with their share.

    Counting per company is partially aggregated in every task, so even a
    company holding a large part of the feed never gathers its rows in one
    place; the total is one scalar.
    """
    total = updates.count()
    if total == 0:
        return updates.select("entity_id", F.lit(0.0).alias("share_est")).where(F.lit(False))
    counts = updates.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "entity_id", (F.col("n") / F.lit(float(total))).alias("share_est")
    )
