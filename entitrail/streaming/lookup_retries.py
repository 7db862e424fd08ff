"""Failed company lookups that fall due for another try, kept up as lookups stream in.

An unusable lookup sets a retry one hour later.  Any further lookup of that
company received by then cancels it.  Each batch writes one version of the table
``lookup_retries`` under its own tag: the retries that fell due, and the state
that the next batch starts from, one ``last`` row for each company whose latest
lookup failed.  A batch redone after a stop starts from the same state and
replaces what it wrote.  Lookups must land in the order of ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entitrail.sources.landed import entity_documents
from entitrail.sources.tables import TableStore, empty
from entitrail.streaming.landed_stream import batch_tag, landed_stream, run_stream

TABLE = "lookup_retries"
#: ``due``: fell due in this batch; ``listed``: in this one or before; ``seen_to``: the latest arrival by then.
COLUMNS = (
    "request_key STRING, failed_at TIMESTAMP, due_at TIMESTAMP, attempts BIGINT, "
    "due BOOLEAN, last BOOLEAN, listed BOOLEAN, seen_to TIMESTAMP"
)


def advance(lookups: DataFrame, before: DataFrame) -> DataFrame:
    """The rows one batch of lookups writes, given the ``last`` rows of the batches before it.

    Lookups of one company at one instant count as one, usable if any of them is.
    """
    new = entity_documents(lookups).select(
        "request_key",
        F.col("received_at").alias("failed_at"),
        F.col("reason").isNull().alias("usable"),
        F.lit(1).cast("bigint").alias("attempts"),
        F.lit(False).alias("listed"),
    )
    old = before.select("request_key", "failed_at", F.lit(False).alias("usable"), "attempts", "listed")
    events = new.unionByName(old).groupBy("request_key", "failed_at").agg(
        F.max("usable").alias("usable"), F.max("attempts").alias("attempts"), F.max("listed").alias("listed")
    )
    by_time = Window.partitionBy("request_key").orderBy("failed_at")
    failed = (
        events.withColumn("next_at", F.lead("failed_at").over(by_time))
        .withColumn("_answers", F.sum(F.col("usable").cast("int")).over(by_time))
        .where("NOT usable")
    )
    since_answer = Window.partitionBy("request_key", "_answers").orderBy("failed_at")
    counted = failed.withColumn("attempts", F.sum("attempts").over(since_answer))
    latest = lookups.agg(F.max("received_at").alias("seen_to"))
    # A lookup landing at the very instant a retry is due still cancels it, so that instant must be over.
    return (
        counted.withColumn("due_at", F.col("failed_at") + F.expr("INTERVAL 1 HOUR"))
        .join(F.broadcast(latest))
        .withColumn("due", ~F.col("listed") & (F.col("due_at") < F.coalesce("next_at", "seen_to")))
        .withColumn("last", F.col("next_at").isNull())
        .withColumn("listed", F.col("listed") | F.col("due"))
        .where("due OR last")
        .selectExpr("request_key", "failed_at", "due_at", "attempts", "due", "last", "listed", "seen_to")
    )


def retry_stream(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, files_per_trigger: int | None = 1
) -> DataFrame:
    """Every retry due by the latest arrival, once: (request_key, failed_at, due_at, attempts)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        tag = batch_tag(batch_id)
        written = store.versions(TABLE)
        before = store.read(TABLE, before=tag).where("last") if written else empty(spark, COLUMNS)
        store.write(TABLE, advance(batch, before), tag)

    run_stream(landed_stream(spark, landing_dir, files_per_trigger), apply, checkpoint, TABLE)
    return due_retries(store)


def due_retries(store: TableStore) -> DataFrame:
    """Retries listed so far, and those that come due at the latest arrival itself."""
    columns = ["request_key", "failed_at", "due_at", "attempts"]
    listed = store.read_all(TABLE, COLUMNS).where("due").select(columns)
    if not store.versions(TABLE):
        return listed
    return listed.unionByName(store.read(TABLE).where("last AND NOT listed AND due_at <= seen_to").select(columns))
