"""The history version that was valid at each feed update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHOWN = ["version_id", "name", "legal_form", "industry_code", "bankrupt", "in_liquidation"]


def _lasts_past(t: str) -> Column:
    return F.col("v.valid_to").isNull() | (F.col(t) < F.col("v.valid_to"))


def update_versions(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Every update, with the version of its company that was valid at ``updated_at``.

    Of several valid versions the one that started last counts, then the one with
    the greatest id.  Updates without a time, or when no version was valid, keep
    their row with NULLs.

    Versions and updates are lined up in time, and each update takes the last
    version before it.  This happens per company and day, so a company with very
    many updates is spread out; each day starts with the last version of the days
    before.  Only where that version had ended are older ones looked at, and of
    those only the ones that outlast a later version.
    """
    version = F.struct("valid_from", *SHOWN[:1], "valid_to", *SHOWN[1:]).alias("v")
    versions = history.select("entity_id", version).withColumn("day", F.to_date("v.valid_from"))
    timed = updates.where("updated_at IS NOT NULL").select(
        "update_id", "entity_id", F.col("updated_at").alias("at"), F.to_date("updated_at").alias("day")
    )
    last_of_day = versions.groupBy("entity_id", "day").agg(F.max("v").alias("v"))
    asked = timed.select("entity_id", "day").distinct().withColumn("v", F.lit(None).cast(versions.schema["v"].dataType))
    earlier = Window.partitionBy("entity_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    number = F.datediff("day", F.lit("1970-01-01"))
    carried = (
        last_of_day.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
        .withColumn("date", F.col("day")).withColumn("day", number)
        .withColumn("v", F.last("v", ignorenulls=True).over(earlier))
        .where("asked AND v IS NOT NULL")
        .select("entity_id", F.col("date").alias("day"), "v")
    )
    line = timed.unionByName(versions.unionByName(carried).withColumn("at", F.col("v.valid_from")), allowMissingColumns=True)
    so_far = Window.partitionBy("entity_id", "day").orderBy("at", F.col("update_id").isNotNull(), "v.version_id")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("v", F.last("v", ignorenulls=True).over(so_far)).where("update_id IS NOT NULL")

    next_start = F.lead("v.valid_from").over(Window.partitionBy("entity_id").orderBy("v.valid_from", "v.version_id"))
    outlasting = versions.withColumn("next", next_start).where(F.col("next").isNotNull() & _lasts_past("next"))
    ended = found.where(~_lasts_past("at")).select("update_id", "entity_id", "at")
    valid = (F.col("v.valid_from") <= F.col("at")) & _lasts_past("at")
    older = ended.join(outlasting.select("entity_id", "v"), "entity_id").where(valid).groupBy("update_id").agg(F.max("v").alias("v"))
    chosen = found.where(F.col("v").isNotNull() & _lasts_past("at")).select("update_id", "v").unionByName(older)
    return updates.join(chosen, "update_id", "left").select(
        "update_id", "entity_id", "updated_at", "change_type", *[F.col(f"v.{c}") for c in SHOWN]
    )
