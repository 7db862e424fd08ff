"""How long companies last: survival by age and industry division."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitrail.operators.rebuild import company_states

YEAR = 365


def lifetimes(responses: DataFrame) -> DataFrame:
    """``division``, ``registered_on``, ``first_day``, ``last_day`` (both watched) and ``ended`` of every company with a registration date.

    A company is watched from the day after its first lookup.  A live one is
    watched until the latest lookup of any company and has not ended; a deleted
    one until its deletion.
    """
    states = company_states(responses, ["registered_on", "deleted_on"])

    def latest(column: str):
        value = F.col(column)
        return F.max(F.when(value.isNotNull(), F.struct("received_at", value.alias("x"))))["x"]

    seen = states.groupBy("entity_id").agg(
        latest("registered_on").alias("registered_on"),
        F.substring(latest("industry_code"), 1, 2).alias("division"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.max(F.when(~F.col("deleted"), F.col("received_at"))).alias("live_at"),
    )
    # The first deleted state after the last live one.
    gone = states.where("deleted").join(seen.select("entity_id", "live_at"), "entity_id").where("live_at IS NULL OR received_at > live_at")
    gone = gone.groupBy("entity_id").agg(F.min(F.struct("received_at", "deleted_on")).alias("g"))
    end = F.coalesce("g.deleted_on", F.to_date("g.received_at"))
    now = responses.agg(F.to_date(F.max("received_at")).alias("now"))  # one row
    return (
        seen.where("registered_on IS NOT NULL")
        .join(gone, "entity_id", "left")
        .crossJoin(F.broadcast(now))
        .select(
            "division", "registered_on", F.date_add(F.to_date("first_at"), 1).alias("first_day"),
            F.coalesce(end, "now").alias("last_day"), F.col("g").isNotNull().alias("ended"),
        )
        .where("first_day <= last_day")
    )


def survival_curves(lives: DataFrame) -> DataFrame:
    """Per division and year of age: days watched, companies ended, and the share still registered at the end of it.

    The hazard of a year of age is its ends over its watched years, so companies
    that still live, or joined late, count for as long as they were watched.
    """
    since = [F.datediff(c, "registered_on") for c in ("first_day", "last_day")]
    age = [F.floor(d / YEAR).cast("int") for d in since]
    by_age = lives.select(
        "division", "ended", since[0].alias("a"), since[1].alias("b"), age[1].alias("last_age"), F.explode(F.sequence(*age)).alias("age_years")
    )
    days = F.least("b", F.col("age_years") * YEAR + YEAR - 1) - F.greatest("a", F.col("age_years") * YEAR) + 1
    table = by_age.groupBy("division", "age_years").agg(
        F.sum(days).cast("bigint").alias("exposure_days"), F.count_if(F.col("ended") & (F.col("age_years") == F.col("last_age"))).alias("ended")
    )
    so_far = Window.partitionBy("division").orderBy("age_years")  # a row for each year of age
    hazard = F.sum(YEAR * F.col("ended") / F.col("exposure_days")).over(so_far)
    return table.select("division", "age_years", "exposure_days", "ended", F.exp(-hazard).alias("survival"))
