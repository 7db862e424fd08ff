"""Companies per month and industry division, from the type 2 history.

Every stay of a company in a division becomes one arrival and one departure,
and the number of companies is their running sum.  The work therefore follows
the number of versions, however many months each of them spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# After every month there is: the end of a version that is still valid.
_NEVER = 10_000 * 12


def _month(t: Column) -> Column:
    """Months since year 0 of the month that holds ``t``."""
    return F.year(t) * 12 + F.month(t) - 1


def _first_month_start(t: Column) -> Column:
    """The month with the first start at or after ``t``."""
    return _month(t) + (t > F.date_trunc("month", t)).cast("int")


def _stays(versions: DataFrame) -> DataFrame:
    """Month starts at which a company is in a division, as ranges [start, end) without gaps."""
    w = Window.partitionBy("division", "entity_id").orderBy("start", "end")
    seen = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > seen, F.lit(True)).cast("int")
    return (
        versions.withColumn("_opens", opens)
        .withColumn("_stay", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("division", "entity_id", "_stay")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _moves(stays: DataFrame, arrive: str, leave: str) -> DataFrame:
    """Arrivals and departures per division and month start."""
    at = F.explode(
        F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias(arrive), F.lit(0).alias(leave)),
            F.struct(F.col("end").alias("at"), F.lit(0).alias(arrive), F.lit(1).alias(leave)),
        )
    )
    return stays.select("division", at.alias("m")).groupBy("division", "m.at").agg(
        F.sum(f"m.{arrive}").alias(arrive), F.sum(f"m.{leave}").alias(leave)
    )


def monthly_demography(history: DataFrame) -> DataFrame:
    """Per month and division: companies at its end, those bankrupt, and those that entered or departed.

    A division is the first two characters of the industry code, NULL without
    one.  Months run from the earliest start in the history to its latest
    start or end; a division is listed when it has a company at either end.
    """
    span = history.agg(
        F.min(_month(F.col("valid_from"))).alias("first"),
        F.max(_month(F.greatest("valid_from", "valid_to"))).alias("last"),
    )
    versions = history.select(
        "entity_id",
        F.substring("industry_code", 1, 2).alias("division"),
        F.coalesce("bankrupt", F.lit(False)).alias("bankrupt"),
        _first_month_start(F.col("valid_from")).alias("start"),
        F.coalesce(_first_month_start(F.col("valid_to")), F.lit(_NEVER)).alias("end"),
    ).where(F.col("start") < F.col("end"))
    moves = _moves(_stays(versions), "entered", "departed").unionByName(
        _moves(_stays(versions.where("bankrupt")), "failed", "recovered"), allowMissingColumns=True
    )
    counts = ["entered", "departed", "failed", "recovered"]
    steps = moves.groupBy("division", "at").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    w = Window.partitionBy("division").orderBy("at")
    levels = steps.select(
        "*",
        F.sum(F.col("entered") - F.col("departed")).over(w).alias("companies"),
        F.sum(F.col("failed") - F.col("recovered")).over(w).alias("bankrupt"),
        F.lead("at").over(w).alias("next"),
    ).crossJoin(F.broadcast(span))  # one row: the first and last month
    # A level holds at every month start up to the next move; a month ends where the next one starts.
    until = F.least(F.coalesce(F.col("next") - 1, F.col("last") + 1), F.col("last") + 1)
    starts = F.greatest(F.col("at"), F.col("first") + 1)
    months = levels.where(starts <= until).withColumn("end_at", F.explode(F.sequence(starts, until)))
    moved = F.col("end_at") == F.col("at")
    month = F.col("end_at") - 1
    return months.select(
        F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias("month"),
        "division",
        "companies",
        "bankrupt",
        F.when(moved, F.col("entered")).otherwise(0).alias("entered"),
        F.when(moved, F.col("departed")).otherwise(0).alias("departed"),
    ).where((F.col("companies") > 0) | (F.col("departed") > 0))
