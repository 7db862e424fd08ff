"""Distinct changed companies over any range of days, from stored daily sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries of a sketch as a power of two: counts are off by about half a percent.
_SIZE = 15


def daily_sketches(updates: DataFrame) -> DataFrame:
    """``day``, ``companies``: a theta sketch of the companies updated on each UTC day, days without updates left out."""
    timed = updates.where("updated_at IS NOT NULL")
    return timed.groupBy(F.to_date("updated_at").alias("day")).agg(F.theta_sketch_agg("entity_id", _SIZE).alias("companies"))


def companies_between(daily: DataFrame, first: str | Column, last: str | Column) -> DataFrame:
    """One row, ``companies``: the sketch of the companies updated from day ``first`` to ``last``, both included."""
    return daily.where(F.col("day").between(first, last)).agg(F.theta_union_agg("companies", _SIZE).alias("companies"))


def rolling_companies(daily: DataFrame, days: int = 30) -> DataFrame:
    """For every day from the first to the last: companies changed in the ``days`` up to it, and those of them changed before.

    ``companies_est`` is the number changed in the window that ends with the day,
    ``returning_est`` how many of them had also changed in the window of equal
    length before it.  Both come from the daily sketches alone.
    """
    span = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("a", "b")).alias("day"), F.col("b").alias("end"))
    # A day counts in the windows of the next ``days`` days, and in the earlier windows of as many after those.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("ahead")
    spread = daily.select(F.col("day").alias("source"), "companies", ahead).select(
        F.date_add("source", F.col("ahead")).alias("day"), (F.col("ahead") < days).alias("now"), "companies"
    )
    windows = spread.groupBy("day").agg(
        *[F.theta_union_agg(F.when(c, F.col("companies")), _SIZE).alias(n) for n, c in (("now", F.col("now")), ("earlier", ~F.col("now")))]
    ).withColumnsRenamed({"now": "in_window"})
    return calendar.join(windows, "day", "left").select(
        "day",
        F.coalesce(F.theta_sketch_estimate("in_window"), F.lit(0)).cast("double").alias("companies_est"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("in_window", "earlier")), F.lit(0)).cast("double").alias("returning_est"),
    )
