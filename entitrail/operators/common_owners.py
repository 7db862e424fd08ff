"""The nearest company above all owners of a jointly owned company.

Every company's largest owner is its main owner; following main owners gives its
chain, which ends at a company without owners or in a ring.  Chains are never
walked: tables of the company 1, 2, 4, 8, ... steps up are made by joining each
table with itself, so rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail.functions.columns import share_pct
from entitrail.session import work_root


def main_owners(edges: DataFrame) -> DataFrame:
    """``company_id``, ``owners`` and ``main_owner``: the largest one (no readable share: last), then the smallest number."""
    held = edges.where("parent_id <> child_id").withColumn("less", F.coalesce(-share_pct("basis"), F.lit(1)))
    return held.groupBy(F.col("child_id").alias("company_id")).agg(
        F.count_distinct("parent_id").alias("owners"), F.min(F.struct("less", "parent_id"))["parent_id"].alias("main_owner")
    )


def _twice(table: DataFrame, column: str, combined) -> DataFrame:
    """The table of ``n`` and ``up`` for twice as many steps, with ``column`` combined from both halves."""
    onward = table.select(F.col("n").alias("up"), F.col("up").alias("_up"), F.col(column).alias("_second"))
    return table.join(onward, "up").select("n", F.col("_up").alias("up"), combined(F.col(column), F.col("_second")).alias(column))


def chain_ends(next_up: DataFrame) -> tuple[DataFrame, int]:
    """``n``, ``ring_id`` of every company where chains end: in a ring, or alone without an owner.

    ``next_up`` has every company ``n`` once, with its main owner or itself as
    ``up``.  After enough steps all chains are at their ends, and more steps
    lead to as many companies as before.  Also gives the number of doublings.
    """
    table, before, doublings = next_up.withColumn("ring_id", F.col("n")).checkpoint(), -1, 0
    while True:
        count = table.agg(F.count_distinct("up")).first()[0]
        doubled = _twice(table, "ring_id", F.least).checkpoint()
        if count == before:
            ends = table.join(table.select(F.col("up").alias("n")).distinct(), "n", "left_semi").select("n", "ring_id")
            if ends.join(doubled.select("n", F.col("ring_id").alias("later")), "n").where("ring_id <> later").isEmpty():
                return ends.checkpoint(), doublings
        table, before, doublings = doubled, count, doublings + 1


def common_owners(edges: DataFrame) -> DataFrame:
    """Companies with several owners, and the nearest company on the chains of all these owners.

    Where the chains enter a ring at different companies, the smallest of these
    counts; where they share no company, there is none (NULL).  An owner can
    itself be the common one.  A company's holding in itself never counts.
    """
    work_root(edges.sparkSession)
    mains = main_owners(edges).checkpoint()
    nodes = mains.select(F.col("company_id").alias("n")).union(mains.select("main_owner")).distinct()
    owner_of = mains.select(F.col("company_id").alias("n"), F.col("main_owner").alias("up"))
    next_up = nodes.join(owner_of, "n", "left").select("n", F.coalesce("up", "n").alias("up")).checkpoint()
    # Owners that are nobody's main owner and have no owner themselves still need a chain of their own.
    others = edges.select(F.col("parent_id").alias("n")).distinct().join(next_up, "n", "left_anti")
    next_up = next_up.union(others.select("n", "n")).checkpoint()
    ends, doublings = chain_ends(next_up)

    # From here on chains stop where they enter a ring, and ``depth`` counts the steps to there.
    is_end = F.col("ring_id").isNotNull()
    table = next_up.join(ends, "n", "left").select(
        "n", F.when(is_end, F.col("n")).otherwise(F.col("up")).alias("up"), F.when(is_end, 0).otherwise(1).alias("depth")
    ).checkpoint()
    tables, stops = [table], ends.select(F.col("n").alias("up"), "ring_id")
    for _ in range(doublings):
        table = _twice(table, "depth", lambda a, b: a + b).checkpoint()
        tables.append(table)

    entries = table.join(stops, "up").select(F.col("n").alias("at"), F.col("up").alias("entry"), "depth", "ring_id")
    joint = mains.where("owners > 1").select("company_id", "owners")
    held = edges.where("parent_id <> child_id").select(F.col("child_id").alias("company_id"), F.col("parent_id").alias("at")).distinct()
    placed = held.join(joint, "company_id", "left_semi").join(entries, "at").checkpoint()
    met = placed.groupBy("company_id").agg(
        F.min("entry").alias("entry"), F.max("entry").alias("other"), F.min("depth").alias("level"),
        (F.min("ring_id") == F.max("ring_id")).alias("meet"),
    ).checkpoint()

    # Chains that end at one place: bring all owners to one level, then up together while they differ.
    lifted = placed.join(met.where("entry = other"), "company_id").select("company_id", "at", (F.col("depth") - F.col("level")).alias("lift"))
    for k, table in enumerate(tables):
        up = table.select(F.col("n").alias("at"), "up")
        lifted = lifted.join(up, "at").withColumn("at", F.when(F.col("lift").bitwiseAND(1 << k) > 0, F.col("up")).otherwise(F.col("at"))).drop("up")
    lifted = lifted.select("company_id", "at").distinct().checkpoint()
    for table in reversed(tables):
        ahead = lifted.join(table.select(F.col("n").alias("at"), "up"), "at")
        apart = ahead.groupBy("company_id").agg((F.min("up") != F.max("up")).alias("apart"))
        lifted = ahead.join(apart, "company_id").select("company_id", F.when(F.col("apart"), F.col("up")).otherwise(F.col("at")).alias("at")).distinct().checkpoint()
    last = lifted.join(tables[0].select(F.col("n").alias("at"), "up"), "at").groupBy("company_id").agg(
        F.when(F.count(F.lit(1)) == 1, F.min("at")).otherwise(F.min("up")).alias("nearest")
    )
    return joint.join(met, "company_id").join(last, "company_id", "left").select(
        "company_id", "owners", F.when(F.col("meet"), F.coalesce("nearest", "entry")).alias("common_owner_id")
    )
