"""Who owned a company, directly or through others, at the moment it went bankrupt."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitrail.session import work_root

#: Rounds of new owners kept apart before they are written together.
_PARTS = 8
_EVENT = ["company_id", "bankrupt_at"]


def bankruptcies(versions: DataFrame) -> DataFrame:
    """Each time a company turned bankrupt: (company_id, bankrupt_at).

    A company that is bankrupt in its first known version never turned so in
    the data and is left out.
    """
    by_start = Window.partitionBy("entity_id").orderBy("valid_from")
    before = F.lag(F.coalesce("bankrupt", F.lit(False))).over(by_start)
    turned = versions.select("entity_id", "valid_from", "bankrupt", before.alias("_before")).where("bankrupt AND NOT _before")
    return turned.select(F.col("entity_id").alias("company_id"), F.col("valid_from").alias("bankrupt_at"))


def _valid_then() -> Column:
    at = F.col("bankrupt_at")
    return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))


def bankruptcy_owners(versions: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per bankruptcy and owner, with the fewest edges between them.

    ``versions`` are company versions and ``edges`` ownership edges, both with
    ``valid_from`` and ``valid_to``.  The search climbs one level a round for all
    bankruptcies together and keeps only owners not met before, so it ends on
    rings too.  Each round is checkpointed, and joined without a broadcast, which
    would collect all edges at the driver in every round.
    """
    work_root(edges.sparkSession)
    others = edges.where(F.col("parent_id") != F.col("child_id"))
    held = others.select("parent_id", F.col("child_id").alias("owner_id"), "valid_from", "valid_to").hint("merge")

    def above(owners: DataFrame) -> DataFrame:
        return owners.join(held, "owner_id").where(_valid_then())

    start = bankruptcies(versions).withColumn("owner_id", F.col("company_id")).withColumn("level", F.lit(0))
    newest = start.checkpoint()
    found, level = [newest], 0
    while not newest.isEmpty():
        level += 1
        met = reduce(DataFrame.unionByName, found)
        step = above(newest).select(*_EVENT, F.col("parent_id").alias("owner_id")).distinct()
        newest = step.join(met.hint("merge"), [*_EVENT, "owner_id"], "left_anti").withColumn("level", F.lit(level)).checkpoint()
        found = [*found, newest] if len(found) < _PARTS else [met.checkpoint(), newest]

    owners = reduce(DataFrame.unionByName, found).where("level > 0")
    moments = owners.select("owner_id", "bankrupt_at").distinct()
    owned = above(moments).select("owner_id", "bankrupt_at").distinct().withColumn("_owned", F.lit(True))
    names = versions.select(F.col("entity_id").alias("owner_id"), F.col("name").alias("owner_name"), "valid_from", "valid_to")
    named = moments.join(names, "owner_id").where(_valid_then()).select("owner_id", "bankrupt_at", "owner_name")
    return (
        owners.join(owned, ["owner_id", "bankrupt_at"], "left")
        .join(named, ["owner_id", "bankrupt_at"], "left")
        .select(*_EVENT, "owner_id", "level", F.col("_owned").isNull().alias("is_top"), "owner_name")
    )
