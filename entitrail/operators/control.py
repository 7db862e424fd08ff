"""Who controls whom: more than half held directly or through controlled companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitrail.functions.columns import share_pct
from entitrail.operators.hierarchy import distinct_edges
from entitrail.session import work_root

HELD_TYPE = T.DecimalType(22, 6)
MAJORITY = 50


def controlled_companies(edges: DataFrame) -> DataFrame:
    """``owner_id``, ``company_id`` and ``held_pct`` for every controlled company.

    An owner's holding in a company adds up its own share and those of all
    companies it controls.  Each round adds the shares of the companies found
    in the round before, until no holding passes one half any more.  Control
    is only ever gained from shares already counted, so a ring of companies
    gains none from itself.  Unreadable shares count as nothing.
    """
    work_root(edges.sparkSession)
    shares = (
        distinct_edges(edges)
        .where(F.col("parent_id") != F.col("child_id"))
        .groupBy(F.col("parent_id").alias("holder_id"), F.col("child_id").alias("company_id"))
        .agg(F.sum(share_pct("basis")).cast(HELD_TYPE).alias("pct"))
        .where(F.col("pct") > 0)
        .checkpoint()
    )
    held = shares.select(
        F.col("holder_id").alias("owner_id"), "company_id", F.col("pct").alias("held_pct"), F.lit(False).alias("known")
    )
    while True:
        controls = F.col("held_pct") > MAJORITY
        gained = held.where(controls & ~F.col("known")).select("owner_id", F.col("company_id").alias("holder_id"))
        if gained.isEmpty():
            return held.where(controls).select("owner_id", "company_id", "held_pct")
        through = gained.join(shares, "holder_id").where(F.col("owner_id") != F.col("company_id"))
        added = through.select("owner_id", "company_id", F.col("pct").alias("held_pct"), F.lit(False).alias("known"))
        held = (
            held.withColumn("known", controls)
            .unionByName(added)
            .groupBy("owner_id", "company_id")
            .agg(F.sum("held_pct").cast(HELD_TYPE).alias("held_pct"), F.max("known").alias("known"))
            .checkpoint()
        )
