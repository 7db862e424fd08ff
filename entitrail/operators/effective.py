"""Effective ownership: what each top company holds of every company below it, over all routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail.functions.columns import share_pct
from entitrail.operators.hierarchy import group_roots
from entitrail.session import work_root

#: Largest error of a percentage.
TOLERANCE = 1e-7


def direct_shares(edges: DataFrame) -> DataFrame:
    """``owner``, ``owned``, ``share`` (0 to 1) of every holding above 0.

    A company's own shares in itself don't count.  Where the shares in a
    company add up to more than 100%, all are scaled down to add up to that.
    """
    held = (
        edges.where("parent_id <> child_id").distinct()
        .select(F.col("parent_id").alias("owner"), F.col("child_id").alias("owned"), share_pct("basis").cast("double").alias("pct"))
        .where("pct > 0")
    )
    sums = held.groupBy("owned").agg(F.sum("pct").alias("total"))
    return held.join(sums, "owned").select("owner", "owned", (F.col("pct") / F.greatest("total", F.lit(100.0))).alias("share"))


def _through(left: DataFrame, right: DataFrame) -> DataFrame:
    """Shares of ``left`` passed on by those of ``right``: one product of two sparse matrices."""
    onward = right.select(F.col("owner").alias("_via"), F.col("owned").alias("_to"), F.col("share").alias("_onward"))
    passed = left.join(onward, F.col("owned") == F.col("_via"))
    return passed.groupBy("owner", F.col("_to").alias("owned")).agg(F.sum(F.col("share") * F.col("_onward")).alias("share"))


def effective_ownership(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``root_id``, ``company_id``, ``effective_pct``: shares summed over all routes from each top company.

    A route may go round a ring any number of times.  Routes are not listed:
    each round doubles the length of those counted so far, by matrix products, so
    rounds grow with the logarithm of the depth.  What longer routes can add to
    a company is at most the sum of all its shares held over exactly that many
    steps; rounds end once this is below ``tolerance`` percent everywhere and no
    new pair of companies turns up.  One row per pair with a route of shares
    above 0.
    """
    work_root(edges.sparkSession)
    steps = direct_shares(edges).checkpoint()
    roots = group_roots(edges).select(F.col("root_id").alias("owner"))
    held = steps.join(roots, "owner", "left_semi").checkpoint()
    pairs, known = held.count(), -1
    while pairs:
        further = _through(held, steps)
        held = held.union(further).groupBy("owner", "owned").agg(F.sum("share").alias("share")).checkpoint()
        pairs, known = held.count(), pairs
        if pairs == known:  # every company below a top company is known: others play no part
            reached = held.select(F.col("owned").alias("owner")).distinct()
            steps = steps.join(reached, "owner", "left_semi").checkpoint()
            missing = steps.groupBy("owned").agg(F.sum("share").alias("s")).agg(F.max("s")).first()[0]
            if not missing or missing * 100 < tolerance:
                break
        steps = _through(steps, steps).checkpoint()
    return held.select(F.col("owner").alias("root_id"), F.col("owned").alias("company_id"), (F.col("share") * 100).alias("effective_pct"))
