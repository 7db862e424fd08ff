"""Type 2 history of ownership edges from successive group-structure documents.

A document covers every company it shows as a node or as an owner, and then
lists all that company's children.  An edge thus lasts from the first document
that lists it to the owner's next document that does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitrail.operators.trees import tree_edges, tree_nodes

_DOC = ["received_at", "request_key", "copy"]


def _distinct_documents(docs: DataFrame) -> DataFrame:
    """Each distinct 200 document; those of one key and instant numbered by body."""
    bodies = docs.where(F.col("status") == 200).groupBy("request_key", "received_at").agg(F.array_sort(F.collect_set("body")).alias("b"))
    return bodies.select("request_key", "received_at", F.posexplode("b").alias("copy", "body"))


def ownership_history(docs: DataFrame) -> DataFrame:
    """One row per time an owner held a child on one basis, open while no later document ends it."""
    nodes = tree_nodes(_distinct_documents(docs), _DOC).checkpoint()
    edges = tree_edges(nodes)
    shown = nodes.select(F.col("child_id").alias("parent_id"), *_DOC).where(F.col("parent_id").isNotNull())
    covered = shown.unionByName(edges.select("parent_id", *_DOC))
    # Of an owner's documents received at one instant, one counts.
    chosen = covered.groupBy("parent_id", "received_at").agg(F.max(F.struct("request_key", "copy")).alias("d"))
    by_owner = Window.partitionBy("parent_id").orderBy("received_at")
    chosen = chosen.select(
        "parent_id", "received_at", "d.request_key", "d.copy", F.lead("received_at").over(by_owner).alias("next_at")
    )
    last = F.max(F.struct("node_pos", "basis")).alias("l")
    listed = edges.groupBy("parent_id", "child_id", *_DOC).agg(last).join(chosen, ["parent_id", *_DOC])

    w = Window.partitionBy("parent_id", "child_id").orderBy("received_at")
    goes_on = F.lag("next_at").over(w).eqNullSafe(F.col("received_at")) & F.lag("basis").over(w).eqNullSafe(F.col("basis"))
    versions = (
        listed.select("parent_id", "child_id", "received_at", "next_at", F.col("l.basis").alias("basis"))
        .withColumn("_opens", (~goes_on).cast("int"))
        .withColumn("_version", F.sum("_opens").over(w))
        .groupBy("parent_id", "child_id", "_version")
        .agg(F.min(F.struct("received_at", "basis")).alias("first"), F.max(F.struct("received_at", "next_at")).alias("last"))
    )
    return versions.select(
        "parent_id",
        "child_id",
        "first.basis",
        F.col("first.received_at").alias("valid_from"),
        F.col("last.next_at").alias("valid_to"),
        F.col("last.next_at").isNull().alias("is_current"),
    )
