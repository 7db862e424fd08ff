"""What changed in a group's structure document since it was last fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitrail.functions.tree_json import DigestedTree, exploded, tree_changes
from entitrail.session import written

_KEY = ["request_key", "received_at"]


def _digest(body: str) -> list[tuple[bytes]]:
    digest = DigestedTree(body).digest
    return [(digest,)] if digest else []


def _changed_nodes(before: str, after: str) -> list[tuple]:
    added, removed = tree_changes(before, after)
    return [("added", *node) for node in added] + [("removed", *node) for node in removed]


def document_changes(docs: DataFrame) -> DataFrame:
    """One row per company node that a document has and the one before it has not, or the other way round.

    ``docs`` are landed group documents; those with status 200 and a JSON object
    as body count.  Documents of one key follow each other by ``received_at``; of
    several at one instant the one with the greatest body counts.  A node is its
    number, name, owner and basis, so a change of any of them gives an 'added' and
    a 'removed' row.  The first document of a key gives none.

    Each document gets a digest that ignores the order of its nodes.  Only where
    it differs from the one before are the two documents brought together and
    compared, skipping the branches that they share.
    """
    digested = exploded(docs.where(F.col("status") == 200), [*_KEY, "body"], ["body"], _digest, "digest binary")
    greatest = digested.groupBy(_KEY).agg(F.max(F.struct("body", "digest")).alias("d"))
    known = written(greatest.select(*_KEY, "d.*"), "group-documents")
    order = Window.partitionBy("request_key").orderBy("received_at")
    pairs = (
        known.select(
            *_KEY, "digest", F.lag("received_at").over(order).alias("previous_at"), F.lag("digest").over(order).alias("previous")
        )
        .where("digest <> previous")
        .select(*_KEY, "previous_at")
    )
    before = known.select("request_key", F.col("received_at").alias("previous_at"), F.col("body").alias("before"))
    both = pairs.join(known.select(*_KEY, "body"), _KEY).join(before, ["request_key", "previous_at"])
    changes = exploded(
        both, [*_KEY, "previous_at"], ["before", "body"], _changed_nodes,
        "change string, parent_id string, company_id string, name string, basis string",
    )
    return changes.select(*_KEY, "previous_at", "change", "company_id", "name", "parent_id", "basis")
