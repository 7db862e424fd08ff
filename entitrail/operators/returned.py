"""Deleted companies that seem to carry on under a new number.

Two names match if at most a fifth of the longer one's characters must be
inserted, deleted or replaced.  Names are compared only where they share one of
their rarest three-character pieces, in the same postal area and at about the
same place.  One edit touches three pieces, so a name that can differ in k
characters keeps at least one of its 3k + 1 rarest: no match is missed, and
common endings bring no names together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitrail.operators.rebuild import company_states
from entitrail.session import written


def plain_name(name: str) -> Column:
    """A name in lower case, without outer white space and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def last_known(responses: DataFrame) -> DataFrame:
    """Each company's name, area and registration day when last seen alive, and whether it is ``deleted`` now."""
    live = F.when(~F.col("deleted"), F.struct("received_at", "name", "postal_code", "registered_on"))
    latest = company_states(responses, also=["registered_on"]).groupBy("entity_id").agg(
        F.max(F.struct("received_at", "deleted")).alias("now"), F.max(live).alias("l")
    )
    known = latest.select("entity_id", "now.deleted", plain_name("l.name").alias("name"), "l.postal_code", "l.registered_on")
    return known.where("name <> '' AND postal_code IS NOT NULL AND registered_on IS NOT NULL")


def _pieces(names: DataFrame) -> DataFrame:
    """(deleted, postal_code, name, piece, at): every three characters; a repeated piece is numbered."""
    padded = F.concat(F.lit("\x01\x01"), F.col("name"), F.lit("\x02\x02"))
    grams = F.transform(F.sequence(F.lit(1), F.length("name") + 2), lambda i: F.substring(padded, i, F.lit(3)))
    numbered = F.transform(
        grams, lambda g, i: F.struct(F.concat(g, F.size(F.filter(F.slice(grams, 1, i + 1), lambda h: h == g))).alias("piece"), i.alias("at"))
    )
    return names.select("deleted", "postal_code", "name", F.inline(numbered))


def _rarest(names: DataFrame) -> DataFrame:
    """The pieces each name is looked up by, rarest over all names first."""
    pieces = _pieces(names)
    counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    # A list holds the pieces of one name.
    ordered = pieces.join(counts, "piece").groupBy("deleted", "postal_code", "name").agg(
        F.array_sort(F.collect_list(F.struct("n", "piece", "at"))).alias("p")
    )
    # The other name may be a quarter longer, and then a fifth of its length is a quarter of this one's.
    edits = F.floor(F.length("name") / 4).cast("int")
    return ordered.select("deleted", "postal_code", "name", F.inline(F.slice("p", F.lit(1), 3 * edits + 1)))


def similar_names(names: DataFrame) -> DataFrame:
    """(postal_code, old_name, new_name, distance) for matching names of deleted and live companies.

    ``names`` has distinct rows of ``deleted``, ``postal_code`` and ``name``.
    """
    both = names.groupBy("postal_code").agg(F.count_distinct("deleted").alias("n")).where("n = 2")
    keys = written(_rarest(names.join(both, "postal_code", "left_semi")), "name-pieces")
    old = keys.where("deleted").select("postal_code", "piece", F.col("name").alias("old_name"), F.col("at").alias("old_at"))
    new = keys.where("NOT deleted").select("postal_code", "piece", F.col("name").alias("new_name"), F.col("at").alias("new_at"))
    allowed = F.floor(F.greatest(F.length("old_name"), F.length("new_name")) / 5)
    near = (F.abs(F.col("old_at") - F.col("new_at")) <= allowed) & (
        F.abs(F.length("old_name") - F.length("new_name")) <= allowed
    )
    pairs = old.join(new, ["postal_code", "piece"]).where(near)
    measured = pairs.withColumn("distance", F.levenshtein("old_name", "new_name")).where(F.col("distance") <= allowed)
    return measured.select("postal_code", "old_name", "new_name", "distance").distinct()


def returned_companies(responses: DataFrame) -> DataFrame:
    """(old_id, new_id, distance): a deleted company and a later registered live one of similar name and equal area."""
    known = written(last_known(responses), "last-known")
    names = similar_names(known.select("deleted", "postal_code", "name").distinct())
    old = known.where("deleted").selectExpr("entity_id AS old_id", "postal_code", "name AS old_name", "registered_on AS old_on")
    new = known.where("NOT deleted").selectExpr("entity_id AS new_id", "postal_code", "name AS new_name", "registered_on AS new_on")
    found = names.join(old, ["postal_code", "old_name"]).join(new, ["postal_code", "new_name"])
    return found.where("new_on > old_on").select("old_id", "new_id", "distance")
