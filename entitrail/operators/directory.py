"""The company directory: each company's present version and its place among its owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail.operators.hierarchy import all_nodes, distinct_edges, group_roots, reachable_pairs
from entitrail.operators.history import current

_ATTRIBUTES = ["name", "legal_form", "industry_code", "bankrupt", "in_liquidation"]


def company_directory(history: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per company with an open version; of several, the one that started last.

    Lists its owners and top companies by number, the latter with their names
    (NULL without an open version), and counts the companies below it.
    """
    newest = F.max(F.struct("valid_from", "version_id", *_ATTRIBUTES)).alias("v")
    companies = current(history).groupBy("entity_id").agg(newest).select("entity_id", *[f"v.{c}" for c in _ATTRIBUTES])

    links = distinct_edges(edges)
    below = reachable_pairs(links, all_nodes(links).select(F.col("node_id").alias("root_id")))
    owners = (
        links.where(F.col("parent_id") != F.col("child_id"))
        .groupBy(F.col("child_id").alias("entity_id"))
        .agg(F.array_sort(F.collect_set("parent_id")).alias("owner_ids"))
    )
    names = companies.select(F.col("entity_id").alias("root_id"), F.col("name").alias("top_name"))
    tops = (
        below.join(group_roots(links).join(names, "root_id", "left"), "root_id")
        .groupBy(F.col("node_id").alias("entity_id"))
        .agg(F.array_sort(F.collect_list(F.struct("root_id", "top_name"))).alias("tops"))
    )
    sizes = below.groupBy(F.col("root_id").alias("entity_id")).agg((F.count(F.lit(1)) - 1).alias("subsidiaries"))
    none = F.array().cast("array<string>")
    return (
        companies.join(owners, "entity_id", "left")
        .join(tops, "entity_id", "left")
        .join(sizes, "entity_id", "left")
        .select(
            "entity_id",
            *_ATTRIBUTES,
            F.coalesce("owner_ids", none).alias("owner_ids"),
            F.coalesce(F.col("tops.root_id"), none).alias("top_ids"),
            F.coalesce(F.col("tops.top_name"), none).alias("top_names"),
            F.coalesce("subsidiaries", F.lit(0)).alias("subsidiaries"),
        )
    )
