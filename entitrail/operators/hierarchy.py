"""Ownership graph operators: top companies, path tracing and graph summaries.

The edge table ``(parent_id, child_id, basis)`` may hold cycles, self-loops,
rings without a top company and children with several owners.  Paths are
traced from every top company one level per round: the frontier of paths
ending at level L is joined to the edges leaving their last node, a step onto
a node already on the path is dropped, and the new frontier is checkpointed
to the shared checkpoint folder so that lineage stays one level deep and a
lost executor only redoes the current round.  Only an is-empty flag per round
reaches the driver: the joins of a round are sort-merge joins, as a broadcast
would collect the whole edge table there again in every round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitrail.functions.columns import (
    FRACTION_TYPE,
    compound,
    fraction_to_report_pct,
    path_text,
    share_factor,
    share_malformed,
    share_pct,
)
from entitrail.operators.components import connected_components
from entitrail.session import work_root


def distinct_edges(edges: DataFrame) -> DataFrame:
    """The edge table with exact copies collapsed (the key is parent, child)."""
    return edges.select("parent_id", "child_id", "basis").distinct()


def group_roots(edges: DataFrame) -> DataFrame:
    """Parents that are nobody's child; a self-loop makes its node a child."""
    children = edges.select(F.col("child_id").alias("parent_id"))
    return (
        edges.select(F.col("parent_id").alias("root_id"))
        .distinct()
        .join(children.hint("merge"), F.col("root_id") == F.col("parent_id"), "left_anti")
    )


def parse_shares(edges: DataFrame) -> DataFrame:
    """Each edge with its basis read as a percentage and a malformed flag."""
    return edges.select(
        "parent_id",
        "child_id",
        "basis",
        share_pct("basis").alias("pct"),
        share_malformed("basis").alias("malformed"),
    )


def trace_paths(edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every simple path from every top company.

    Columns: root_id, node_id, level, visited (the ids on the path, in order)
    and fraction (the product of the shares as a fraction, NULL once an edge
    on the path has no readable share).  Nothing is deduplicated: a node
    reached by several routes has one row per route.  With ``max_depth`` the
    job fails rather than go deeper; by default there is no limit, and the
    cycle guard alone makes it end on any graph.
    """
    spark = edges.sparkSession
    work_root(spark)
    e = distinct_edges(edges)
    steps = e.select(
        "parent_id", "child_id", share_factor("basis").alias("factor")
    )
    steps = steps.checkpoint().hint("merge")

    frontier = group_roots(e).select(
        F.col("root_id"),
        F.col("root_id").alias("node_id"),
        F.lit(0).alias("level"),
        F.array("root_id").alias("visited"),
        F.lit(1).cast(FRACTION_TYPE).alias("fraction"),
    ).checkpoint()
    levels = [frontier]
    level = 0
    while not frontier.isEmpty():
        level += 1
        if max_depth is not None and level > max_depth:
            raise RuntimeError(f"ownership paths go deeper than max_depth={max_depth}")
        nxt = (
            frontier.join(steps, frontier.node_id == steps.parent_id)
            .where(~F.array_contains("visited", F.col("child_id")))
            .select(
                "root_id",
                F.col("child_id").alias("node_id"),
                (F.col("level") + 1).alias("level"),
                F.array_append("visited", F.col("child_id")).alias("visited"),
                compound(F.col("fraction"), F.col("factor")).alias("fraction"),
            )
            .checkpoint()
        )
        levels.append(nxt)
        frontier = nxt
    return reduce(DataFrame.unionByName, levels)


def group_paths(traced: DataFrame) -> DataFrame:
    return traced.select("root_id", "node_id", "level", path_text("visited").alias("path"))


def group_shares(traced: DataFrame) -> DataFrame:
    """Paths with the compounded share as a percentage rounded to 2 places."""
    return traced.select(
        "root_id",
        "node_id",
        "level",
        path_text("visited").alias("path"),
        fraction_to_report_pct(F.col("fraction")).alias("cumulative_pct"),
    )


def paths_report_order() -> list:
    return [F.col("root_id"), F.col("level"), F.col("node_id"), F.col("path")]


def paths_preview(shares: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` paths in report order, with the count of rows left over."""
    total = shares.count()
    top = shares.orderBy(*paths_report_order()).limit(n)
    # At most n rows reach this window, so one partition is enough.
    w = Window.orderBy(*paths_report_order())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "root_id",
        "node_id",
        "level",
        "path",
        "cumulative_pct",
        F.lit(max(total - n, 0)).cast(T.LongType()).alias("rows_left"),
    )


def ultimate_parents(shares: DataFrame) -> DataFrame:
    """Per (company, top company): route count, nearest level, largest share."""
    return (
        shares.where(F.col("level") >= 1)
        .groupBy("node_id", "root_id")
        .agg(
            F.count(F.lit(1)).alias("paths"),
            F.min("level").alias("min_level"),
            F.max("cumulative_pct").alias("max_pct"),
        )
    )


def all_nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("parent_id").alias("node_id"))
        .union(edges.select(F.col("child_id").alias("node_id")))
        .distinct()
    )


def rootless_nodes(edges: DataFrame) -> DataFrame:
    """Companies in the edge table that no path from a top company reaches.

    Takes the nodes reached so far away in each round, and stops when a round
    reaches none of the rest.
    """
    work_root(edges.sparkSession)
    e = distinct_edges(edges).select("parent_id", "child_id").checkpoint()
    frontier = group_roots(e).select(F.col("root_id").alias("node_id")).checkpoint()
    rest = all_nodes(e).join(frontier, "node_id", "left_anti").checkpoint()
    while not frontier.isEmpty():
        below = e.join(frontier, F.col("parent_id") == F.col("node_id"), "left_semi").select(F.col("child_id").alias("node_id"))
        frontier = rest.join(below, "node_id", "left_semi").checkpoint()
        rest = rest.join(frontier, "node_id", "left_anti").checkpoint()
    return rest


def dropped_cycle_steps(traced: DataFrame, edges: DataFrame) -> DataFrame:
    """Steps the cycle guard drops: from a path's end back onto the path."""
    e = distinct_edges(edges).select("parent_id", "child_id")
    return (
        traced.join(e.hint("merge"), traced.node_id == e.parent_id)
        .where(F.array_contains("visited", F.col("child_id")))
        .select("root_id", path_text("visited").alias("path"), "child_id")
    )


def multi_parent_children(edges: DataFrame) -> DataFrame:
    """Children with two or more distinct owners, owners in code-point order."""
    e = distinct_edges(edges)
    per_child = e.groupBy("child_id").agg(
        F.count_distinct("parent_id").alias("parents"),
        F.array_sort(F.collect_list(F.struct("parent_id", "basis"))).alias("owners"),
    )
    return per_child.where(F.col("parents") >= 2).select(
        "child_id",
        "parents",
        F.transform("owners", lambda o: o["parent_id"]).alias("parent_ids"),
        F.transform("owners", lambda o: o["basis"]).alias("bases"),
    )


def group_sizes(paths: DataFrame) -> DataFrame:
    return paths.groupBy("root_id").agg(
        F.count_distinct("node_id").alias("companies"),
        F.count(F.lit(1)).alias("paths"),
        F.max("level").alias("max_level"),
    )


def reachable_pairs(edges: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Distinct (root_id, node_id) pairs reachable from each top company, itself included.

    ``starts`` (one column, ``root_id``) names other companies to start from.

    A breadth-first search over pairs rather than paths: each round keeps
    only pairs not seen before, so diamonds do not multiply the work.  Each
    round's new pairs are checkpointed once as their own part; the seen set
    is the union of the parts, read but never rewritten.
    """
    spark = edges.sparkSession
    work_root(spark)
    e = distinct_edges(edges).select("parent_id", "child_id")
    e = e.checkpoint()
    roots = group_roots(e) if starts is None else starts
    e = e.hint("merge")
    frontier = roots.select("root_id", F.col("root_id").alias("node_id")).checkpoint()
    found = [frontier]
    while not frontier.isEmpty():
        seen = reduce(DataFrame.unionByName, found)
        step = (
            frontier.join(e, frontier.node_id == e.parent_id)
            .select("root_id", F.col("child_id").alias("node_id"))
            .distinct()
        )
        frontier = step.join(seen.hint("merge"), ["root_id", "node_id"], "left_anti").checkpoint()
        found.append(frontier)
    return reduce(DataFrame.unionByName, found)


def _reach_estimate() -> Column:
    return F.approx_count_distinct("node_id", rsd=0.01).cast("double").alias("reach_est")


def _per_root(pairs: DataFrame, *measures: Column) -> DataFrame:
    """``measures`` of each top company's pairs, one company at a time.

    An estimate's sketch takes 13 KB, too much to hold for all companies of a
    task at once.  With a text among the measures, Spark sorts the pairs by
    company and finishes each before the next.
    """
    top = F.max("root_id").alias("top_id")
    measured = pairs.repartition("root_id").groupBy("root_id").agg(top, *measures)
    return measured.drop("root_id").withColumnRenamed("top_id", "root_id")


def approx_group_reach(edges: DataFrame) -> DataFrame:
    """Estimated distinct companies reachable from each top company (root included)."""
    return _per_root(reachable_pairs(edges), _reach_estimate())


def reach_with_estimate(edges: DataFrame) -> DataFrame:
    """Each top company's exact reach next to its estimate, with the estimate's relative error."""
    both = _per_root(reachable_pairs(edges), F.count(F.lit(1)).alias("reach"), _reach_estimate())
    return both.withColumn("error", (F.col("reach_est") - F.col("reach")) / F.col("reach"))


def group_components(edges: DataFrame) -> DataFrame:
    """Connected components, ignoring direction, labelled by their smallest id."""
    e = distinct_edges(edges)
    labels = connected_components(e, "parent_id", "child_id").withColumnsRenamed(
        {"node": "node_id", "component": "component_id"}
    )
    labelled = all_nodes(e).join(labels, "node_id", "left").select(
        "node_id", F.coalesce("component_id", "node_id").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component_id").select("node_id", "component_id", "size")


def member_status(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Per top company: members that are bankrupt, in liquidation, or without an open version."""
    members = pairs.where(F.col("root_id") != F.col("node_id"))
    open_flags = (
        history.where(F.col("is_current"))
        .groupBy(F.col("entity_id").alias("node_id"))
        .agg(
            F.max(F.coalesce("bankrupt", F.lit(False))).alias("b"),
            F.max(F.coalesce("in_liquidation", F.lit(False))).alias("l"),
        )
    )
    j = members.join(open_flags, "node_id", "left")
    return j.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("b")).alias("bankrupt"),
        F.count_if(F.col("l")).alias("in_liquidation"),
        F.count_if(F.col("b").isNull()).alias("no_open_version"),
    )
