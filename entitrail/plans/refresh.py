"""The group refresh: search → seeds → trees → edges → ownership paths.

Seeds are picked from the landed search, each seed's latest structure tree
(as of the run time) is flattened into edges, duplicates resolve to the last
occurrence in seed order and preorder, and the result is upserted into the
stored edge table, which never loses an edge.  Paths are then traced over
the whole stored table, not only this run's edges.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from entitrail.operators import hierarchy as H
from entitrail.operators import trees as TR
from entitrail.sources.tables import TableStore


@dataclass
class RefreshRun:
    seeds: DataFrame
    edges_flat: DataFrame
    edges: DataFrame


def refresh_groups(
    store: TableStore,
    search_pages: DataFrame,
    documents: DataFrame,
    run_ts: dt.datetime,
    capped: bool = True,
) -> RefreshRun:
    """Upsert the seeds' tree edges into the store's edge table and return them."""
    seeds = (TR.group_seeds(search_pages) if capped else TR.group_seeds_all(search_pages)).checkpoint()
    trees = TR.seed_trees(seeds, documents, run_ts, small_seeds=capped)
    flat = TR.flatten_trees(trees, ["seed_pos", "request_key"])
    deduped = TR.dedupe_edges(flat, ["seed_pos", "node_pos"]).checkpoint()
    new_edges = store.upsert("group_edges", deduped).distinct()
    return RefreshRun(seeds=seeds, edges_flat=deduped, edges=new_edges)


def ownership_report(edges: DataFrame) -> DataFrame:
    """Every ownership path over ``edges`` with its compounded share."""
    return H.group_shares(H.trace_paths(edges))
