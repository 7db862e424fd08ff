"""Group-structure trees: seed selection, flattening into edges, deduplication, upsert.

A group-structure document is one nested JSON node whose ``children`` hold
further nodes to any depth.  Each document is read in one pass, in preorder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitrail.functions.tree_json import exploded, preorder
from entitrail.operators.ranking import global_row_number
from entitrail.sources.landed import latest_per_key, search_hits, search_page_ok
from entitrail.sources.tables import upsert

# Industry prefix and result caps of the group search.
SEARCH_INDUSTRY = "68"
SEARCH_HITS = 100
MAX_SEEDS = 20


def flatten_trees(docs: DataFrame, doc_cols: list[str]) -> DataFrame:
    """The edges every document declares: ``tree_edges`` of its ``tree_nodes``."""
    return tree_edges(tree_nodes(docs, doc_cols).drop("name"))


def tree_edges(nodes: DataFrame) -> DataFrame:
    """One edge per non-top node whose own number and parent field are both non-empty.

    The parent is the node's parent field, not the enclosing node.
    """
    return nodes.where((F.col("node_pos") > 0) & (F.length("parent_id") > 0) & (F.length("child_id") > 0))


def _numbered(body: str) -> list[tuple]:
    return [(pos, *node) for pos, node in enumerate(preorder(body))]


def tree_nodes(docs: DataFrame, doc_cols: list[str]) -> DataFrame:
    """Every node of every document, at any depth.

    ``docs`` has the identity columns ``doc_cols`` and ``body``.  Returns
    ``doc_cols`` plus node_pos (preorder, top is 0, nodes without a number
    counted), parent_id, child_id (the node's own number), name and basis.  A
    body that is not a JSON object has no nodes.
    """
    return exploded(
        docs, doc_cols, ["body"], _numbered, "node_pos int, parent_id string, child_id string, name string, basis string"
    )


def dedupe_edges(flat: DataFrame, order: list[str]) -> DataFrame:
    """One row per (parent, child); the occurrence last in ``order`` sets basis, NULL included."""
    last = F.max(F.struct(*[F.col(c) for c in order], F.col("basis"))).alias("last")
    return flat.groupBy("parent_id", "child_id").agg(last).select(
        "parent_id", "child_id", F.col("last.basis").alias("basis")
    )


def upsert_edges(edges: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored edges with ``rows`` upserted by (parent, child); none is ever removed."""
    return upsert(edges.select("parent_id", "child_id", "basis").distinct(), rows, ["parent_id", "child_id"])


def latest_search_pages(pages: DataFrame) -> DataFrame:
    """The latest landing of every search page; a page that is not a 200 JSON fails the job."""
    latest = latest_per_key(pages)
    bad = latest.where(~search_page_ok()).limit(1).collect()
    if bad:
        raise RuntimeError(
            f"search page {bad[0]['request_key']} has status {bad[0]['status']} or no JSON body"
        )
    return latest


def _qualifies() -> Column:
    return F.col("industry_code").startswith(SEARCH_INDUSTRY) & F.col("bankrupt").eqNullSafe(False)


def group_seeds(pages: DataFrame, hits: int = SEARCH_HITS, seeds: int = MAX_SEEDS) -> DataFrame:
    """First ``hits`` filtered hits, then group members only, then the first ``seeds``."""
    h = search_hits(latest_search_pages(pages))
    order = [F.col("page_no"), F.col("hit_pos")]
    first = h.where(_qualifies()).orderBy(*order).limit(hits)
    chosen = first.where(F.col("in_group").eqNullSafe(True)).orderBy(*order).limit(seeds)
    return chosen.select(
        F.row_number().over(Window.orderBy(*order)).alias("seed_pos"), "entity_id"
    )


def group_seeds_all(pages: DataFrame) -> DataFrame:
    """Every group member anywhere in the search, each once, at its first qualifying hit."""
    h = search_hits(latest_search_pages(pages))
    members = h.where(_qualifies() & F.col("in_group").eqNullSafe(True) & F.col("entity_id").isNotNull())
    first = members.groupBy("entity_id").agg(F.min(F.struct("page_no", "hit_pos")).alias("at"))
    ranked = global_row_number(
        first.select("entity_id", "at.page_no", "at.hit_pos"),
        [F.col("page_no"), F.col("hit_pos")],
        "seed_pos",
    )
    return ranked.select(F.col("seed_pos").cast("bigint"), "entity_id")


def seed_trees(seeds: DataFrame, docs: DataFrame, run_ts, small_seeds: bool) -> DataFrame:
    """Each seed's latest tree received by ``run_ts``, when it is a 200."""
    keys = seeds.select(F.col("entity_id").alias("request_key"), "seed_pos")
    keys_j = F.broadcast(keys) if small_seeds else keys
    wanted = docs.join(keys_j.select("request_key"), "request_key", "left_semi")
    latest = latest_per_key(wanted, run_ts).where(F.col("status") == 200)
    return latest.join(keys_j, "request_key").select("seed_pos", "request_key", "body")
