"""Ownership-graph jobs over a data folder's stored edge table.

Each job takes ``(spark, data_dir)``, reads ``group_edges`` (and, where it
needs it, ``entity_history``) from that folder, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entitrail.operators import hierarchy as H
from entitrail.operators.common_owners import common_owners as nearest_common_owners
from entitrail.operators.control import controlled_companies
from entitrail.operators.directory import company_directory as directory
from entitrail.operators.effective import effective_ownership as effective_shares
from entitrail.operators.rings import ownership_rings as rings_of
from entitrail.session import run_folder
from entitrail.sources.tables import TableStore, read_stored


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored(spark, data_dir, "group_edges")


def group_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top companies: parents that are nobody's child."""
    return H.group_roots(_edges(spark, data_dir))


def group_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every simple ownership path from every top company, with level and id chain."""
    return H.group_paths(H.trace_paths(_edges(spark, data_dir)))


def share_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge's free-text basis read as a percentage, with a malformed flag."""
    return H.parse_shares(_edges(spark, data_dir))


def group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded ownership share along every path, in percent to 2 places."""
    return H.group_shares(H.trace_paths(_edges(spark, data_dir)))


def paths_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 30 paths in report order and the number of rows left over."""
    return H.paths_preview(group_shares(spark, data_dir))


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and top company: routes, nearest level and largest share."""
    return H.ultimate_parents(group_shares(spark, data_dir))


def rootless_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that no path from a top company reaches."""
    return H.rootless_nodes(_edges(spark, data_dir))


def dropped_cycle_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges from a path's end back onto the same path, which tracing skips."""
    edges = _edges(spark, data_dir)
    return H.dropped_cycle_steps(H.trace_paths(edges), edges)


def multi_parent_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with two or more owners in the edge table."""
    return H.multi_parent_children(_edges(spark, data_dir))


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies, paths and depth of each group, counted from its top company."""
    return H.group_sizes(H.group_paths(H.trace_paths(_edges(spark, data_dir))))


def group_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected connected components, labelled by their smallest company number."""
    return H.group_components(_edges(spark, data_dir))


def group_member_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: members bankrupt, in liquidation, or without an open version."""
    edges = _edges(spark, data_dir)
    history = read_stored(spark, data_dir, "entity_history")
    return H.member_status(H.reachable_pairs(edges), history)


def ownership_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that own each other in a ring, and how many outside own part of it."""
    return rings_of(_edges(spark, data_dir))


def effective_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each top company holds of every company below it, over all routes."""
    return effective_shares(_edges(spark, data_dir))


def common_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest company above all owners of each jointly owned company."""
    return nearest_common_owners(_edges(spark, data_dir))


def approx_group_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of companies reachable from each top company."""
    return H.approx_group_reach(_edges(spark, data_dir))


def approx_group_reach_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and estimated number of companies reachable from each top company."""
    return H.reach_with_estimate(_edges(spark, data_dir))


def group_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies each company controls by holding more than half, alone or through others."""
    return controlled_companies(_edges(spark, data_dir))


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per company with its owners, top companies and subsidiaries, written as a table."""
    rows = directory(read_stored(spark, data_dir, "entity_history"), _edges(spark, data_dir))
    return TableStore(spark, run_folder(spark, "company_directory")).write("company_directory", rows)


# --- reference SQL (DuckDB, over the tables registered as views by name) ------

# Each edge's basis read as a percentage.
SHARE_PARSE_SQL = r"""
WITH d AS (SELECT parent_id, child_id, basis,
                  regexp_replace(coalesce(basis, '100'), '[^0-9.]', '', 'g') AS digits FROM group_edges),
p AS (SELECT *, CASE WHEN regexp_full_match(digits, '[0-9]*\.?[0-9]*') AND regexp_matches(digits, '[0-9]')
                     THEN TRY_CAST(digits AS DECIMAL(12, 6)) END AS pct FROM d)
SELECT parent_id, child_id, basis, pct, digits <> '' AND pct IS NULL AS malformed FROM p
"""

# Parents that are nobody's child.
GROUP_ROOTS_SQL = """
SELECT DISTINCT parent_id AS root_id FROM group_edges
WHERE parent_id NOT IN (SELECT child_id FROM group_edges)
"""

# Every simple path from every root, with the product of shares as a fraction.
_TRACED_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT parent_id, child_id, CAST(pct / 100 AS DECIMAL(12, 8)) AS factor FROM ({SHARE_PARSE_SQL})
),
p(root_id, node_id, level, ids, frac) AS (
  SELECT root_id, root_id, 0, [root_id], CAST(1 AS DECIMAL(33, 20)) FROM ({GROUP_ROOTS_SQL})
  UNION ALL
  SELECT p.root_id, e.child_id, p.level + 1, list_append(p.ids, e.child_id),
         TRY_CAST(p.frac * e.factor AS DECIMAL(33, 20))
  FROM p JOIN e ON p.node_id = e.parent_id
  WHERE NOT list_contains(p.ids, e.child_id)
)
SELECT root_id, node_id, CAST(level AS INTEGER) AS level, array_to_string(ids, ' > ') AS path, ids, frac FROM p
"""

# Every ownership path.
GROUP_PATHS_SQL = f"SELECT root_id, node_id, level, path FROM ({_TRACED_SQL})"

# Every path with its compounded share.
GROUP_SHARES_SQL = f"""
SELECT root_id, node_id, level, path, CAST(round(frac * 100, 2) AS DECIMAL(13, 2)) AS cumulative_pct
FROM ({_TRACED_SQL})
"""

# First 30 paths in report order.
PATHS_PREVIEW_SQL = f"""
WITH s AS ({GROUP_SHARES_SQL})
SELECT CAST(row_number() OVER (ORDER BY root_id COLLATE "C", level, node_id COLLATE "C", path COLLATE "C") AS INTEGER) AS rank,
       root_id, node_id, level, path, cumulative_pct,
       CAST(greatest((SELECT count(*) FROM s) - 30, 0) AS BIGINT) AS rows_left
FROM s ORDER BY rank LIMIT 30
"""

# Per company and top company: routes, nearest level, largest share.
ULTIMATE_PARENTS_SQL = f"""
SELECT node_id, root_id, count(*) AS paths, min(level) AS min_level, max(cumulative_pct) AS max_pct
FROM ({GROUP_SHARES_SQL}) WHERE level >= 1 GROUP BY node_id, root_id
"""

# Companies that no path reaches.
ROOTLESS_NODES_SQL = f"""
SELECT node_id FROM (SELECT parent_id AS node_id FROM group_edges UNION SELECT child_id FROM group_edges)
WHERE node_id NOT IN (SELECT node_id FROM ({GROUP_PATHS_SQL}))
"""

# Steps from a path's end back onto the path.
DROPPED_CYCLE_STEPS_SQL = f"""
SELECT DISTINCT t.root_id, t.path, e.child_id
FROM ({_TRACED_SQL}) t JOIN group_edges e ON t.node_id = e.parent_id
WHERE list_contains(t.ids, e.child_id)
"""

# Children with two or more owners.
MULTI_PARENT_CHILDREN_SQL = """
WITH e AS (SELECT DISTINCT parent_id, child_id, basis FROM group_edges)
SELECT child_id, count(DISTINCT parent_id) AS parents,
       list(parent_id ORDER BY parent_id COLLATE "C", basis) AS parent_ids,
       list(basis ORDER BY parent_id COLLATE "C", basis) AS bases
FROM e GROUP BY child_id HAVING count(DISTINCT parent_id) >= 2
"""

# Companies, paths and depth per top company.
GROUP_SIZES_SQL = f"""
SELECT root_id, count(DISTINCT node_id) AS companies, count(*) AS paths, max(level) AS max_level
FROM ({GROUP_PATHS_SQL}) GROUP BY root_id
"""

# Undirected components by iterated minimum label.
GROUP_COMPONENTS_SQL = """
WITH RECURSIVE u AS (
  SELECT parent_id AS a, child_id AS b FROM group_edges UNION SELECT child_id, parent_id FROM group_edges
),
reach(node_id, other) AS (
  SELECT a, a FROM u
  UNION
  SELECT r.node_id, u.b FROM reach r JOIN u ON r.other = u.a
),
lab AS (SELECT node_id, min(other COLLATE "C") AS component_id FROM reach GROUP BY node_id)
SELECT node_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM lab
"""

# Member counts per top company.
GROUP_MEMBER_STATUS_SQL = f"""
WITH m AS (SELECT DISTINCT root_id, node_id FROM ({GROUP_PATHS_SQL}) WHERE level >= 1),
o AS (SELECT entity_id, bool_or(coalesce(bankrupt, false)) AS b, bool_or(coalesce(in_liquidation, false)) AS l
      FROM entity_history WHERE is_current GROUP BY entity_id)
SELECT root_id, count(*) AS members, count(*) FILTER (WHERE o.b) AS bankrupt,
       count(*) FILTER (WHERE o.l) AS in_liquidation, count(*) FILTER (WHERE o.entity_id IS NULL) AS no_open_version
FROM m LEFT JOIN o ON m.node_id = o.entity_id GROUP BY root_id
"""

# The present version of each company with its owners, top companies and the companies below it.
COMPANY_DIRECTORY_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_id, child_id FROM group_edges),
reach(a, b) AS (
  SELECT parent_id, parent_id FROM e UNION SELECT child_id, child_id FROM e
  UNION SELECT r.a, e.child_id FROM reach r JOIN e ON r.b = e.parent_id
), v AS (
  SELECT * FROM entity_history WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY valid_from DESC, version_id DESC) = 1
), tops AS (
  SELECT b, list(a ORDER BY a) AS ids, list(v.name ORDER BY a) AS names
  FROM reach LEFT JOIN v ON v.entity_id = a WHERE a NOT IN (SELECT child_id FROM e) GROUP BY b
), owners AS (SELECT child_id, list(parent_id ORDER BY parent_id) AS ids FROM e WHERE parent_id <> child_id GROUP BY child_id),
below AS (SELECT a, count(*) - 1 AS n FROM reach GROUP BY a)
SELECT v.entity_id, v.name, v.legal_form, v.industry_code, v.bankrupt, v.in_liquidation,
       coalesce(o.ids, []) AS owner_ids, coalesce(t.ids, []) AS top_ids, coalesce(t.names, []) AS top_names,
       coalesce(below.n, 0)::BIGINT AS subsidiaries
FROM v LEFT JOIN owners o ON o.child_id = v.entity_id LEFT JOIN tops t ON t.b = v.entity_id
LEFT JOIN below ON below.a = v.entity_id
"""
