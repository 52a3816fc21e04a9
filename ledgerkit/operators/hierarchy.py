"""Parent-child hierarchies: descendants of seeds, transitive closure, root paths.

Expansion is level by level: each step is one join of the current frontier with the
edge list, until the frontier is empty. A cycle, where it never is, raises an error. The edge list is broadcast only after a size check; deeper trees cut
the growing lineage by checkpointing the frontier to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.joins import checked_broadcast
from ledgerkit.session import checkpoint_root

CHECKPOINT_EVERY = 8
COUNT_EDGES_AT = 16


def edges_of(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Edges ``(child, parent)`` whose parent id names an existing node."""
    ids = nodes.select(F.col(id_col).alias("_pid")).distinct()
    e = nodes.filter(F.col(parent_col).isNotNull()).select(
        F.col(id_col).alias("child"), F.col(parent_col).alias("parent"))
    return e.join(ids, e["parent"] == ids["_pid"], "left_semi")


def _cut(df: DataFrame, level: int) -> DataFrame:
    """Keep each level's frontier cached so the next level does not recompute the whole
    chain, and checkpoint every few levels so the lineage stays short."""
    if level and level % CHECKPOINT_EVERY == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist()


def _expand(start: DataFrame, step, edges: DataFrame) -> DataFrame:
    """Apply ``step`` level by level. No path without a cycle is longer than the edge list, which is
    counted once a path has become unusually long."""
    result = frontier = start
    level, longest = 0, None
    while True:
        level += 1
        frontier = _cut(step(frontier), level)
        if frontier.isEmpty():
            return result
        if level >= COUNT_EDGES_AT:
            longest = edges.count() if longest is None else longest
            if level > longest:
                raise ValueError(f"the hierarchy has a cycle: a path of {level} edges among {longest}")
        result = result.unionByName(frontier)


def descendants(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Seeds ``(seed, node)`` at depth 0 and every node reachable by following children,
    one row per seed and path, with ``depth`` the number of edges from the seed."""
    e = checked_broadcast(edges)
    start = seeds.select("seed", "node", F.lit(0).alias("depth"))

    def step(f):
        return (f.join(e, f["node"] == e["parent"])
                .select("seed", F.col("child").alias("node"), (F.col("depth") + 1).alias("depth")))
    return _expand(start, step, edges)


def closure(nodes: DataFrame, edges: DataFrame, id_col: str) -> DataFrame:
    """All ``(ancestor, descendant, depth)`` pairs, each node its own ancestor at 0."""
    e = checked_broadcast(edges)
    start = nodes.select(F.col(id_col).alias("ancestor"), F.col(id_col).alias("descendant"),
                         F.lit(0).alias("depth"))

    def step(f):
        return (f.join(e, f["ancestor"] == e["child"])
                .select(F.col("parent").alias("ancestor"), "descendant",
                        (F.col("depth") + 1).alias("depth")))
    return _expand(start, step, edges)


def root_paths(nodes: DataFrame, edges: DataFrame, id_col: str, label_col: str,
               sep: str = "/") -> DataFrame:
    """Per node reachable from a root: ``depth`` below its root and the ``path`` of labels
    from the root down. A root is a node with no edge to a parent."""
    labelled = nodes.select(F.col(id_col).alias("node"), F.col(label_col).alias("label"))
    kids = checked_broadcast(edges.join(labelled, edges["child"] == labelled["node"])
                             .select("child", "parent", "label"))
    roots = labelled.join(edges, labelled["node"] == edges["child"], "left_anti")
    start = roots.select("node", F.lit(0).alias("depth"), F.col("label").alias("path"))

    def step(f):
        return (f.join(kids, f["node"] == kids["parent"])
                .select(F.col("child").alias("node"), (F.col("depth") + 1).alias("depth"),
                        F.concat(F.col("path"), F.lit(sep), F.col("label")).alias("path")))
    return _expand(start, step, edges)
