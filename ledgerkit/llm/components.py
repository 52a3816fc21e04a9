"""Connected components of links between rows, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.session import checkpoint_root


def _to_lowest(links: DataFrame) -> DataFrame:
    """For each ``node`` the lowest ``other`` it is linked with."""
    return links.groupBy(F.col("node").alias("_node")).agg(F.min("other").alias("lowest"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (two integer columns, in any direction):
    the smallest node that it reaches. Links with a null end are left out.

    Each round hangs every node's larger neighbours, and then its smaller ones, under the
    smallest of them, until nothing changes. No component is gathered in one place: minima are
    combined before the shuffle and each round is written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("other", "node"))
        large = (both.join(_to_lowest(both), F.col("node") == F.col("_node")).where("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "lowest").alias("other")).distinct())
        lowest = _to_lowest(large)
        small = (large.join(lowest, F.col("node") == F.col("_node")).where("other > lowest")
                 .select(F.col("other").alias("node"), F.col("lowest").alias("other")))
        edges = small.union(lowest).distinct().checkpoint()
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if new == state:
            break
        state = new
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(roots)
