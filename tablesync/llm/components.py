"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.tables import kept


def _to_smallest(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Re-links the neighbours of every node to the smallest of them.

    With ``only_smaller``, each node moves its smaller neighbours; otherwise its larger ones.
    """
    both = edges if only_smaller else edges.union(edges.select("v", "u")).toDF("u", "v")
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    moved = both.join(smallest, "u")
    if only_smaller:
        moved = moved.select(F.col("v").alias("u"), F.col("low").alias("v")).union(smallest)
    else:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node but the smallest ones.

    ``edges`` has two columns of one orderable type, in any direction; repeated edges and
    loops are harmless, and edges with a null end are ignored. Neighbours are moved to the
    smallest node around them, from above and from below in turn, until only stars are left.
    That takes about log(n) turns. Hubs are aggregated before the shuffle.
    """
    edges = edges.toDF("u", "v").where("u != v")
    edges = kept(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while True:
        stars = kept(_to_smallest(_to_smallest(edges, only_smaller=False), only_smaller=True))
        roots = stars.select(F.col("v").alias("u"))
        if stars.join(roots, "u", "left_semi").isEmpty() and stars.groupBy("u").count().where("count > 1").isEmpty():
            return stars.toDF("node", "component")
        edges = stars
