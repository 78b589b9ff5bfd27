"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tidebook.operators.skew import skew_aware_join
from tidebook.scratch import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``other``. Root nodes get no row.

    In each iteration a node picks its smallest neighbour as parent, reconnects its other smaller
    neighbours to that parent, and moves to its grandparent (pointer jumping). The edge count never
    grows, path lengths halve, and a large component's root is only joined in skew-aware joins.
    """
    node = col("node")
    other = col("other")
    parent = col("parent")
    edges = scratch.save(_orient_edges(input_edges))
    while True:
        neighbour_stats = scratch.save(
            edges.groupBy("node").agg(
                F.min(other).alias("parent"), F.max(other).alias("greatest")
            )
        )
        parents = neighbour_stats.select("node", "parent")
        grandparents = parents.toDF("parent", "grandparent")
        ancestors = skew_aware_join(
            neighbour_stats, grandparents, ["parent"], ["node"], "left"
        )
        if ancestors.filter(
            col("grandparent").isNotNull() | (col("greatest") > parent)
        ).isEmpty():
            return parents.toDF("node", "other")
        rewired_edges = skew_aware_join(edges, parents, ["node"], ["other"]).select(
            other, parent
        )
        next_edges = ancestors.select(node, coalesce("grandparent", parent)).union(
            rewired_edges
        )
        edges = scratch.save(_orient_edges(next_edges.toDF("node", "other")))


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
