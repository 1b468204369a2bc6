"""Compute the connected components of a graph from an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.joins import lookup_join
from watchfloor.sources.scratch import materialize_narrow


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the edges ``node, other``, labeling each component by its smallest node.

    That root node is omitted from the output. Each iteration links a node to its smallest neighbour's parent
    and reassigns its other edges to that neighbour, halving paths and merging trees until only star graphs
    remain. The edge count never increases, and no task has to collect all neighbours of a high-degree node.
    """
    edges = _orient_edges(input_edges)
    while True:
        edges = materialize_narrow(edges.distinct())
        parents = materialize_narrow(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        with_parent = lookup_join(edges, parents, ["node"])
        with_both_parents = lookup_join(
            with_parent, parents.toDF("other", "others_parent"), ["other"]
        )
        if (
            with_both_parents.filter(
                "other != parent OR others_parent IS NOT NULL"
            ).count()
            == 0
        ):
            return edges.withColumnRenamed("other", "component")
        edges = _orient_edges(
            with_both_parents.selectExpr(
                "IF(other = parent, node, parent) AS node",
                "coalesce(others_parent, other) AS other",
            )
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
