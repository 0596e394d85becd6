"""Connected components using the alternating large-star/small-star algorithm.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of passes
grows with the logarithm of a component's size, not with its diameter, and no pass adds edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.keyed import lookup
from formline.sources.workspace import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to its component's `root`.

    The root is the component's smallest node. Roots, including isolated nodes, get no output row.
    """
    valid_edges = (
        edge_list.dropna().toDF("one", "other").filter(F.col("one") != F.col("other"))
    )
    edges = valid_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("neighbour"),
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour. Edges point from `node` to a smaller `neighbour`."""
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup(
        edges, _find_min_neighbours(edges).toDF("neighbour", "lowest"), ["neighbour"]
    )
    return joined.select(
        "node", F.coalesce("lowest", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges), ["node"])
    is_min = F.col("neighbour") == F.col("lowest")
    source = F.when(is_min, F.col("node")).otherwise(F.col("neighbour"))
    return joined.select(
        source.alias("node"), F.col("lowest").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("end", "vertex")
    )
    not_converged = F.bool_or(F.col("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("vertex")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
