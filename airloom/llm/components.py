"""Distributed connected components using joins and aggregations, for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.operators.joins import join_null_safe
from airloom.storage import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the root, or smallest node, of its connected component.

    ``edges`` has columns (node, parent), with parent < node. The result has one row per non-root
    node, with the root in ``parent``.

    Each iteration hooks every node to its smallest neighbour, redirects its other edges to the
    parents and halves all paths (Liu and Tarjan, 2019). Even a path graph converges in O(log n)
    iterations. Adjacency lists are never collected, so one component may span most of the graph.
    """
    edges = materialize(edges.select("node", "parent"), "links")
    is_hook = F.col("parent") == F.col("hook")
    endpoints = (
        F.when(is_hook, F.col("node")).otherwise(F.col("hook")),
        F.coalesce("grandparent", "parent"),
    )
    while True:
        min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("hook"))
        hooked_edges = join_null_safe(edges, min_neighbours, ["node"], "inner")
        grandparents = min_neighbours.toDF("parent", "grandparent")
        updated_edges = join_null_safe(
            hooked_edges, grandparents, ["parent"], "left"
        ).select(
            F.greatest(*endpoints).alias("node"),
            F.least(*endpoints).alias("parent"),
            (~is_hook | F.col("grandparent").isNotNull()).alias("has_moved"),
        )
        updated_edges = materialize(updated_edges, "links")
        if updated_edges.filter("has_moved").isEmpty():
            return materialize(min_neighbours.toDF("node", "parent"), "parents")
        edges = updated_edges.filter(F.col("node") != F.col("parent")).drop("has_moved")
