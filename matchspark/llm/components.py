"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from matchspark.llm.joins import join_groups_skew_aware
from matchspark.sources.workspace import LoopState


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node id in its connected component.

    The number of iterations is logarithmic in the length of the longest path, and the edge table never grows.
    Neighbours are only aggregated to their minimum, so no task holds a high-degree node's adjacency list.

    Args:
        input_edges: Two columns of node ids, in either order. Duplicate edges are allowed.

    Returns:
        ``node`` and ``root`` for every node except the root (smallest id) of each component.
    """
    src_col, dst_col = input_edges.columns
    oriented_edges = input_edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edge_state = LoopState()
    large_star_state = LoopState()
    small_star_state = LoopState()
    edges = edge_state.advance(
        oriented_edges.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = edge_state.advance(_large_star(edges, large_star_state))
        edges = edge_state.advance(_small_star(edges, small_star_state))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter((col("points") == 1) & (col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame, loop_state: LoopState) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    endpoints = edges.select(explode(array("root", "node")).alias("id"), "root")
    min_neighbours = endpoints.groupBy("id").agg(
        F.min("root").alias("least"), count("*").alias("degree")
    )
    root_updates = loop_state.advance(
        min_neighbours.filter(col("least") < col("id")).withColumnRenamed("id", "root")
    )
    joined = join_groups_skew_aware(edges, root_updates, ["root"], "degree", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, loop_state: LoopState) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = loop_state.advance(
        edges.groupBy("node").agg(
            F.min("root").alias("least"), count("*").alias("degree")
        )
    )
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_groups_skew_aware(edges, min_neighbours, ["node"], "degree")
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()
