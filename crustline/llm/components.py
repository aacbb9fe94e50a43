"""Distributed connected components, computed with iterative joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from crustline.operators.joins import broadcast_if_small, skew_join
from crustline.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the lowest reachable id.

    The lowest node of each component is omitted. In each iteration, every node takes its minimum
    lower-id neighbour as parent. The edge to the parent is redirected to the grandparent, and every
    other edge to the parents of its endpoints (based on Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components", 2019). Path lengths halve in each iteration, and the edge
    count never grows.
    """
    endpoints = [col(name) for name in edge_list.columns]
    edges = materialize(
        _orient_edges(edge_list, *endpoints, lit(True)).distinct(), "edges"
    )
    max_nodes = edges.count()
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        parents = broadcast_if_small(parents, max_nodes)
        joined = skew_join(edges, parents, "node")
        joined = skew_join(joined, parents.toDF("target", "above"), "target", "left")
        is_parent_edge = col("target") == col("parent")
        next_edges = _orient_edges(
            joined,
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("above", "target"),
            ~is_parent_edge | isnotnull("above"),
        )
        edges = materialize(next_edges, "edges")
    return edges.select("node", col("target").alias("component")).distinct()


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("target")
    return df.filter(src != dst).select(*endpoints, moved.alias("moved"))
