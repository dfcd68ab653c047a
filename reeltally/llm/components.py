"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from reeltally.llm.documents import partition_by_row_count
from reeltally.operators.skew import lookup_join
from reeltally.sources.scratch import materialise


def connected_components(input_edges: DataFrame, estimated_edges: int) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two non-null bigint columns; ``estimated_edges`` is used to size partitions.
    Uses Liu and Tarjan's connect, shortcut and alter steps: in each iteration, a node takes its
    smallest neighbour as parent and shortcuts to its grandparent, while its other edges move to the
    parents. The edge count never grows, and the iteration count is polylogarithmic in component
    size. Each iteration is materialised, and high-degree roots are salted to mitigate skew.
    """
    edges = _materialise_edges(
        input_edges, *map(col, input_edges.columns), lit(True), estimated_edges
    )
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("high").agg(F.min("low"))
        with_parents = lookup_join(
            edges, parents.toDF("low", "above_low"), ["low"], "left"
        )
        with_parents = with_parents.join(parents.toDF("high", "above_high"), "high")
        is_parent_edge = col("low") == col("above_high")
        src = when(is_parent_edge, col("high")).otherwise(col("above_high"))
        dst = coalesce("above_low", "low")
        edges = _materialise_edges(
            with_parents,
            src,
            dst,
            ~is_parent_edge | isnotnull("above_low"),
            estimated_edges,
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _materialise_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column, estimated_edges: int
) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    edges = df.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
    return materialise(partition_by_row_count(edges, estimated_edges), "links")
