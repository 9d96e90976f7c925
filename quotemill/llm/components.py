"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import join_summary
from quotemill.sources.scratch import checkpoint_dataframe, written_out


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in ``links`` (a, b) to ``component_id``, its component's smallest node.

    Nodes that are their own ``component_id`` are omitted. The number of iterations is logarithmic
    in the component size. A node's edges are only aggregated or joined, never collected, so
    high-degree nodes add no extra cost per edge. Every iteration is materialised.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(written_out(_canonicalize_edges(links)))
        while True:
            node_stats = stack.enter_context(written_out(_aggregate_neighbours(edges)))
            if node_stats.filter("lowest < node AND degree > 1").isEmpty():
                return checkpoint_dataframe(edges.toDF("node", "component_id"))
            edges = stack.enter_context(
                written_out(_small_star(_large_star(edges, node_stats)))
            )


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    ordered = links.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    return ordered.filter("high > low").distinct()


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with the smallest node in that endpoint's neighbourhood."""
    min_neighbours = node_stats.selectExpr("node AS low", "lowest")
    return edges.join(min_neighbours, "low").selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("b"))
    joined = join_summary(edges, min_neighbours, ["high"])
    return _canonicalize_edges(joined.selectExpr("if(low = b, high, low) AS a", "b"))
