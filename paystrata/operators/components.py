"""Find connected components by hooking every node to its lowest neighbour and shortcutting.

Based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019). The number
of edges never grows, and in practice a chain of any length converges in a logarithmic number of iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least

from paystrata.scratch import materialize, materialize_and_measure, release


def _build_edges(links: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    """Materialize the links as ``high, low`` edges, dropping self-loops."""
    edges = links.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return materialize(edges.filter(col("high") > col("low")))


def _find_parents(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lowest neighbour (``parent``) of each ``node`` that has a lower one, and whether all such nodes are leaves.

    The result is materialized so that adaptive execution can split skewed partitions in the joins that follow.
    """
    symmetric_edges = edges.toDF("node", "neighbour").union(edges.select("low", "high"))
    nodes = symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("parent"), F.max("neighbour").alias("highest")
    )
    is_leaf = (col("parent") == col("highest")).alias("is_leaf")
    child_nodes = nodes.filter(col("parent") < col("node")).select(
        "node", "parent", is_leaf
    )
    parents, metrics = materialize_and_measure(
        child_nodes, inner=count_if(~col("is_leaf"))
    )
    return parents, not metrics["inner"]


def _shortened(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Link every node to its grandparent, and replace the endpoints of all remaining edges with their parents."""
    parent_edges = parents.select("node", "parent")
    other_edges = edges.join(parent_edges.toDF("high", "parent"), "high").filter(
        col("low") != col("parent")
    )
    combined = parent_edges.toDF("one", "other").union(
        other_edges.select("parent", "low")
    )
    return _build_edges(
        combined.join(parent_edges.toDF("other", "parent"), "other", "left"),
        "one",
        coalesce("parent", "other"),
    )


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each linked non-root ``node`` with its ``root``, the lowest id in its component."""
    edges = _build_edges(links, src, dst)
    while True:
        parents, converged = _find_parents(edges)
        if converged:
            release(edges)
            return parents.select("node", col("parent").alias("root"))
        prev_edges = edges
        edges = _shortened(edges, parents)
        release(prev_edges, parents)
