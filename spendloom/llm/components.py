"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.joins import salted_join
from spendloom.llm.scratch import ScratchSpace


def _join_min_neighbour(edges: DataFrame, nodes: DataFrame, join_key: str) -> DataFrame:
    return salted_join(
        edges, nodes.withColumnRenamed("node", join_key), join_key, F.col("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return _join_min_neighbour(edges, nodes, "low").select(
        "high", F.least("low", "least").alias("low")
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = _join_min_neighbour(edges, nodes, "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each `doc_id` to its `component_id`, the smallest ID in its component.

    `pairs` has two ID columns. The smallest ID of each component gets no row of its own. The edge
    count never grows, no task collects a node's adjacency list, and a chain of n nodes converges
    in about log n iterations.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    )
    edges = scratch.store(edges.filter("high > low").distinct())
    for step in cycle((_small_star, _large_star)):
        symmetric_edges = edges.union(edges.select("low", "high")).toDF(
            "node", "neighbour"
        )
        nodes = scratch.store(
            symmetric_edges.groupBy("node").agg(
                F.min("neighbour").alias("least"), F.count("*").alias("degree")
            )
        )
        if nodes.filter("least < node AND degree > 1").isEmpty():
            return edges.toDF("doc_id", "component_id")
        previous_edges = edges
        edges = scratch.store(step(edges, nodes).distinct())
        scratch.release(previous_edges, nodes)
