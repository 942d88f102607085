"""Summary statistics for stored tree models, computed in the JVM without Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tree_depth(nodes: Column) -> Column:
    """Compute the number of edges from the root to the deepest leaf by breadth-first traversal."""

    def get_children(node_index: Column) -> Column:
        return F.array(nodes[node_index]["left_node"], nodes[node_index]["right_node"])

    def descend(acc: Column, _: Column) -> Column:
        next_level = F.array_compact(F.flatten(F.transform(acc["level"], get_children)))
        next_state = F.struct(
            next_level.alias("level"), (acc["depth"] + 1).alias("depth")
        )
        return F.when(F.size(acc["level"]) > 0, next_state).otherwise(acc)

    initial_state = F.struct(F.lit([0]), F.lit(-1)).cast(
        "struct<level:array<int>,depth:bigint>"
    )
    return F.aggregate(nodes, initial_state, descend)["depth"]


def describe_models(trees: DataFrame) -> DataFrame:
    """Summarize each model's size, depth, split features and leaf range from one row per tree."""
    features = F.array_distinct(F.array_compact("nodes.feature"))
    tree_stats = trees.select(
        "model_name",
        F.size("nodes").alias("size"),
        _tree_depth(F.col("nodes")).alias("depth"),
        F.sort_array(features).alias("features"),
        F.col("nodes.leaf_value").alias("leaves"),
    )
    return tree_stats.groupBy("model_name").agg(
        F.count("*").alias("tree_count"),
        F.sum("size").alias("node_count"),
        F.max("depth").alias("max_depth"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("features")))).alias(
            "split_features"
        ),
        F.min(F.array_min("leaves")).alias("min_leaf"),
        F.max(F.array_max("leaves")).alias("max_leaf"),
    )
