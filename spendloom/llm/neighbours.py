"""Approximate nearest neighbour search using random-projection forests.

Vectors are hash-partitioned into shards of bounded size, so clusters of similar vectors cannot
cause skew. Each shard has its own forest. Queries are run against the shards in blocks.

Indexing and search both take a DataFrame with an integer `vec_id` and an `embedding`. A row is
ignored if its id or vector is null, or the vector is empty, all zeros, or contains a null or
non-finite value. Rows are deduplicated, and only vectors of the same dimension are compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.arrays import from_lists
from spendloom.llm.batches import map_cogroups, map_groups
from spendloom.llm.projection_forest import ProjectionForest, euclidean_distances
from spendloom.llm.scratch import write_table

# Per-row overhead used when sizing shards, measured in vector components.
_ROW_VALUES = 16
_INDEX_SCHEMA = (
    "dimension int, shard long, vec_ids array<long>, vectors binary, forest binary,"
    " leaves int, measured_recall double"
)


@dataclass(frozen=True)
class IndexConfig:
    """Parameters for building and searching an index.

    recall, neighbours, probes: each shard samples `probes` of its vectors and finds their exact
        `neighbours` by brute force. Searches then visit as many leaves as were needed to reach
        the target `recall` on that sample.
    shard_values: average number of vector components per shard or query block.
    """

    trees: int = 32
    leaf_size: int = 32
    recall: float = 0.99
    neighbours: int = 10
    probes: int = 100
    shard_values: int = 1 << 20
    seed: int = 0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_nonzero = F.exists(vector, lambda x: x != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("dimension"),
    )


def _lookup_by_dimension(mapping: dict[int, int]) -> Column:
    """Look up the row's dimension in `mapping`, returning null if it is missing."""
    keys, values = (
        F.lit(list(part)).cast("array<long>") for part in (mapping, mapping.values())
    )
    return F.try_element_at(
        F.map_from_arrays(keys, values), F.col("dimension").cast("long")
    )


def _assign_vector_groups(
    vectors: DataFrame, group_col: str, config: IndexConfig
) -> tuple[DataFrame, Column]:
    """Return distinct valid vectors hashed into `group_col`, and the group count per dimension."""
    valid_df = _filter_valid_vectors(vectors)
    row_counts = valid_df.groupBy("dimension").count().collect()
    sizes = {
        dimension: num_rows * (dimension + _ROW_VALUES)
        for dimension, num_rows in row_counts
    }
    num_groups = _lookup_by_dimension(
        {key: n // config.shard_values + 1 for key, n in sizes.items()}
    )
    group_id = F.pmod(F.xxhash64("vec_id", "vector"), num_groups)
    return valid_df.distinct().withColumn(group_col, group_id), num_groups


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), from_lists(table["vector"])[0].reshape(
        len(table), -1
    )


def _calibrate(
    forest: ProjectionForest,
    vectors: np.ndarray,
    config: IndexConfig,
    rng: np.random.Generator,
) -> tuple[int, float]:
    """Return the number of leaves to visit and the resulting probe recall against brute force."""
    leaf_counts = []
    distinct_rows = np.unique(forest.point_of, return_index=True)[1]
    for probe in rng.permutation(distinct_rows)[: config.probes]:
        nearest = np.argsort(euclidean_distances(vectors, vectors[probe]))[
            1 : config.neighbours + 1
        ]
        leaf_counts.extend(forest.leaves_needed(vectors[probe], nearest))
    leaf_counts = np.array(leaf_counts or [1])
    num_leaves = max(
        int(np.quantile(leaf_counts, config.recall, method="higher")), config.trees
    )
    return num_leaves, float(np.mean(leaf_counts <= num_leaves))


def build_index(
    vectors: DataFrame, config: IndexConfig = IndexConfig(), path: str | None = None
) -> DataFrame:
    """Index all valid vectors and return a materialised table with one row per shard.

    If `path` is given, the table is written to that new directory and can be reloaded from it.
    """

    def build_shard(shard):
        dimension = shard["dimension"][0].as_py()
        shard_id = shard["shard"][0].as_py()
        ids, points = _extract_ids_and_vectors(shard)
        rng = np.random.default_rng([config.seed, dimension, shard_id])
        forest = ProjectionForest.grow(points, config.trees, config.leaf_size, rng)
        num_leaves, recall = _calibrate(forest, points, config, rng)
        row = (
            dimension,
            shard_id,
            ids,
            points.tobytes(),
            forest.to_bytes(),
            num_leaves,
            recall,
        )
        yield [[value] for value in row]

    sharded_df, _ = _assign_vector_groups(vectors, "shard", config)
    return write_table(
        map_groups(sharded_df, ["dimension", "shard"], build_shard, _INDEX_SCHEMA), path
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    config: IndexConfig = IndexConfig(),
    exhaustive: bool = False,
) -> DataFrame:
    """Find each query's nearest indexed vectors by Euclidean distance, excluding its own id.

    Returns `query_id`, `rank` (1-based), `vec_id` and the exact distance `score`. Ties go to the
    smaller `vec_id`. If an id has several vectors, the minimum distance is used. Set `exhaustive`
    to run a brute-force search, which provides the ground truth for measuring recall.
    """
    k = config.neighbours

    def search_shard(block, shard):
        ids = shard["vec_ids"][0].values.to_numpy()
        vectors = np.frombuffer(shard["vectors"][0].as_py()).reshape(len(ids), -1)
        forest = ProjectionForest.from_bytes(shard["forest"][0].as_py())
        num_leaves = shard["leaves"][0].as_py()
        all_rows = np.arange(len(ids))
        results = []
        for query_id, query in zip(*_extract_ids_and_vectors(block)):
            rows = (
                all_rows if exhaustive else forest.candidates(query, num_leaves, k + 1)
            )
            rows = rows[ids[rows] != query_id]
            scores = euclidean_distances(vectors[rows], query)
            top_k = np.argsort(scores, kind="stable")[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
        yield [np.concatenate(column) for column in zip(*results)]

    query_blocks_df, num_blocks = _assign_vector_groups(queries, "block", config)
    last_shard = _lookup_by_dimension(
        dict(index.groupBy("dimension").agg(F.max("shard")).collect())
    )
    replicated_queries_df = query_blocks_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), last_shard))
    )
    replicated_index_df = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    candidates_df = map_cogroups(
        replicated_queries_df,
        replicated_index_df,
        ["dimension", "shard", "block"],
        lambda block, shard: search_shard(block, shard) if len(shard) else (),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, config: IndexConfig = IndexConfig()
) -> float:
    """Return the fraction of exact neighbours found by approximate search; 1 if there are none."""
    exact_df = nearest_neighbours(index, queries, config, exhaustive=True)
    approx_df = nearest_neighbours(index, queries, config).withColumn("found", F.lit(1))
    joined_df = exact_df.join(approx_df, ["query_id", "vec_id"], "left")
    hits, total = joined_df.agg(F.count("found"), F.count("*")).first()
    return hits / total if total else 1.0
