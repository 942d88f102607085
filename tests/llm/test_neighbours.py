"""Test approximate nearest neighbour search with projection forests against brute force."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendloom.llm import jobs
from spendloom.llm.neighbours import (
    IndexConfig,
    build_index,
    measure_recall,
    nearest_neighbours,
)
from spendloom.llm.projection_forest import ProjectionForest
from tests.llm.corpus import add_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors):
    arrow_table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    return spark.createDataFrame(arrow_table)


def compute_recall(neighbours, vectors):
    hits = 0
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        rows = sorted(row for row in neighbours if row.query_id == query_id)
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            sorted(distances[ids]), rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / len(neighbours)


def test_recall_across_shards_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(6_000, 16))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, vectors)
    config = IndexConfig(trees=8, shard_values=70_000)
    index = build_index(vectors_df, config)
    queries = vectors_df.filter("vec_id % 100 = 0")
    neighbours = nearest_neighbours(index, queries, config).collect()
    assert (
        index.count() == 3 and sum(len(row.vec_ids) for row in index.collect()) == 6_000
    )
    assert (
        measure_recall(index, queries, config)
        == compute_recall(neighbours, vectors)
        >= 0.95
    )
    assert [row.vec_id for row in sorted(neighbours)[:10]] == list(range(3, 33, 3))
    batched_df = nearest_neighbours(index, queries, IndexConfig(shard_values=700))
    assert sorted(batched_df.collect()) == sorted(neighbours)


def test_few_candidates_give_high_recall_on_low_rank_data():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20_000, 4)) @ rng.normal(size=(4, 32))
    forest = ProjectionForest.from_bytes(
        ProjectionForest.grow(vectors, 8, 32, rng).to_bytes()
    )
    assert (np.bincount(np.concatenate(list(forest.leaves(vectors[0])))) == 8).all()
    hits = []
    for query in vectors[:30]:
        candidates = forest.candidates(query, leaves=24, least=11)
        assert len(candidates) < 500
        hits.extend(
            np.isin(
                np.argsort(np.linalg.norm(vectors - query, axis=1))[:10], candidates
            )
        )
    assert np.mean(hits) > 0.95


def test_handles_invalid_vectors_ties_and_empty_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *(
            (0, [1.0, 0.0]),
            (0, [1.0, 0.0]),
            (5, [1.0, 2.0]),
            (4, [1.0, -2.0]),
            (4, [1.0, -2.0]),
        ),
        *(
            (6, [1.0, 0.0]),
            (7, [1.0, 0.0, 0.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 10),
        ),
    ]
    vectors_df = add_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    queries = spark.createDataFrame([*rows[:2], *rows[6:], (99, [1.0])], VECTORS_SCHEMA)
    index = build_index(vectors_df)
    assert sorted(nearest_neighbours(index, queries).collect()) == [
        (0, 1, 6, 0.0),
        (0, 2, 4, 2.0),
        (0, 3, 5, 2.0),
    ]
    assert nearest_neighbours(index, queries.limit(0)).collect() == []
    assert nearest_neighbours(build_index(vectors_df.limit(0)), queries).collect() == []


def test_recall_on_sample_data(spark, sample):
    embeddings = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    neighbours_df = jobs.embedding_neighbours(spark, sample)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_recall(neighbours_df.collect(), np.array(embeddings.to_pylist())) >= 0.9
    )
