"""Test the Chosen Path similarity join and connected components against brute force."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm.chosen_path import ChosenPathConfig
from spendloom.llm.components import connected_components
from spendloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from spendloom.llm.scratch import ScratchSpace
from spendloom.llm.shingles import compute_minhash_signatures, compute_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    add_clashing_columns,
    filter_rows_with_ids,
    split_words,
)


def find_connected_components(ids, edges):
    parent = dict(zip(ids, ids))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def find_duplicates_brute_force(rows, shingle_size):
    shingle_sets = []
    for doc_id, text in filter_rows_with_ids(rows):
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            (
                doc_id,
                {" ".join(words[start : start + shingle_size]) for start in starts},
            )
        )
    pairs = itertools.combinations(shingle_sets, 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    roots = find_connected_components([doc_id for doc_id, _ in shingle_sets], edges)
    return sorted(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


def test_matches_brute_force_on_varied_clusters_and_edge_cases(spark):
    rng = random.Random(0)
    exact_duplicates = [generate_random_words(1, 30)] * 600
    star = [
        generate_random_words(2, 120),
        *(
            apply_random_edits(generate_random_words(2, 120), 2, rng)
            for _ in range(120)
        ),
    ]
    near_threshold = [
        apply_random_edits(
            generate_random_words(3, 120), rng.choice((1, 2, 2, 2, 3)), rng
        )
        for _ in range(120)
    ]
    chain = [
        generate_random_words(4, 400)[start : start + 100] for start in range(0, 300, 8)
    ]
    boilerplate = [
        generate_random_words(5, 25)
        + generate_random_words(100 + n // 2, 20)
        + [f"own{n}"]
        for n in range(200)
    ]
    texts = [
        " ".join(words)
        for words in exact_duplicates + star + near_threshold + chain + boilerplate
    ]
    texts += ["Two WORDS", "two\n words", "two words more", "École", "école", " "]
    rows = [*zip(rng.sample(range(2_000, 9_000), len(texts)), texts), *EDGE_CASE_ROWS]
    rows += [(rows[600][0], None), (rows[601][0], " ".join(chain[0][1:]))]
    docs = add_clashing_columns(documents(spark, rows))
    assert sorted(
        find_near_duplicates(docs, ChosenPathConfig(leaf_size=8)).collect()
    ) == find_duplicates_brute_force(rows, 5)


def test_pairs_match_at_similarity_threshold_but_not_below(spark):
    rows = []
    for pair in range(1_000):
        words = generate_random_words(pair, 104)
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 - pair % 2])),
        ]
    dropped = find_near_duplicates(documents(spark, rows)).filter("NOT kept").collect()
    assert sorted((row.doc_id, row.component_id) for row in dropped) == [
        (first_id + 1, first_id) for first_id in range(0, 2_000, 4)
    ]


@pytest.mark.parametrize("recall", [0.5, 0.9])
def test_trees_reach_target_recall(recall):
    config = ChosenPathConfig(recall=recall, tokens=1024)
    num_pairs = 400
    texts = [
        " ".join(generate_random_words(pair, 104)[:length])
        for pair in range(num_pairs)
        for length in (104, 84)
    ]
    signatures = compute_minhash_signatures(
        *compute_shingle_sets(pa.array(texts), 5), config.tokens
    )
    nodes = np.tile(np.array(config.roots()).view(np.uint64), len(texts))
    rows = np.repeat(np.arange(len(texts)), config.trees)
    for _ in range(config.depth):
        nodes, rows = config.descend(nodes, rows, signatures)
    colliding_rows = rows[rows % 2 == 0][
        np.isin(nodes[rows % 2 == 0], nodes[rows % 2 == 1])
    ]
    assert recall - 0.07 < len(set(colliding_rows)) / num_pairs < 1


def test_connected_components_handles_long_chain_and_high_degree_node(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, n) for n in range(1_000, 3_000)),
        (7_000, 7_000),
    ]
    expected = find_connected_components(
        sorted({node for edge in edges for node in edge}), edges
    )
    with ScratchSpace() as scratch:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        )
        assert dict(components_df.collect()) == {
            n: root for n, root in expected.items() if n != root
        }


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A  b"),
        (5, "c"),
        (6, None),
        (7, None),
        (None, "d"),
    ]
    docs = add_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (3, "a b"),
        (5, "c"),
        (6, None),
        (7, None),
    ]
