"""Tests for block-max WAND against exhaustive BM25 scoring, and for detecting injected leaks."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendloom.llm import jobs
from spendloom.llm.arrays import lengths_to_offsets
from spendloom.llm.bm25 import Bm25Index
from spendloom.llm.decontamination import (
    RetrievalConfig,
    drop_contaminated,
    find_leaks,
    split_items,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    add_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def compute_reference_bm25_scores(texts, queries):
    doc_freqs = Counter(term for text in texts for term in set(text))
    avg_length = np.mean([len(text) for text in texts])
    for text_idx, text in enumerate(texts):
        weights = {
            term: math.log(
                1 + (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(text) / avg_length))
            )
            for term, term_freq in Counter(text).items()
        }
        for query_idx, query in enumerate(queries):
            yield (query_idx, text_idx), sum(weights.get(t, 0) for t in query) / sum(
                weights.values()
            )


@pytest.mark.parametrize("threshold", [0.05, 0.45, 1.0])
def test_index_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    texts = [(rng.zipf(1.3, rng.integers(1, 30)) % 200).tolist() for _ in range(203)]
    queries = [
        set((rng.zipf(1.2, rng.integers(0, 150)) % 200).tolist()) for _ in range(900)
    ]
    index = Bm25Index(
        np.concatenate(texts).astype(np.uint64), lengths_to_offsets([*map(len, texts)])
    )
    query_term_ids = [np.flatnonzero(index.vocabulary.isin(query)) for query in queries]
    hits = list(
        index.search(
            np.concatenate(query_term_ids),
            lengths_to_offsets([*map(len, query_term_ids)]),
            threshold,
        )
    )
    expected = {
        pair: s
        for pair, s in compute_reference_bm25_scores(texts, queries)
        if s >= threshold - 1e-9
    }
    assert len(hits) == len(expected) > 0
    assert {
        (query_idx, text_idx): score for query_idx, text_idx, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("index_bytes", [1 << 20, 3_000])
def test_finds_injected_items_without_false_positives(spark, index_bytes):
    question = generate_random_words(1, 30)
    answer = generate_random_words(2, 10)
    long_question = generate_random_words(3, 700)
    shuffled_words = random.Random(0).sample(question + answer, 40)
    injected_words = {
        1: [word.upper() + "," for word in [*question, "Answer:", *answer]],
        2: question,
        3: [*question[:15], "changed", *question[16:], *answer],
        4: [*long_question, "b"],
        5: answer,
        6: shuffled_words,
        7: question[:8],
        8: ["yes"],
    }
    rows = [
        (
            n,
            " ".join(
                generate_random_words(50, 99) + words + generate_random_words(70, 9)
            ),
        )
        for n, words in injected_words.items()
    ]
    rows += [
        (100 + n, " ".join(generate_random_words(9, n) + question + answer))
        for n in range(130)
    ]
    items = [(10, " ".join(question), " ".join(answer))] * 2 + [
        (None, " ".join(long_question), "B")
    ]
    items += [
        (11, None, None),
        (12, "Yes", ""),
        (13, " ".join(generate_random_words(4, 20)), None),
    ]
    leaks_df = find_leaks(
        add_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS)),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        RetrievalConfig(index_bytes=index_bytes),
    )
    assert sorted(leaks_df.drop("bm25_score").collect()) == [
        *((1, 10, 1, 1), (2, 10, 1, 0), (3, 10, 29 / 30, 1), (4, None, 1, 1)),
        *((100 + n, 10, 1, 1) for n in range(130)),
    ]


def test_flags_question_only_matches_and_long_overlaps(spark):
    question = generate_random_words(1, 12)
    short_question = generate_random_words(2, 6)
    long_question = generate_random_words(3, 700)
    # Words shared by many items have too low an IDF for BM25 to retrieve a span of them.
    common_words = generate_random_words(4, 32)
    qa_pairs = [
        (question, generate_random_words(5, 200)),
        (short_question, generate_random_words(6, 50)),
        (long_question, ["b"]),
    ]
    qa_pairs += [
        (generate_random_words(7, 48) + common_words + generate_random_words(8, 48), [])
    ]
    qa_pairs += [(random.Random(n).sample(common_words, 32), []) for n in range(20)]
    injected_words = {
        1: question,
        2: [*question[:6], "changed", *question[7:]],
        3: short_question,
        4: long_question[200:500],
        5: short_question[:4],
        6: long_question[:31],
    }
    rows = [
        (
            n,
            " ".join(
                generate_random_words(50, 99) + words + generate_random_words(70, 9)
            ),
        )
        for n, words in injected_words.items()
    ]
    rows += [
        (100 + n, " ".join(generate_random_words(9, n) + common_words))
        for n in range(130)
    ]
    items = [
        (n, " ".join(question_words), " ".join(answer_words))
        for n, (question_words, answer_words) in enumerate(qa_pairs)
    ]
    docs_df, items = documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    leaks = sorted(find_leaks(docs_df, items).collect())
    assert [(*row[:2], *row[3:]) for row in leaks] == [
        *((1, 0, 1, 0), (2, 0, 11 / 12, 0), (3, 1, 1, 0), (4, 2, 3 / 7, 0)),
        *((100 + n, 3, 1 / 4, None) for n in range(130)),
    ]
    assert all(0 < row.bm25_score < RetrievalConfig.min_score for row in leaks[4:])
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, items).collect()
    ) == [5, 6]


def test_scores_do_not_depend_on_index_count(spark):
    texts = [generate_random_words(n, 20 + 3 * n, vocabulary=400) for n in range(30)]
    items = [
        (n, " ".join(words[:15]), " ".join(words[15:])) for n, words in enumerate(texts)
    ]
    edited_texts = [
        [word if i % 7 else "changed" for i, word in enumerate(words)]
        for words in texts
    ]
    docs_df = documents(spark, enumerate(map(" ".join, edited_texts)))
    items = spark.createDataFrame(items, ITEMS_SCHEMA)
    single_index_leaks = sorted(find_leaks(docs_df, items).collect())
    assert len(single_index_leaks) == len(texts) and all(
        row.bm25_score < 1 for row in single_index_leaks
    )
    assert (
        sorted(find_leaks(docs_df, items, RetrievalConfig(index_bytes=4_000)).collect())
        == single_index_leaks
    )


def test_drops_contaminated_documents_and_handles_empty_inputs(spark):
    rows = [(1, "Où ÉTAIT l’ﬁn?  Ici."), (2, "another text"), (3, None)]
    docs_df = add_clashing_columns(documents(spark, rows))
    items_df = spark.createDataFrame([(1, "où était l'fin", "ici")], ITEMS_SCHEMA)
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.dtypes == docs_df.dtypes and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3]
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 3
    assert find_leaks(documents(spark, []), items_df).collect() == []


def test_split_items_uses_last_sentence_as_answer(spark):
    rows = [(1, "Two. And two? Four. "), (2, "No stop"), (3, None)]
    items_df = split_items(spark.createDataFrame(rows, "item_id long, text string"))
    assert items_df.collect() == [
        (1, "Two. And two? ", "Four. "),
        (2, "", "No stop"),
        (3, None, None),
    ]


def test_sample_leaks_match_substring_search(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    items = pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    expected_pairs = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"].lower() in doc["text"].lower()
    }
    assert (
        expected_pairs
        and {row[:2] for row in jobs.benchmark_leaks(spark, sample).collect()}
        == expected_pairs
    )
