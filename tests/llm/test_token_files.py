"""Test tokenisation, Huffman coding and token file round trips."""

import heapq
import itertools
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm import jobs
from spendloom.llm.huffman import HuffmanCode, compute_code_lengths
from spendloom.llm.token_files import read_documents, read_range, write_token_files
from spendloom.llm.tokenizing import tokenize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_text,
    get_tokenizer_path,
    add_clashing_columns,
    filter_rows_with_ids,
)

TEXT_FRAGMENTS = [
    *" \n\t.,'!-(é×ÿǅ7²я日😀\u00a0\u0085\u2003\u3000\u1680\u205f\x1c\x7f",
    *("  ", "\n\n", "...", "'s", "'ll", "the", " The", "À", "<|endoftext|>", "<|end"),
]


@pytest.mark.parametrize(
    ("name", "end_id", "width"),
    [("byte_bpe_50k.json", 0, "<u2"), ("word_bpe_49k.json", 70_000, "<u4")],
)
def test_token_ids_match_reference_tokenizer_on_full_texts(spark, name, end_id, width):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))))
        for n in range(6_000)
    ]
    tokenized_rows = tokenize(
        documents(spark, rows), end_id, get_tokenizer_path(name)
    ).collect()
    actual = {
        row.doc_id: np.frombuffer(row.ids, width).tolist() for row in tokenized_rows
    }
    assert actual == {doc_id: encode_text(text, end_id, name) for doc_id, text in rows}


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=20))
def test_loose_length_limit_matches_standard_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert compute_code_lengths(np.array(counts), 25) @ np.array(counts) == cost


@settings(deadline=None, max_examples=30)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=7))
def test_tight_length_limit_gives_optimal_length_limited_code(counts):
    candidates = itertools.product((1, 2, 3), repeat=len(counts))
    min_cost = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(2.0**-n for n in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), 3)
    assert lengths.max() <= 3 and lengths @ np.array(counts) == min_cost


def test_rejects_vocabulary_too_large_for_length_limit():
    with pytest.raises(ValueError, match="9 ids"):
        compute_code_lengths(np.ones(9, np.int64), 3)


def test_codes_are_canonical():
    payload, checkpoints = HuffmanCode(np.uint8([2, 1, 3, 3]), 2).encode(
        np.array([1, 0, 2, 3])
    )
    assert payload == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@pytest.mark.parametrize("max_bits", [6, 25])
def test_blocks_decode_independently(max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits), block_ids=16)
    ids = np.random.default_rng(0).integers(0, 40, 1_000)
    payload, checkpoints = code.encode(ids)
    assert code.bits == max_bits
    assert np.array_equal(code.decode(payload, checkpoints, len(ids)), ids)
    assert np.array_equal(code.decode(payload, checkpoints[7:8], 16), ids[112:128])


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    path = str(tmp_path / "corpus")
    write_token_files(
        tokenize(add_clashing_columns(documents(spark, EDGE_CASE_ROWS)), 0), path
    )
    expected = [
        (doc_id, encode_text(text, 0))
        for doc_id, text in filter_rows_with_ids(EDGE_CASE_ROWS)
    ]
    actual = read_documents(spark, path).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]

    stream = [token for _, ids in expected for token in ids]
    for start, stop in (
        (0, 1),
        (300, 80_001),
        (len(stream) - 3, len(stream) + 9),
        (5, 5),
    ):
        parts = sorted(read_range(spark, path, start, stop).collect())
        assert (
            np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
            == stream[start:stop]
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_single_symbol_corpus_round_trips(spark, tmp_path, rows):
    write_token_files(tokenize(documents(spark, rows), 0), str(tmp_path / "corpus"))
    actual = read_documents(spark, str(tmp_path / "corpus")).collect()
    assert sorted(actual) == [(doc_id, doc_id - 1, 1, bytes(4)) for doc_id, _ in rows]


def test_sample_is_sorted_by_doc_id_and_compressed_close_to_entropy(
    spark, sample, tmp_path
):
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    ids = [np.array(encode_text(text, 0), "<u4") for text in docs["text"]]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        result_df = jobs.huffman_token_files(
            spark, sample, corpus_dir=str(tmp_path / "corpus")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = zip(docs["doc_id"], starts, map(len, ids), map(zlib.crc32, ids))
    assert sorted(result_df.collect()) == list(expected)

    files = [
        pq.read_table(path) for path in sorted(tmp_path.glob("corpus/frames/*.parquet"))
    ]
    frames = [frame for file in files for frame in file.to_pylist()]
    assert len(files) > 1
    assert [doc_id for frame in frames for doc_id in frame["doc_ids"]] == docs["doc_id"]
    counts = np.unique(np.concatenate(ids), return_counts=True)[1]
    entropy = -(counts * np.log2(counts / counts.sum())).sum()
    assert (
        entropy <= 8 * sum(len(frame["payload"]) for frame in frames) < 1.01 * entropy
    )
