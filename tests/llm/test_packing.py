"""Test that each token is packed exactly once, with minimal padding, into load-balanced steps."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendloom.llm import jobs
from spendloom.llm.packing import PackingConfig, pack
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_text,
    add_clashing_columns,
    filter_rows_with_ids,
)


def make_docs_with_lengths(lengths):
    return [(doc_id, " a" * (length - 1)) for doc_id, length in enumerate(lengths)]


def collect_sequence_layout(sequences_df):
    return [
        (
            row.context,
            [(piece.doc_id, piece.start, piece.length) for piece in row.pieces],
        )
        for row in sequences_df.orderBy("sequence_id").collect()
    ]


def test_routes_documents_by_length_and_fills_gaps_from_shorter_tiers(spark):
    docs = documents(spark, make_docs_with_lengths([20, 13, 9, 3, 4, 2, 1]))
    assert collect_sequence_layout(pack(docs, 1, PackingConfig(contexts=(4, 16)))) == [
        (16, [(0, 0, 16)]),
        (16, [(1, 0, 13), (3, 0, 3)]),
        (16, [(2, 0, 9), (4, 0, 4), (5, 0, 2), (6, 0, 1)]),
        (4, [(0, 16, 4)]),
    ]


def test_splits_document_only_when_padding_exceeds_allowed_gap(spark):
    docs = documents(spark, make_docs_with_lengths([15, 3]))
    assert collect_sequence_layout(pack(docs, 1, PackingConfig(contexts=(4, 16)))) == [
        (16, [(0, 0, 15), (1, 0, 1)]),
        (4, [(1, 1, 2)]),
    ]
    unsplit_layout = [(16, [(0, 0, 15)]), (4, [(1, 0, 3)])]
    assert (
        collect_sequence_layout(
            pack(docs, 1, PackingConfig(contexts=(4, 16), allowed_gap=1))
        )
        == unsplit_layout
    )


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(spark):
    config = PackingConfig(pool_bytes=100_000)
    sequences = pack(
        add_clashing_columns(documents(spark, EDGE_CASE_ROWS)), 1, config
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.start + position, token)
        for row in sequences
        for piece in row.pieces
        for position, token in enumerate(
            np.frombuffer(row.ids, "<u4", piece.length, 4 * piece.offset)
        )
    )
    encoded_docs = [
        (doc_id, encode_text(text, 1))
        for doc_id, text in filter_rows_with_ids(EDGE_CASE_ROWS)
    ]
    assert packed_tokens == Counter(
        (doc_id, *token) for doc_id, ids in encoded_docs for token in enumerate(ids)
    )
    reordered_df = documents(spark, EDGE_CASE_ROWS[::-1], 5)
    assert sorted(sequences) == sorted(pack(reordered_df, 1, config).collect())
    assert pack(documents(spark, []), 1).collect() == []


def test_steps_balance_tokens_and_attention_cost_across_devices(spark):
    rng = random.Random(0)
    docs = documents(
        spark,
        make_docs_with_lengths(int(rng.lognormvariate(3, 1)) + 1 for _ in range(4_000)),
    )
    loads_by_step = defaultdict(lambda: np.zeros((2, 4)))
    contexts_by_step = defaultdict(set)
    for row in pack(docs, 1, PackingConfig(contexts=(32, 128), devices=4)).collect():
        loads_by_step[row.step_id][:, row.device] += (
            len(row.ids) // 4,
            row.attention_cost,
        )
        contexts_by_step[row.step_id].add(row.context)
    full_step_costs = [
        costs for tokens, costs in loads_by_step.values() if (tokens == 128).all()
    ]
    assert sorted(set(map(tuple, contexts_by_step.values()))) == [(32,), (128,)]
    assert len(full_step_costs) >= len(loads_by_step) - 3
    assert sum(map(np.mean, full_step_costs)) > 0.99 * sum(map(max, full_step_costs))


def test_rejects_non_ascending_context_lengths():
    with pytest.raises(ValueError, match="ascending"):
        PackingConfig(contexts=(512, 128))


def test_sample_pieces_cover_documents_and_sequences_contiguously(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    tokens_by_doc = {
        doc["doc_id"]: np.array(encode_text(doc["text"], 1), "<u4") for doc in docs
    }
    pieces = jobs.packed_pieces(spark, sample).collect()
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_offsets[piece.sequence_id, piece.context]
        sequence_offsets[piece.sequence_id, piece.context] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    padding = [context - length for (_, context), length in sequence_offsets.items()]
    assert min(padding) == 0 and sum(padding) < 128
