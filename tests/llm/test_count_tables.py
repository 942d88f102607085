"""Tests for serializing integer tables into blocks and partitioning them across shards."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from spendloom.llm import batches, count_tables
from spendloom.llm.count_tables import (
    GroupedRows,
    Route,
    pack,
    count_by_key,
    unpack_block,
    unpack_blocks,
)


@pytest.mark.parametrize("rows", [0, 1, 1000])
def test_pack_round_trips_all_column_widths(rows):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, (1, rows))
    narrow_values = (
        values.view(np.uint64) >> np.arange(64, 0, -4, np.uint64)[:, None]
    ).view(np.int64)
    table = np.vstack([narrow_values, values])
    blocks = pa.array([pack(table), pack(table[::-1, ::2])])
    assert np.array_equal(unpack_blocks(blocks), np.hstack([table, table[::-1, ::2]]))


def test_pack_chooses_byte_width_per_column():
    block = pack(np.array([[1 << 20] * 100, [1] * 100]))
    assert (
        zstandard.frame_content_size(block[block.index(zstandard.FRAME_HEADER) :])
        == 400
    )


def test_unpack_reads_block_with_shared_column_width():
    block = bytes([3, 2]) + zstandard.compress(bytes([1, 2, 3, 0, 1, 0]))
    assert unpack_block(pa.scalar(block)).tolist() == [[1], [258], [3]]


@pytest.mark.parametrize("rows", [0, 1, 64, 65, 129, 20_000])
@pytest.mark.parametrize("shards", [1, 7, 256])
def test_routes_each_row_to_its_assigned_partition(rows, shards):
    keys = GroupedRows(np.arange(2 * rows).reshape(2, rows)).keys()
    partition_ids = count_tables._assign_partitions(keys, shards)
    routed_blocks = zip(*Route(shards, 1).deal(keys, 2))
    assert [
        (partition_id, unpack_block(pa.scalar(block)).tolist())
        for partition_id, block in routed_blocks
    ] == [
        (partition_id, keys[:, partition_ids == partition_id].tolist())
        for partition_id in np.unique(partition_ids)
    ]


def test_routing_rehashes_few_keys(monkeypatch):
    keys = GroupedRows(np.arange(100_000)[None]).keys()
    monkeypatch.setattr(
        count_tables, "mix", mix_spy := mock.Mock(wraps=count_tables.mix)
    )
    Route(8, 1).deal(keys, 1)
    assert sum(len(call.args[0]) for call in mix_spy.call_args_list) < 5_000


@pytest.mark.parametrize(
    ("value", "cell_bytes"), [(0, 4), (2**32 - 1, 4), (2**32, 8), (-1, 8)]
)
def test_unpack_uses_64_bit_dtype_only_when_needed(value, cell_bytes):
    table = unpack_blocks(
        pa.array([pack(np.array([[1], [2]])), pack(np.array([[3], [value]]))])
    )
    assert table.tolist() == [[1, 3], [2, value]] and table.itemsize == cell_bytes


def test_uint32_sums_do_not_overflow():
    rows = np.array([[7, 7, 7], [2**32 - 1] * 3], np.uint32)
    assert GroupedRows(rows[:1]).sums(rows[1:]).tolist() == [[7], [3 * (2**32 - 1)]]


@pytest.mark.parametrize("columns", [1, 3])
@pytest.mark.parametrize("rows", [0, 1, 5_000])
def test_count_by_key_orders_uint32_keys_like_int64_keys(columns, rows):
    keys = np.random.default_rng(0).integers(2**32 - 20, 2**32, (columns, rows))
    groups = GroupedRows(keys)
    assert np.array_equal(
        count_by_key(keys.astype(np.uint32)), np.vstack([groups.keys(), groups.sizes])
    )


@pytest.mark.parametrize("size", [0, 1, 2, 5_000])
@pytest.mark.parametrize(("low", "high"), [(0, 2**64), (2**63, 2**63 + 9_000)])
def test_hash_index_finds_exactly_the_stored_hashes(size, low, high):
    stored_hashes = np.unique(
        np.random.default_rng(0).integers(low, high, size, np.uint64)
    )
    query_hashes = np.concatenate(
        [
            stored_hashes,
            stored_hashes - 1,
            stored_hashes + 1,
            np.array([0, 2**64 - 1], np.uint64),
        ]
    )
    row_indices, found_mask = count_tables._HashIndex(stored_hashes).find(query_hashes)
    stored_set = set(stored_hashes.tolist())
    assert found_mask.tolist() == [
        value in stored_set for value in query_hashes.tolist()
    ]
    assert np.array_equal(
        stored_hashes[row_indices[found_mask]], query_hashes[found_mask]
    )


def test_gc_is_frozen_once_per_worker(monkeypatch):
    monkeypatch.setenv(batches._FROZEN_WORKER, "")
    monkeypatch.setattr(batches, "gc", mock_gc := mock.Mock())
    for _ in range(3):
        batches.freeze_gc_once()
    assert mock_gc.mock_calls == [mock.call.collect(), mock.call.freeze()]
