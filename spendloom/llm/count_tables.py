"""Aggregations and joins over integer tables with roughly one row per word in the corpus.

Shuffling n-grams as Spark rows would move many times the size of their text. Instead, each task
pre-aggregates by key and emits its rows as a few compressed blocks. A task emits each key once
regardless of its frequency, and shards are ranges of a hash of the full key, which avoids skew.

Within a task, a table is a matrix with one matrix row per table column, key columns first. Data
movement dominates the cost, so values are `uint32` when they all fit and `int64` otherwise. Upcast
them before doing arithmetic.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.arrays import group_hashes, is_run_start, mix, lengths_to_offsets
from spendloom.llm.batches import freeze_gc_once, map_cogroups, map_groups
from spendloom.llm.words import HASH_BASES

# Evaluate long expressions this many rows at a time to keep intermediates in the CPU cache.
ROWS_PER_SLICE = 1 << 14
_DIGITS_PER_SLICE = 1 << 16
# Maximum blocks emitted per task. With more, each would be too small to justify its overhead.
FAN_OUT = 256
_STRIDE = 64

BLOCKS = "shard long, block binary"
QUESTIONS = f"asker long, {BLOCKS}"
_REPLIES = "asker long, shard long, found binary, block binary"


def apply_in_slices(num_rows: int, func: Callable[[slice], np.ndarray]) -> np.ndarray:
    """Apply `func` to consecutive row slices of a table and concatenate the results."""
    starts = range(0, max(num_rows, 1), ROWS_PER_SLICE)
    return np.concatenate(
        [func(slice(start, start + ROWS_PER_SLICE)) for start in starts], axis=-1
    )


def downcast_to_32_bits(table: np.ndarray) -> np.ndarray:
    """Cast the table to `uint32` if all its values fit."""
    if table.dtype == np.int64 and table.view(np.uint64).max(initial=0) >> 32:
        return table
    return table.astype(np.uint32, copy=False)


def pack(table: np.ndarray) -> bytes:
    """Compress a table. Each byte plane is encoded separately, since most high bytes are 0.

    Each column uses only as many bytes as its largest value needs.
    """
    table = np.atleast_2d(
        table if table.dtype.kind in "bu" else table.astype(np.int64, copy=False)
    )
    table = table.view(f"u{table.itemsize}")
    widths = [
        (max_value.bit_length() + 7) // 8 or 1
        for max_value in table.max(axis=1, initial=0).tolist()
    ]
    byte_view = table[:, :, None].view(np.uint8)
    stream = zstandard.ZstdCompressor(level=1).compressobj(sum(widths) * table.shape[1])
    parts = [bytes([len(table), *widths])]
    for byte_index in range(max(widths)):
        plane = [
            column[:, byte_index]
            for column, width in zip(byte_view, widths)
            if byte_index < width
        ]
        parts.append(stream.compress(np.concatenate(plane)))
        parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _read_byte_planes(block: pa.BinaryScalar) -> list[list[np.ndarray]]:
    """Return the byte planes of each column, least significant first."""
    data = block.as_py()
    frame_start = data.index(zstandard.FRAME_HEADER)
    # A stored block may specify a single width for all its columns.
    widths = data[1:frame_start] * (data[0] // (frame_start - 1))
    planes = np.frombuffer(
        zstandard.decompress(memoryview(data)[frame_start:]), np.uint8
    )
    plane_iter = iter(planes.reshape(sum(widths), -1))
    columns = [[] for _ in widths]
    for byte_index in range(max(widths)):
        for column, width in zip(columns, widths):
            if byte_index < width:
                column.append(next(plane_iter))
    return columns


def _merge_byte_planes(planes: list[np.ndarray], column: np.ndarray) -> None:
    for start in range(0, len(column), _DIGITS_PER_SLICE):
        rows = slice(start, start + _DIGITS_PER_SLICE)
        values = column[rows]
        values[:] = planes[-1][rows]
        for plane in reversed(planes[:-1]):
            values <<= 8
            values |= plane[rows]


def unpack_blocks(blocks: Iterable[pa.BinaryScalar]) -> np.ndarray:
    """Decompress one or more blocks into a single table."""
    parts = [_read_byte_planes(block) for block in blocks]
    offsets = lengths_to_offsets([len(columns[0][0]) for columns in parts]).tolist()
    fits_uint32 = all(len(planes) <= 4 for columns in parts for planes in columns)
    table = np.empty(
        (len(parts[0]), offsets[-1]), np.uint32 if fits_uint32 else np.int64
    )
    for columns, (start, stop) in zip(parts, pairwise(offsets)):
        for planes, column in zip(columns, table[:, start:stop]):
            _merge_byte_planes(planes, column)
    return table


def unpack_block(block: pa.BinaryScalar) -> np.ndarray:
    """Decompress a single block into a table."""
    return unpack_blocks([block])


def _hashes(keys: np.ndarray) -> np.ndarray:
    hashes = np.empty(keys.shape[1], np.uint64)
    for start in range(0, len(hashes), ROWS_PER_SLICE):
        state = np.uint64(HASH_BASES[0])
        for column in keys[:, start : start + ROWS_PER_SLICE]:
            widened = column.astype(np.uint64)
            state = mix(np.add(widened, state, out=widened))
        hashes[start : start + ROWS_PER_SLICE] = state
    return hashes


def _assign_partitions(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return (_hashes(keys) >> 32) * num_partitions >> 32


def _get_partition_runs(
    keys: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the partition IDs of hash-sorted keys and the offsets of each partition's keys.

    A stride that starts and ends in the same partition has no boundary, so its keys are not hashed.
    """
    num_keys = keys.shape[1]
    starts = _STRIDE * np.flatnonzero(
        np.diff(
            _assign_partitions(keys[:, ::_STRIDE], num_partitions),
            append=num_partitions,
        )
    )
    rows = np.append(0, starts[:, None] + np.arange(1, _STRIDE + 1))
    rows = rows[rows < num_keys]
    partition_ids = _assign_partitions(keys[:, rows], num_partitions)
    is_first = is_run_start(partition_ids)
    return partition_ids[is_first], np.append(rows[is_first], num_keys)


class GroupedRows:
    """Rows of a table grouped by `keys`, with groups sorted by key hash."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._order, self._offsets = group_hashes(_hashes(keys))

    @property
    def sizes(self) -> np.ndarray:
        """Number of rows in each group."""
        return np.diff(self._offsets)

    def in_order(self, table: np.ndarray) -> np.ndarray:
        """Return the rows of `table` sorted by group."""
        return table.take(self._order, axis=1)

    def keys(self) -> np.ndarray:
        """Return the key of each group."""
        return self._keys.take(self._order[self._offsets[:-1]], axis=1)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return a table of each group's key and its sum of each column of `values`."""
        prefix_sums = (
            lengths_to_offsets(column.take(self._order)).take(self._offsets)
            for column in values
        )
        return np.vstack(
            [
                self.keys(),
                *(downcast_to_32_bits(np.diff(totals)) for totals in prefix_sums),
            ]
        )

    def of_rows(self) -> np.ndarray:
        """Return the group index of each row."""
        boundary_flags = np.zeros(len(self._order), np.uint32)
        boundary_flags[self._offsets[1:-1]] = 1
        group_ids = np.empty_like(boundary_flags)
        group_ids[self._order] = boundary_flags.cumsum(dtype=np.uint32)
        return group_ids


def count_by_key(keys: np.ndarray) -> np.ndarray:
    """Return a table of the distinct keys and their counts, in `GroupedRows` order."""
    if len(keys) > 1:
        groups = GroupedRows(keys)
        return np.vstack([groups.keys(), downcast_to_32_bits(groups.sizes)])
    # Unigrams are mostly duplicates and sort quickly as is, so hash only the distinct ones.
    words, counts = np.unique(keys, return_counts=True)
    return GroupedRows(words[None]).sums(counts[None])


@dataclass(frozen=True)
class Route:
    """Shuffle plan that routes up to `tasks` tasks' worth of rows to the `shards` of a table.

    Large shard counts need several hops. Each hop splits the previous hop's hash ranges into
    `FAN_OUT` subranges and merges duplicate keys. Three hops reach 16 million shards.
    """

    shards: int
    tasks: int
    hop: int = 1

    @property
    def ranges(self) -> int:
        """Number of hash ranges after this hop."""
        return min(FAN_OUT**self.hop, self.shards)

    @property
    def lanes(self) -> int:
        """Number of tasks per hash range."""
        return max(round(self.tasks / self.ranges), 1)

    def onward(self) -> "Route":
        """Return the route for the next hop."""
        return replace(self, hop=self.hop + 1)

    def deal(
        self, table: np.ndarray, num_key_cols: int
    ) -> tuple[np.ndarray, list[bytes]]:
        """Partition a table into `BLOCKS` rows. The table must be in `GroupedRows` order."""
        partition_ids, offsets = _get_partition_runs(table[:num_key_cols], self.ranges)
        return partition_ids, [
            pack(table[:, start:stop]) for start, stop in pairwise(offsets)
        ]

    def ask(self, requester_id: int, keys: np.ndarray) -> tuple:
        """Build `lookup_keys` requests (`QUESTIONS` rows) from the keys of a `GroupedRows`."""
        partition_ids, blocks = self.deal(keys, len(keys))
        return np.full(len(partition_ids), requester_id), partition_ids, blocks

    def with_task(self, blocks: DataFrame) -> DataFrame:
        """Add a `task` column with the destination task of each block."""
        salt = (
            F.pmod(F.xxhash64(*blocks.columns), F.lit(self.lanes))
            if self.lanes > 1
            else 0
        )
        return blocks.withColumn("task", F.col("shard") * self.lanes + salt)


@dataclass(frozen=True)
class ShardRange:
    """The half-open range [`first`, `stop`) of a table's `shards`.

    Running a step range by range keeps only one range's shuffle files on disk at a time.
    """

    shards: int
    first: int
    stop: int

    def of_blocks(self, table: DataFrame) -> DataFrame:
        """Filter a stored table to the blocks in this range."""
        return table.filter(F.col("shard").between(self.first, self.stop - 1))

    def of_rows(self, table: np.ndarray, num_key_cols: int) -> np.ndarray:
        """Return the rows whose keys hash into this range."""

        def filter_slice(rows: slice) -> np.ndarray:
            shard_ids = _assign_partitions(table[:num_key_cols, rows], self.shards)
            indices = np.flatnonzero(
                (self.first <= shard_ids) & (shard_ids < self.stop)
            )
            return np.stack([column.take(indices) for column in table[:, rows]])

        if self.stop - self.first == self.shards:
            return table
        return apply_in_slices(table.shape[1], filter_slice)


def shares(shards: int, max_ranges: int) -> list[ShardRange]:
    """Split the shards into at most `max_ranges` contiguous ranges, in hash order."""
    count = min(max_ranges, shards)
    return [
        ShardRange(shards, shards * n // count, shards * (n + 1) // count)
        for n in range(count)
    ]


def create_empty_shards(spark: SparkSession, shards: int, columns: int) -> DataFrame:
    """Create an empty table. Like any other table, it has one block per shard."""
    empty_block = F.lit(pack(np.zeros((columns, 0), np.int64)))
    return (
        spark.range(shards, numPartitions=1)
        .select("id", empty_block)
        .toDF("shard", "block")
    )


def _sum_by_key(blocks: pa.Table, num_key_cols: int) -> np.ndarray:
    rows = unpack_blocks(blocks["block"])
    return GroupedRows(rows[:num_key_cols]).sums(rows[num_key_cols:])


def merge_counts(
    table: DataFrame,
    blocks: DataFrame,
    num_key_cols: int,
    route: Route,
    finalize: Callable[[int, np.ndarray], tuple] = lambda shard, rows: (
        shard,
        pack(rows),
    ),
    schema: str = BLOCKS,
) -> DataFrame:
    """Add the values in `blocks` to `table` by key. `finalize` turns a shard's sums into a row."""

    def combine_and_forward(next_route: Route, received: pa.Table):
        yield next_route.deal(_sum_by_key(received, num_key_cols), num_key_cols)

    def reduce_shard(received: pa.Table):
        row = finalize(
            received["shard"][0].as_py(), _sum_by_key(received, num_key_cols)
        )
        yield [[value] for value in row]
        freeze_gc_once()

    while route.ranges < route.shards:
        received, route = route.with_task(blocks), route.onward()
        blocks = map_groups(
            received, ["task"], partial(combine_and_forward, route), BLOCKS
        )
    return map_groups(
        blocks.union(table.select("shard", "block")), ["shard"], reduce_shard, schema
    )


class LookupResult:
    """One requester's `lookup_keys` result. `rows` indexes `values`, with 0 for a missing key."""

    def __init__(self, replies: pa.Table):
        replies = replies.sort_by("shard")
        self.rows = unpack_blocks(replies["found"])[0]
        self.rows *= self.rows.cumsum(dtype=self.rows.dtype)
        self.values = np.pad(unpack_blocks(replies["block"]), ((0, 0), (1, 0)))

    @cached_property
    def _by_question(self) -> np.ndarray:
        return self.values.take(self.rows, axis=1)

    def to(self, key_indices: np.ndarray) -> np.ndarray:
        """Return the `int64` values of the requested keys at `key_indices`; 0 for missing keys."""
        return self._by_question.take(key_indices, axis=1).astype(np.int64)


def _build_responses(
    asked: pa.Table, values: np.ndarray, hits: Iterable[tuple]
) -> Iterator[tuple]:
    """Build one response per request block.

    For each block, `hits` holds its keys' row indices in `values` and a mask of the keys found.
    """
    packed = [
        (pack(found), pack(values.take(rows.compress(found), axis=1)))
        for rows, found in hits
    ]
    yield asked["asker"].to_numpy(), asked["shard"].to_numpy(), *zip(*packed)


class _HashIndex:
    """Index over sorted hashes. They are uniformly distributed, so leading bits give the slot."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        if len(hashes):
            span = int(hashes[-1] - hashes[0])
            self._shift = max(span.bit_length() - len(hashes).bit_length(), 0)
            self._starts = lengths_to_offsets(np.bincount(self._slots(hashes)))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes - self._hashes[0]) >> self._shift).view(np.int64)

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row index for each query hash and a mask of the rows that match."""
        if not len(self._hashes):
            return np.zeros(len(queries), np.int64), np.zeros(len(queries), bool)
        clipped = queries.clip(self._hashes[0], self._hashes[-1])
        rows = self._starts.take(self._slots(clipped))
        pending = np.flatnonzero(self._hashes.take(rows) < clipped)
        while len(pending):
            rows[pending] = next_rows = rows.take(pending) + 1
            pending = pending.compress(
                self._hashes.take(next_rows) < clipped.take(pending)
            )
        return rows, self._hashes.take(rows) == queries


def _lookup_in_shard(asked: pa.Table, shard: pa.Table) -> Iterator[tuple]:
    shard_rows = unpack_blocks(shard["block"])
    num_key_cols = len(unpack_block(asked["block"][0]))
    index = _HashIndex(_hashes(shard_rows[:num_key_cols]))
    hits = (index.find(_hashes(unpack_block(block))) for block in asked["block"])
    yield from _build_responses(asked, shard_rows[num_key_cols:], hits)
    freeze_gc_once()


def _forward_responses(asked: pa.Table, replies: pa.Table) -> Iterator[tuple]:
    keys = [unpack_block(block) for block in asked["block"]]
    result = LookupResult(replies)
    rows = result.rows[GroupedRows(np.hstack(keys)).of_rows()]
    rows_by_block = np.split(
        rows, lengths_to_offsets([block.shape[1] for block in keys])[1:-1]
    )
    return _build_responses(
        asked, result.values, ((indices, indices > 0) for indices in rows_by_block)
    )


def lookup_keys(requests: DataFrame, table: DataFrame, route: Route) -> DataFrame:
    """Look up each block of keys in `table`, returning a `found` mask and the matching values."""

    def forward_requests(asked: pa.Table):
        yield next_route.ask(
            asked["task"][0].as_py(), GroupedRows(unpack_blocks(asked["block"])).keys()
        )

    requests = route.with_task(requests)
    next_route = route.onward()
    if route.ranges < route.shards:
        replies = lookup_keys(
            map_groups(requests, ["task"], forward_requests, QUESTIONS),
            table,
            next_route,
        )
        task_replies = replies.withColumnRenamed("asker", "task")
        return map_cogroups(
            requests, task_replies, ["task"], _forward_responses, _REPLIES
        )
    first_task = F.col("shard") * route.lanes
    shard_tasks = F.explode(F.sequence(first_task, first_task + route.lanes - 1)).alias(
        "task"
    )
    return map_cogroups(
        requests,
        table.select("block", shard_tasks),
        ["task"],
        _lookup_in_shard,
        _REPLIES,
    )
