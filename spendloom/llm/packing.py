"""Packs documents into training sequences of several context sizes.

Documents are hash-partitioned by id into pools of bounded size, which mixes the sources and makes
the result independent of the input's partitioning. Each pool is packed independently.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import lengths_to_offsets, to_binary, to_lists
from spendloom.llm.batches import MEGABYTE, map_groups, count_text_bytes
from spendloom.llm.tokenizing import extract_token_ids, tokenize

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id long, context int, step_id long, device int, attention_cost long, ids binary,"
    f" pieces array<struct<{','.join(f'{name}:long' for name in _PIECE_FIELDS)}>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing parameters.

    contexts: context window sizes, in ascending order.
    devices: number of devices per training step. Each has a token budget of the longest context.
    allowed_gap: maximum padding in a window before a document is split to fill it.
    pool_bytes: average size of the text in one pool.
    """

    contexts: tuple[int, ...] = (128, 512, 2048)
    devices: int = 8
    allowed_gap: int = 0
    pool_bytes: int = 16 * MEGABYTE

    def __post_init__(self):
        if min(self.contexts, default=0) < 1 or list(self.contexts) != sorted(
            set(self.contexts)
        ):
            raise ValueError("contexts must be positive and ascending")


class _Piece(NamedTuple):
    length: int
    row: int
    start: int

    def split(self, offset: int) -> tuple["_Piece", "_Piece"]:
        return self._replace(length=offset), _Piece(
            self.length - offset, self.row, self.start + offset
        )


@dataclass
class _Window:
    gap: int
    pieces: list[_Piece] = field(default_factory=list)
    attention_cost: int = 0

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length
        self.attention_cost += piece.length**2


def _split_to_context(pieces: list[_Piece], context: int) -> Iterator[_Piece]:
    for piece in pieces:
        while piece.length > context:
            head, piece = piece.split(context)
            yield head
        yield piece


def _best_fit_decreasing(sorted_pieces: list[_Piece], context: int) -> deque[_Window]:
    """Bin-pack pieces, given in ascending length order, and return the windows fullest first."""
    windows, gaps = [], []
    for piece in reversed(sorted_pieces):
        best_fit = bisect_left(gaps, (piece.length,))
        if best_fit < len(gaps):
            window_index = gaps.pop(best_fit)[1]
        else:
            window_index = len(windows)
            windows.append(_Window(context))
        windows[window_index].add(piece)
        insort(gaps, (windows[window_index].gap, window_index))
    return deque(windows[window_index] for _, window_index in gaps)


def _take_filler(sorted_pieces: list[_Piece], gap: int) -> _Piece:
    """Pop the longest piece that fits the gap, or split the shortest piece if none fits."""
    num_fitting = bisect_left(sorted_pieces, (gap + 1,))
    if num_fitting:
        return sorted_pieces.pop(num_fitting - 1)
    head, sorted_pieces[0] = sorted_pieces[0].split(gap)
    return head


def _pack_tiers(
    lengths: list[int], config: PackingConfig
) -> Iterator[tuple[int, list[_Window]]]:
    """Yield each context size with its packed windows, longest context first."""
    pending = [_Piece(length, row, 0) for row, length in enumerate(lengths)]
    for context, shorter_context in reversed(
        list(zip(config.contexts, (0, *config.contexts)))
    ):
        pending = sorted(_split_to_context(pending, context))
        tier_start = bisect_left(pending, (shorter_context + 1,))
        unfilled = _best_fit_decreasing(pending[tier_start:], context)
        pending = pending[:tier_start]
        filled = []
        while unfilled or (pending and not shorter_context):
            window = unfilled.popleft() if unfilled else _Window(context)
            while window.gap > config.allowed_gap and (pending or unfilled):
                # Once the shorter tiers are exhausted, take fillers from the emptiest window.
                pending = pending or sorted(unfilled.pop().pieces)
                window.add(_take_filler(pending, window.gap))
            if window.gap > config.allowed_gap and shorter_context:
                pending = window.pieces
            else:
                filled.append(window)
        yield context, filled


def _schedule_steps(
    lengths: list[int], config: PackingConfig
) -> Iterator[tuple[int, int, int, _Window]]:
    """Yield (context, step, device, window) for each packed window.

    Each step groups windows of the same size and similar attention cost, and assigns them to
    devices in snake order to balance the load and avoid stragglers.
    """
    step = 0
    for context, windows in _pack_tiers(lengths, config):
        windows.sort(key=lambda window: -window.attention_cost)
        for step_windows in batched(
            windows, config.devices * (config.contexts[-1] // context)
        ):
            for position, window in enumerate(step_windows):
                round_index, device = divmod(position, config.devices)
                yield context, step, (
                    config.devices - 1 - device if round_index % 2 else device
                ), window
            step += 1


def _pack_pool(pool: pa.Table, config: PackingConfig) -> Iterator[tuple]:
    pool = pool.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    token_ids, doc_offsets = extract_token_ids(pool)
    doc_tokens = np.diff(doc_offsets)
    contexts, steps, devices, windows = zip(
        *_schedule_steps(doc_tokens.tolist(), config)
    )

    lengths, rows, starts = np.array([piece for w in windows for piece in w.pieces]).T
    piece_counts = [len(window.pieces) for window in windows]
    piece_offsets = lengths_to_offsets(piece_counts)
    positions = lengths_to_offsets(lengths)
    sequence_offsets = positions[piece_offsets]
    offsets = positions[:-1] - np.repeat(sequence_offsets[:-1], piece_counts)
    fields = pool["doc_id"].to_numpy()[rows], starts, lengths, doc_tokens[rows], offsets
    token_slices = [
        token_ids[pos : pos + length]
        for pos, length in zip(doc_offsets[rows] + starts, lengths)
    ]
    base_id = pool["pool"][0].as_py() << 32
    yield (
        base_id + np.arange(len(windows)),
        contexts,
        base_id + np.array(steps),
        devices,
        [window.attention_cost for window in windows],
        to_binary(np.concatenate(token_slices, dtype="<u4"), sequence_offsets),
        to_lists(pa.StructArray.from_arrays(fields, _PIECE_FIELDS), piece_offsets),
    )


def pack(
    docs: DataFrame,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise and pack all documents so that each token appears in exactly one sequence.

    A document is assigned to the smallest context that fits it; one that fits none is first split
    into full windows and a remainder. Each tier is packed by best-fit decreasing, its gaps are
    filled from shorter tiers, and its windows are grouped into steps of balanced attention cost.
    Only the last sequence of a pool can exceed the allowed gap, and only the last step of a tier
    in a pool can be incomplete.

    Returns one row per sequence: `sequence_id` and `step_id` (unique but not consecutive),
    `context`, `device`, `attention_cost` (the sum of its pieces' squared lengths), `ids`
    (little-endian unsigned 32-bit integers, unpadded) and `pieces`. A piece has its `doc_id`,
    `start` in the document, `length`, the document's `doc_tokens`, and `offset` in the sequence.
    A null or empty text becomes the single token `end_id`. Duplicate rows are packed separately.
    """
    num_pools = count_text_bytes(docs) // config.pool_bytes + 1
    tokens_df = tokenize(docs, end_id, tokenizer_path)
    pooled_df = tokens_df.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id"), F.lit(num_pools))
    )
    return map_groups(
        pooled_df, ["pool"], lambda pool: _pack_pool(pool, config), _SEQUENCE_SCHEMA
    )
