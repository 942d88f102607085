"""Canonical, length-limited Huffman coding for token ids."""

import numpy as np

from spendloom.llm.arrays import lengths_to_offsets, get_run_offsets

# A code must fit in a 32-bit read aligned to its first byte.
MAX_CODE_BITS = 25
_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` with package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"Cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    num_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman codec for the given code lengths, with codes ordered by length, then id.

    A stream is split into blocks of `block_ids` ids. The bit offset of each block serves as a
    checkpoint, so blocks can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = lengths
        self.block_ids = block_ids
        self.bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Each code spans the contiguous range of `bits`-bit lookup table indices that it prefixes.
        spans = 1 << (self.bits - lengths[ids].astype(np.int64))
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[ids] = lengths_to_offsets(spans)[:-1].astype(np.uint64) << (
            64 - self.bits
        )
        self._table = np.repeat(
            (ids << _LENGTH_BITS | lengths[ids]).astype(np.uint32), spans
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids. Return the MSB-first bitstream and its checkpoints."""
        ids = ids.astype(np.intp)
        offsets = lengths_to_offsets(self.lengths[ids])
        starts = offsets[:-1]
        # Sum codes that start in the same 32-bit word into 64 bits. The low half overflows into
        # the next word.
        aligned_codes = self._codes[ids] >> (starts & 31).view(np.uint64)
        sums = np.add.reduceat(aligned_codes, get_run_offsets(starts >> 5)[:-1])
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> 32
        words[1:] |= sums.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[:: self.block_ids],
        )

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode the first `count` ids of the blocks at `checkpoints`, vectorised across blocks."""
        padded = payload + bytes(3)
        words = np.ndarray(len(payload), ">u4", padded, strides=1).astype(np.int64)
        bit_pos = checkpoints.astype(np.int64)
        entries = np.empty((min(self.block_ids, count), len(bit_pos)), np.uint32)
        for row in entries:
            lookahead = words.take(bit_pos >> 3, mode="clip") >> (
                32 - self.bits - (bit_pos & 7)
            )
            self._table.take(lookahead & ((1 << self.bits) - 1), mode="clip", out=row)
            bit_pos += row & ((1 << _LENGTH_BITS) - 1)
        return entries.T.ravel()[:count] >> _LENGTH_BITS
