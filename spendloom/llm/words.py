"""Vectorized word tokenization, normalization and hashing for text columns."""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendloom.llm.arrays import from_binary, mix, lengths_to_offsets

SPACE = ord(" ")
# Odd 64-bit multipliers for two independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

_LANE = 8
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_LANE + 1)], np.uint64)


def padded(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a fixed prefix and suffix to each text."""
    return pc.binary_join_element_wise(prefix, texts.cast(pa.string()), suffix, "")


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` spans the words from `offsets[t]` up to
    `offsets[t + 1]`, and the bytes from `text_starts[t]` up to `text_ends[t]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, byte_offsets = from_binary(padded(texts, "", " " * _LANE))
        self.text_starts = byte_offsets[:-1]
        self.text_ends = byte_offsets[1:] - _LANE
        in_word = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of every word, reading eight bytes at a time."""
        lanes = np.ndarray(len(self.data) - _LANE + 1, "<u8", self.data, strides=1)
        sizes = self.ends - self.starts
        hashes = lanes[self.starts] & _LANE_MASKS.take(sizes, mode="clip")
        long_words = np.flatnonzero(sizes > _LANE)
        for offset in range(_LANE, 4 * _LANE, _LANE):
            remaining = sizes[long_words] - offset
            lane = lanes[self.starts[long_words] + offset] & _LANE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[long_words] = mix(hashes[long_words]) ^ lane
            long_words = long_words[remaining > _LANE]
        for word in long_words:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return mix(hashes + sizes.view(np.uint64) * HASH_BASES[0])


def compute_rolling_hashes(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    length: np.ndarray | int,
    base: int = HASH_BASES[0],
) -> np.ndarray:
    """Hash the window of `length` words at each start position, in time independent of `length`."""
    powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    # Scale every window to the same power of the base so that its hash is position-independent.
    scaled = (prefix_sums[starts + length] - prefix_sums[starts]) * powers[::-1][starts]
    return mix(scaled * pow(base, -len(word_hashes), 1 << 64))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points of all texts, and per-text offsets."""
    data, _ = from_binary(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def map_characters(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Apply `func` to every character, calling it once per distinct character."""
    code_points = code_points.astype(np.intp)
    lookup_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup_table[code_points] = 1
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup_table[code_points]


def normalise_characters(code_points: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase characters in the major Unicode `categories` and replace all others with spaces."""

    def normalise_character(character: str) -> int:
        if unicodedata.category(character)[0] not in categories:
            return SPACE
        return ord(character.lower()[0])

    return map_characters(code_points, normalise_character)


def tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    """Split texts into alphanumeric words after NFKC normalization and case folding."""
    normalised = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    code_points, offsets = to_code_points(pa.array(normalised, pa.string()))
    joined = str(normalise_characters(code_points, "LMN"), "utf-32-le")
    return TokenizedTexts(
        pa.array([joined[a:b] for a, b in zip(offsets, offsets[1:])], pa.string())
    )
