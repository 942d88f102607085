"""Word shingling, MinHash signatures and exact Jaccard clustering within a bounded group."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm.arrays import is_run_start, mix, lengths_to_offsets, expand_spans
from spendloom.llm.words import TokenizedTexts, compute_rolling_hashes


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text offsets.

    A-Z are lowercased. A text under `shingle_size` words has one shingle, or none if it has no words.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    lengths = np.clip(words.counts, 1, shingle_size)
    counts = words.counts - lengths + 1
    starts = expand_spans(words.offsets[:-1], counts)
    shingles = compute_rolling_hashes(
        words.hashes(), starts, np.repeat(lengths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return each set's signature: one 16-bit MinHash value for each of `num_perm` permutations.

    Two signatures match at a given position with probability equal to the sets' Jaccard similarity.
    """
    non_empty = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    multipliers = mix(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
    signatures = np.zeros((len(offsets) - 1, num_perm), np.uint16)
    permuted = np.empty_like(values)
    for column, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        signatures[non_empty, column] = np.minimum.reduceat(permuted, starts)
    return signatures


def cluster_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Map each non-empty set to the index of the first set in its connected component.

    Sets are connected if they share a label or their Jaccard similarity is at least `threshold`.
    The result matches an all-pairs comparison, but each set is only compared with unvisited sets,
    so near-duplicates take a single pass.
    """
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    roots = np.arange(len(sizes))
    in_current = np.zeros(len(unique_shingles), bool)
    unvisited = roots.copy()
    unvisited_shingles = shingle_ids
    frontier = []
    while len(unvisited):
        if frontier:
            row = frontier.pop(0)
            current_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            in_current[current_shingles] = True
            intersection = np.add.reduceat(
                in_current[unvisited_shingles],
                lengths_to_offsets(sizes[unvisited])[:-1],
            )
            in_current[current_shingles] = False
            union = sizes[row] + sizes[unvisited] - intersection
            neighbors = unvisited[
                intersection * threshold.denominator >= union * threshold.numerator
            ]
        else:
            row, neighbors = unvisited[0], unvisited[:1]
        if len(neighbors):
            is_connected = np.isin(labels[unvisited], labels[neighbors], kind="sort")
            roots[unvisited[is_connected]] = roots[row]
            frontier.extend(unvisited[is_connected])
            unvisited_shingles = unvisited_shingles[
                np.repeat(~is_connected, sizes[unvisited])
            ]
            unvisited = unvisited[~is_connected]
    return roots
