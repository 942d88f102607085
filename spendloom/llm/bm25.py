"""A BM25 inverted index that evaluates batches of queries using block-max WAND.

Blocks are fixed ranges of indexed documents, shared by all terms. Each block can therefore be
skipped or searched independently for a query, and NumPy advances the cursors of all searched
blocks in lockstep.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from spendloom.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    get_run_offsets,
    expand_spans,
)

BLOCK = 8
K1, B = 1.2, 0.75
# Limits the number of cursors and per-block score bounds held in memory at once.
_MAX_CELLS_PER_BATCH = 1 << 18
_ROUNDING_TOLERANCE = 1e-9


class CollectionStats(NamedTuple):
    """Statistics for the full collection, of which an index may hold a subset.

    `texts` is the document count, `words` the sorted word hashes, and `holders` the document
    frequency of each word.
    """

    texts: int
    mean_length: float
    words: np.ndarray
    holders: np.ndarray


class Bm25Index:
    """An inverted index over non-empty documents, given as word hashes and offsets.

    A query is a set of terms. BM25 scores are normalised by the document's score for its own terms,
    so 1 means the query contains all of them and one threshold works for any document length.
    Term weights come from `collection_stats`, which by default describes the indexed documents.

    An *entry* holds the postings of one term in one block, with an impact score for each slot.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        collection_stats: CollectionStats | None = None,
    ):
        lengths = np.diff(offsets)
        vocabulary, terms = np.unique(words, return_inverse=True)
        self.vocabulary = pd.Index(vocabulary)
        self.blocks = -(-len(lengths) // BLOCK)
        # Short documents have high impacts. Sorting by length keeps the other blocks' maxima low.
        self._texts = np.argsort(lengths, kind="stable")
        self._places = np.argsort(self._texts)
        doc_ranks = np.repeat(self._places, lengths)

        postings, term_freq = np.unique(
            terms * self.blocks * BLOCK + doc_ranks, return_counts=True
        )
        terms, doc_ranks = np.divmod(postings, self.blocks * BLOCK)
        if collection_stats is None:
            collection_stats = CollectionStats(
                len(lengths), lengths.mean(), vocabulary, np.bincount(terms)
            )
        doc_freq = collection_stats.holders[
            np.searchsorted(collection_stats.words, vocabulary)
        ][terms]
        idf = np.log1p((collection_stats.texts - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (
            1 - B + B * lengths[self._texts[doc_ranks]] / collection_stats.mean_length
        )
        impacts = idf * term_freq * (K1 + 1) / (term_freq + length_norm)

        entries, entry_indices = np.unique(postings // BLOCK, return_inverse=True)
        self._entries = entries
        self._term_entries = get_run_offsets(entries // self.blocks)
        self._block_of = entries % self.blocks
        self._impacts = np.zeros((len(entries), BLOCK))
        self._impacts[entry_indices, doc_ranks % BLOCK] = (
            impacts / np.bincount(doc_ranks, impacts)[doc_ranks]
        )
        self._maxima = self._impacts.max(axis=1)
        slots = np.full((len(entries), BLOCK + 1), BLOCK, np.int8)
        slots[entry_indices, doc_ranks % BLOCK] = doc_ranks % BLOCK
        self._next_slot = np.minimum.accumulate(slots[:, ::-1], axis=1)[:, ::-1].copy()

    def _wand(
        self, lanes: np.ndarray, entries: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Yield the lanes, slots and scores of all hits.

        A lane is one (query, block) pair, with one cursor per matching term.
        """
        num_lanes = lanes.max(initial=0) + 1
        slots = self._next_slot[entries, 0]
        while len(lanes):
            # The pivot is the first slot where the cumulative upper bound reaches the threshold.
            upper_bounds = np.bincount(
                lanes * BLOCK + slots, self._maxima[entries], num_lanes * BLOCK
            )
            cumulative_bounds = upper_bounds.reshape(num_lanes, BLOCK).cumsum(axis=1)
            pivots = (cumulative_bounds < threshold).sum(axis=1)
            is_aligned = ((cumulative_bounds == 0).sum(axis=1) == pivots) & (
                pivots < BLOCK
            )

            aligned_cursors = np.flatnonzero(is_aligned[lanes])
            impacts = self._impacts[
                entries[aligned_cursors], pivots[lanes[aligned_cursors]]
            ]
            scores = np.bincount(lanes[aligned_cursors], impacts, num_lanes)
            hits = np.flatnonzero(scores >= threshold)
            yield hits, pivots[hits], scores[hits]

            slots = self._next_slot[entries, (pivots + is_aligned)[lanes]]
            active_cursors = np.flatnonzero(slots < BLOCK)
            lanes = lanes[active_cursors]
            entries = entries[active_cursors]
            slots = slots[active_cursors]

    def _search(
        self, terms: np.ndarray, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        entry_counts = self._term_entries[terms + 1] - self._term_entries[terms]
        entries = expand_spans(self._term_entries[terms], entry_counts)
        cells = np.repeat(queries * self.blocks, entry_counts) + self._block_of[entries]
        is_candidate = np.bincount(cells, self._maxima[entries]) >= threshold
        candidate_cells = np.flatnonzero(is_candidate)
        cursors = np.flatnonzero(is_candidate[cells])
        lanes = lengths_to_offsets(is_candidate)[cells[cursors]]
        for hits, slots, scores in self._wand(lanes, entries[cursors], threshold):
            queries, blocks = np.divmod(candidate_cells[hits], self.blocks)
            yield queries, self._texts[blocks * BLOCK + slots], scores

    def score(self, terms: np.ndarray, doc_index: int) -> float:
        """Return the score of one query for one document, without applying a threshold."""
        block, slot = divmod(self._places[doc_index], BLOCK)
        entry_keys = terms * self.blocks + block
        entries = np.searchsorted(self._entries, entry_keys)
        entries = entries[self._entries.take(entries, mode="clip") == entry_keys]
        return float(self._impacts[entries, slot].sum())

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query index, document index, score) for every score of at least `threshold`.

        Each query is a list of distinct indices into `vocabulary`. `threshold` must be positive.
        """
        cursor_offsets = lengths_to_offsets(np.diff(self._term_entries)[terms])[
            offsets[:-1]
        ]
        cell_offsets = cursor_offsets + self.blocks * np.arange(len(cursor_offsets))
        for start, stop in pairwise(
            get_run_offsets(cell_offsets // _MAX_CELLS_PER_BATCH)
        ):
            batch_terms = terms[offsets[start] : offsets[stop]]
            queries = get_parent_indices(np.diff(offsets[start : stop + 1]))
            for hit_queries, hit_docs, scores in self._search(
                batch_terms, queries, threshold - _ROUNDING_TOLERANCE
            ):
                yield from zip(
                    (hit_queries + start).tolist(), hit_docs.tolist(), scores.tolist()
                )
