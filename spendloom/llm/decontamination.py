"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm import joins
from spendloom.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    get_parent_indices,
    get_run_offsets,
    expand_spans,
    to_lists,
)
from spendloom.llm.batches import (
    MEGABYTE,
    ROW_BYTES,
    rebatch_by_size,
    map_batches,
    sanitize_utf8,
    select_texts,
)
from spendloom.llm.bm25 import Bm25Index, CollectionStats
from spendloom.llm.scratch import ScratchSpace, write_table
from spendloom.llm.words import tokenize_normalised, compute_rolling_hashes

_LEAK_SCHEMA = "doc_id long, item_id long, bm25_score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class RetrievalConfig:
    """Configuration for retrieving and verifying benchmark items.

    segment_words: maximum length of an indexed item segment. Passages are twice as long and
        overlap by half, so a copied segment is always fully contained in one of them.
    min_score: minimum BM25 score for a passage to retrieve a segment, as a fraction of the
        segment's score against itself.
    gram_words: n-gram length. An item's word counts as matched if it is part of a shared n-gram,
        or of a shorter question or answer that matches in full. Items shorter than this are too
        ambiguous to search for.
    min_overlap: minimum fraction of an item's words (question and answer combined) that must match
        to flag a leak. The same fraction of the question alone also flags one, provided the match
        covers the whole question or at least twice `gram_words` words, since one common phrase can
        make up half of a short question.
    index_bytes: average size of the item text per index. Larger benchmarks take several passes,
        with identical results.
    run_words: a verbatim match of this length flags a leak regardless of the overlap fraction.
    """

    segment_words: int = 64
    min_score: float = 0.5
    gram_words: int = 4
    min_overlap: float = 0.5
    index_bytes: int = 4 * MEGABYTE
    run_words: int = 32

    def __post_init__(self):
        min_words = min(self.gram_words, self.segment_words, self.run_words)
        if not (0 < self.min_score <= 1 and min_words > 0):
            raise ValueError("Need 0 < min_score <= 1, and positive numbers of words")


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split the `text` of each `item_id` into a question and an answer (its last sentence)."""
    question = F.regexp_extract("text", r"(?s)^(.*[.?!:]\s)\s*\S", 1)
    answer = F.substr("text", F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _count_matched_words(
    part: list[int], passages: list[list[int]], ngram_size: int
) -> int:
    """Count the words of a question or answer covered by an n-gram shared with any passage."""
    length = min(ngram_size, len(part))

    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(length)))

    passage_ngrams = {ngram for passage in passages for ngram in iter_ngrams(passage)}
    starts = [
        start
        for start, ngram in enumerate(iter_ngrams(part))
        if ngram in passage_ngrams
    ]
    return len({start + offset for start in starts for offset in range(length)})


def _hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and hash of every n-gram of `length` words that lies within one text."""
    starts = expand_spans(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    return starts, compute_rolling_hashes(words, starts, length)


class _Passages:
    """Overlapping sliding-window passages over a batch of documents."""

    def __init__(self, texts: pa.Array, stride: int):
        words = tokenize_normalised(texts)
        self.hashes = words.hashes()
        self.bounds = words.offsets
        passage_counts = np.maximum(-(-words.counts // stride) - 1, 1)
        self.rows = get_parent_indices(passage_counts)
        self.starts = self.bounds[self.rows] + expand_spans(0, passage_counts) * stride
        self.stops = np.minimum(self.starts + 2 * stride, self.bounds[self.rows + 1])

    def queries(self, index: Bm25Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct in-vocabulary terms of each passage and their offsets."""
        terms = index.vocabulary.get_indexer(self.hashes)
        vocab_size = len(index.vocabulary)
        vocab_positions = np.flatnonzero(terms >= 0)
        starts = np.searchsorted(vocab_positions, self.starts)
        counts = np.searchsorted(vocab_positions, self.stops) - starts
        keys = np.sort(
            get_parent_indices(counts) * vocab_size
            + terms[vocab_positions][expand_spans(starts, counts)]
        )
        keys = keys[np.flatnonzero(is_run_start(keys))]
        return keys % vocab_size, np.searchsorted(
            keys, np.arange(len(counts) + 1) * vocab_size
        )

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage that contains each word position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def words(self, passage: int, margin: int) -> list[int]:
        """Return a passage's word hashes, with up to `margin` words of context on each side."""
        row = self.rows[passage]
        start = max(self.starts[passage] - margin, self.bounds[row])
        return self.hashes[
            start : min(self.stops[passage] + margin, self.bounds[row + 1])
        ].tolist()


class _Segments:
    """Benchmark items split into segments: full items first, then the questions alone."""

    def __init__(self, items: pa.Table | pa.RecordBatch, settings: RetrievalConfig):
        pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        words = tokenize_normalised(
            pa.array([part for pair in pairs for part in pair] + [""])
        )
        self.hashes = words.hashes()
        self.part_offsets = words.offsets[:-1]

        question_lengths = words.counts[:-1:2]
        answer_lengths = words.counts[1::2]
        lengths = np.concatenate(
            [question_lengths + answer_lengths, question_lengths * (answer_lengths > 0)]
        )
        num_segments = np.where(
            lengths < settings.gram_words, 0, -(-lengths // settings.segment_words)
        )
        text_indices = get_parent_indices(num_segments)
        self.item_of = np.tile(np.arange(len(items)), 2)[text_indices]
        self.offsets = lengths_to_offsets(
            (lengths[text_indices] + expand_spans(0, num_segments))
            // num_segments[text_indices]
        )
        positions = expand_spans(
            np.tile(self.part_offsets[:-1:2], 2), lengths * (num_segments > 0)
        )
        self.words = self.hashes[positions]
        self.item_offsets = lengths_to_offsets(
            (lengths * (num_segments > 0))[: len(items)]
        )


class _BenchmarkIndex:
    """Benchmark items and the BM25 index of their segments (None if there are no segments)."""

    def __init__(
        self,
        items: pa.Table,
        settings: RetrievalConfig,
        collection_stats: CollectionStats | None,
    ):
        self.settings = settings
        self.ids = items["item_id"].to_pylist()
        segments = _Segments(items, settings)
        self.hashes = segments.hashes
        self.part_offsets = segments.part_offsets
        self.item_of = segments.item_of
        self.index = None
        if len(self.item_of):
            self.index = Bm25Index(segments.words, segments.offsets, collection_stats)

        # Map each n-gram of `run_words` words to the segments that contain its middle word.
        starts, ngram_hashes = _hash_ngrams(
            segments.words, segments.item_offsets, settings.run_words
        )
        order = np.argsort(ngram_hashes, kind="stable")
        midpoints = starts[order] + settings.run_words // 2
        self._run_segments = np.searchsorted(segments.offsets, midpoints, "right") - 1
        self._run_offsets = get_run_offsets(ngram_hashes[order])
        self._runs = pd.Index(ngram_hashes[order[self._run_offsets[:-1]]])

    def _quoted(self, passages: _Passages) -> set[tuple[int, int]]:
        """Return the (passage, segment) pairs with a verbatim match of `run_words` words."""
        starts, hashes = _hash_ngrams(
            passages.hashes, passages.bounds, self.settings.run_words
        )
        ngram_ids = self._runs.get_indexer(hashes)
        passage_ids = passages.holding(starts[ngram_ids >= 0])
        ngram_ids = ngram_ids[ngram_ids >= 0]
        bounds = (
            self._run_offsets[ngram_ids].tolist(),
            self._run_offsets[ngram_ids + 1].tolist(),
        )
        return {
            (passage, segment)
            for passage, start, stop in set(zip(passage_ids.tolist(), *bounds))
            for segment in self._run_segments[start:stop].tolist()
        }

    def _verify(
        self, item: int, passages: list[list[int]], is_verbatim: bool
    ) -> list[float | None] | None:
        """Return the question and answer overlaps, or None if the candidate is not a leak.

        A candidate is a leak if it has enough overlap or a long verbatim match.
        """
        min_overlap = self.settings.min_overlap
        ngram_size = self.settings.gram_words
        start, answer_start, stop = self.part_offsets[2 * item : 2 * item + 3]
        parts = (
            self.hashes[start:answer_start].tolist(),
            self.hashes[answer_start:stop].tolist(),
        )
        match_counts = [
            _count_matched_words(part, passages, ngram_size) for part in parts
        ]
        question_length = answer_start - start
        min_question_matches = max(
            min_overlap * question_length,
            min(question_length, 2 * ngram_size),
            ngram_size,
        )
        if not (
            is_verbatim
            or match_counts[0] >= min_question_matches
            or sum(match_counts) >= min_overlap * (stop - start)
        ):
            return None
        return [
            count / len(part) if part else None
            for count, part in zip(match_counts, parts)
        ]

    def leaks(self, chunk: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the verified leaks in a batch of documents."""
        passages = _Passages(chunk["text"], self.settings.segment_words)
        candidates = defaultdict(list)
        verbatim_pairs = set()
        terms, offsets = passages.queries(self.index)
        for passage, segment, score in self.index.search(
            terms, offsets, self.settings.min_score
        ):
            candidates[passages.rows[passage], self.item_of[segment]].append(
                (passage, score)
            )
        for passage, segment in self._quoted(passages):
            pair = passages.rows[passage], self.item_of[segment]
            score = self.index.score(
                terms[offsets[passage] : offsets[passage + 1]], segment
            )
            candidates[pair].append((passage, score))
            verbatim_pairs.add(pair)
        for (row, item), hits in candidates.items():
            passage_ids, scores = zip(*hits)
            is_verbatim = (row, item) in verbatim_pairs
            margin = max(
                self.settings.gram_words, self.settings.run_words * is_verbatim
            )
            words = [
                passages.words(passage_id, margin) for passage_id in set(passage_ids)
            ]
            if overlaps := self._verify(item, words, is_verbatim):
                yield chunk["doc_id"][row].as_py(), self.ids[item], min(
                    max(scores), 1
                ), *overlaps


def _compute_collection_stats(
    items: DataFrame,
    shard_col: Column,
    num_shards: int,
    settings: RetrievalConfig,
    scratch: ScratchSpace,
) -> Iterator[CollectionStats]:
    """Yield the global segment statistics for each index shard, restricted to its vocabulary."""

    def segment_items(batches):
        for batch in batches:
            segments = _Segments(batch, settings)
            words = to_lists(segments.words.view(np.int64), segments.offsets)
            yield batch["share"].take(segments.item_of), words

    sharded_items = items.withColumn("share", shard_col)
    segments = scratch.store(
        map_batches(sharded_items, segment_items, "share long, words array<long>")
    )
    num_segments, mean_length = segments.agg(
        F.count("*"), F.avg(F.size("words"))
    ).first()
    postings = segments.select(
        "share", F.explode(F.array_distinct("words")).alias("word")
    )
    agg_exprs = F.count("*").alias("holders"), F.collect_set("share").alias("shares")
    doc_freqs = scratch.store(postings.groupBy("word").agg(*agg_exprs))
    for shard_id in range(num_shards):
        shard_freqs = (
            doc_freqs.where(F.array_contains("shares", shard_id))
            .drop("shares")
            .toArrow()
        )
        words = shard_freqs["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        yield CollectionStats(
            num_segments,
            mean_length,
            words[order],
            shard_freqs["holders"].to_numpy()[order],
        )


def _search(texts: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    def search_batches(batches):
        for chunk in rebatch_by_size(batches):
            if benchmark.index and (leaks := list(benchmark.leaks(chunk))):
                yield list(zip(*leaks))

    return write_table(map_batches(texts, search_batches, _LEAK_SCHEMA))


def find_leaks(
    docs: DataFrame, items: DataFrame, settings: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Find the benchmark items leaked into each document.

    A document leaks an item if it contains most of the item, most of its question, or a long
    verbatim match. `items` has an integer `item_id`, a `question` and an `answer`; null text is
    treated as empty. Every passage of every document queries the index, and all items above the
    score threshold are verified. Long verbatim matches are looked up by hash, so they are found
    even below that threshold. Matching ignores case, punctuation and whitespace. The corpus is not
    shuffled.

    Returns `doc_id`, `item_id`, the best `bm25_score`, and the fractions of words matched:
    `question_overlap` and `answer_overlap` (null for a part with no words). Duplicate items count
    once, items with a null ID are still searched, and duplicate documents are each reported.
    """
    text_cols = [sanitize_utf8(name).alias(name) for name in ("question", "answer")]
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    total_bytes = F.sum(F.octet_length(F.concat("question", "answer")) + ROW_BYTES)
    num_shards = (items.agg(total_bytes).first()[0] or 0) // settings.index_bytes + 1
    shard_col = F.pmod(F.xxhash64(*items.columns), F.lit(num_shards))
    sort_keys = [(name, "ascending") for name in items.columns]
    shards = (
        items.where(shard_col == shard_id).toArrow().sort_by(sort_keys)
        for shard_id in range(num_shards)
    )
    with ScratchSpace() as scratch:
        collection_stats = (
            _compute_collection_stats(items, shard_col, num_shards, settings, scratch)
            if num_shards > 1
            else [None]
        )
        leak_dfs = [
            _search(select_texts(docs), _BenchmarkIndex(shard, settings, stats))
            for shard, stats in zip(shards, collection_stats)
        ]
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Drop contaminated documents. If any row has a leak, all rows with its ID are dropped."""
    return joins.anti_join(docs, find_leaks(docs, items, settings))
