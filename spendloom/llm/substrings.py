"""Substring deduplication: removes passages that also occur in a document with a smaller id.

A difference cover modulo `v` is a set of residues such that any two positions can be shifted into
the set by the same offset of less than `v`. Two documents that share `window` words therefore share
an anchor: an n-gram of `window - v + 1` words that starts at a cover position in both. Only anchors
are hashed across the whole corpus. The few duplicate anchors are expanded to all windows containing
them, and those windows are matched in the same way. N-grams are compared by 64-bit hash, within
shards assigned by a second, independent hash.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm import joins
from spendloom.llm.arrays import (
    from_lists,
    group_hashes,
    merge_spans,
    mix,
    get_parent_indices,
    get_run_offsets,
    expand_spans,
    to_lists,
)
from spendloom.llm.batches import (
    MEGABYTE,
    rebatch_by_size,
    map_batches,
    map_groups,
    count_text_bytes,
    select_texts,
)
from spendloom.llm.scratch import ScratchSpace, write_table
from spendloom.llm.words import HASH_BASES, TokenizedTexts, compute_rolling_hashes

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# Upper bound on the expected hashes per shard. Typical prose produces a third of this or less.
HASHES_PER_SHARD = 6_000_000

_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,stop:long>>"


def choose_cover_period(window: int) -> int:
    """Return the longest period that keeps anchors at least a third of the window, so few match by chance."""
    return max(
        period for period in DIFFERENCE_COVERS if period <= max(1, 2 * window // 3)
    )


class _TokenizedChunk:
    """A chunk of documents split into words. Positions are word offsets from the chunk's start."""

    def __init__(self, chunk: pa.RecordBatch):
        self.chunk = chunk
        self.words = TokenizedTexts(chunk["text"])
        self.hashes = self.words.hashes()
        self.rows = get_parent_indices(self.words.counts)

    def starts(self, ngram_size: int, min_words: int) -> np.ndarray:
        """Return the start positions of all n-grams in documents with at least `min_words` words."""
        counts = np.where(
            self.words.counts < min_words, 0, self.words.counts - ngram_size + 1
        )
        return expand_spans(self.words.offsets[:-1], counts)

    def anchors(self, window: int) -> np.ndarray:
        """Return the start positions of all anchors."""
        period = choose_cover_period(window)
        starts = self.starts(window - period + 1, window)
        in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
        return starts[
            in_cover[(starts - self.words.offsets[self.rows[starts]]) % period]
        ]

    def marked(self, starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Filter `starts` to the n-grams whose hash is in their document's `marks` column."""
        duplicate_hashes, offsets = from_lists(self.chunk["marks"])
        starts = starts[(np.diff(offsets) > 0)[self.rows[starts]]]
        hashes = compute_rolling_hashes(self.hashes, starts, ngram_size).view(np.int64)
        is_duplicate = pc.is_in(
            hashes + self.rows[starts],
            pa.array(duplicate_hashes + get_parent_indices(np.diff(offsets))),
        )
        return starts[is_duplicate.to_numpy(zero_copy_only=False)]

    def around_marked_anchors(self, window: int) -> np.ndarray:
        """Return the start positions of all windows that contain a duplicate anchor."""
        period = choose_cover_period(window)
        anchors = self.marked(self.anchors(window), window - period + 1)
        rows = self.rows[anchors]
        min_starts = np.maximum(anchors - period + 1, self.words.offsets[rows])
        max_starts = np.minimum(anchors, self.words.offsets[rows + 1] - window)
        starts, stops = merge_spans(min_starts, max_starts + 1)
        return expand_spans(starts, stops - starts)


def _find_duplicate_hashes(
    hashes: np.ndarray, doc_ids: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of cross-document duplicates, and one index per hash from its first document.

    With `spare_first`, an occurrence is only a duplicate if a document with a smaller id has the hash.
    """
    order, group_offsets = group_hashes(hashes)
    group_ids = get_parent_indices(np.diff(group_offsets))
    ordered_doc_ids = doc_ids[order]
    is_later = (
        ordered_doc_ids
        > np.minimum.reduceat(ordered_doc_ids, group_offsets[:-1])[group_ids]
    )
    is_duplicate = (
        is_later
        if spare_first
        else np.logical_or.reduceat(is_later, group_offsets[:-1])[group_ids]
    )
    first_indices = np.empty(len(group_offsets) - 1, np.int64)
    first_indices[group_ids[~is_later]] = order[~is_later]
    return np.sort(order[is_duplicate]), np.sort(first_indices)


def _collect_lists_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple:
    """Return the distinct keys, followed by each column's values collected into one list per key."""
    order = np.argsort(keys, kind="stable")
    offsets = get_run_offsets(keys[order])
    return keys[order[offsets[:-1]]], *(
        to_lists(column[order], offsets) for column in columns
    )


def _find_shared_ngrams(
    texts_df: DataFrame,
    select_starts: Callable[[_TokenizedChunk], np.ndarray],
    ngram_size: int,
    max_hashes: int,
    spare_first: bool,
) -> DataFrame:
    """Return each document's `marks`: hashes of its selected n-grams that occur in another document."""
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(max_hashes // HASHES_PER_SHARD + 1, parallelism)

    def assign_shards(keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) % num_shards).astype(
            np.min_scalar_type(num_shards)
        )

    def partition_hashes(batches):
        for chunk in rebatch_by_size(batches, size=4 * MEGABYTE):
            tokenized = _TokenizedChunk(chunk)
            starts = select_starts(tokenized)
            hashes, shard_keys = (
                compute_rolling_hashes(tokenized.hashes, starts, ngram_size, b)
                for b in HASH_BASES
            )
            doc_ids = chunk["doc_id"].to_numpy()[tokenized.rows[starts]]
            # To avoid skew from hot keys, send each hash to its shard only once per chunk.
            # Duplicates within the chunk are already confirmed and are sharded by document instead.
            local_duplicates, first_indices = _find_duplicate_hashes(
                hashes, doc_ids, spare_first
            )
            output_indices = np.concatenate([local_duplicates, first_indices])
            yield _collect_lists_by_key(
                np.concatenate(
                    [
                        assign_shards(doc_ids[local_duplicates]),
                        assign_shards(shard_keys[first_indices]),
                    ]
                ),
                hashes[output_indices].view(np.int64),
                doc_ids[output_indices],
                (np.arange(len(output_indices)) < len(local_duplicates)).view(np.int8),
            )

    def find_duplicates(shard):
        hashes, doc_ids, is_confirmed = (
            from_lists(column)[0] for column in shard.columns[1:]
        )
        is_duplicate = is_confirmed.astype(bool)
        is_duplicate[
            _find_duplicate_hashes(hashes.view(np.uint64), doc_ids, spare_first)[0]
        ] = True
        yield _collect_lists_by_key(
            assign_shards(doc_ids[is_duplicate]),
            doc_ids[is_duplicate],
            hashes[is_duplicate],
        )

    def group_by_document(shard):
        yield _collect_lists_by_key(
            *(from_lists(column)[0] for column in shard.columns[1:])
        )

    schema = "shard long, hashes array<long>, doc_ids array<long>, settled array<byte>"
    sharded_df = map_batches(texts_df, partition_hashes, schema)
    duplicates_df = map_groups(
        sharded_df,
        ["shard"],
        find_duplicates,
        "shard long, ids array<long>, marks array<long>",
    )
    return map_groups(
        duplicates_df, ["shard"], group_by_document, "doc_id long, marks array<long>"
    )


def _find_duplicate_windows(texts_df: DataFrame, window: int) -> DataFrame:
    """Materialize the hashes of each document's windows that also occur in an earlier document."""
    period = choose_cover_period(window)
    max_words = count_text_bytes(texts_df) // 2
    max_anchors = max_words * len(DIFFERENCE_COVERS[period]) // period
    with ScratchSpace() as scratch:
        anchors_df = scratch.store(
            _find_shared_ngrams(
                texts_df,
                lambda chunk: chunk.anchors(window),
                window - period + 1,
                max_anchors,
                spare_first=False,
            )
        )
        max_windows = period * (anchors_df.agg(F.sum(F.size("marks"))).first()[0] or 0)
        windows_df = _find_shared_ngrams(
            joins.split_by_bloom_filter(texts_df, anchors_df)[1].join(
                anchors_df, "doc_id"
            ),
            lambda chunk: chunk.around_marked_anchors(window),
            window,
            min(max_windows, max_words),
            spare_first=True,
        )
        return write_table(windows_df)


def _remove_word_spans(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray, offsets
) -> Iterator[bytes]:
    """Yield each text with its word spans removed, keeping whitespace before a span if words follow."""
    for row, (begin, end) in enumerate(zip(words.text_starts, words.text_ends)):
        segments = []
        for span in range(offsets[row], offsets[row + 1]):
            segments.append(words.data[begin : words.starts[starts[span]]].tobytes())
            if stops[span] < words.offsets[row + 1]:
                begin = words.starts[stops[span]]
            else:
                begin, segments[-1] = end, segments[-1].rstrip()
        yield b"".join([*segments, words.data[begin:end]])


def _deduplicate_chunk(chunk: pa.RecordBatch, window: int) -> pa.StructArray:
    tokenized = _TokenizedChunk(chunk)
    duplicate_starts = tokenized.marked(tokenized.starts(window, window), window)
    # Insert a one-position gap between documents so adjacent spans only merge within a document.
    shifted_starts = duplicate_starts + tokenized.rows[duplicate_starts]
    starts, stops = merge_spans(shifted_starts, shifted_starts + window + 1)
    rows = tokenized.rows[duplicate_starts[np.searchsorted(shifted_starts, starts)]]
    starts, stops = starts - rows, stops - rows - 1
    offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
    doc_starts = tokenized.words.offsets[rows]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    fields = {
        "text": pa.array(
            _remove_word_spans(tokenized.words, starts, stops, offsets), pa.string()
        ),
        "n_words": tokenized.words.counts,
        "n_removed": np.bincount(rows, stops - starts, len(chunk)).astype(np.int64),
        "removed": to_lists(removed_spans, offsets),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def remove_duplicate_substrings(docs_df: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in an earlier document.

    Words are split on ASCII whitespace and compared verbatim. Earlier means a smaller `doc_id`, and
    windows are matched against the original input. Repeats within a document or between rows with
    the same id are therefore kept, and texts shorter than the window are never modified.

    Returns one row per input row with `doc_id`, the remaining `text` with its original spacing,
    `n_words`, `n_removed`, the `removed` spans of word positions, and the input row as `document`.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    duplicates_df = _find_duplicate_windows(select_texts(docs_df), window)

    @F.arrow_udf(_DEDUP_RESULT_SCHEMA)
    def deduplicate_udf(text: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text, "marks": duplicate_hashes})
        return pa.concat_arrays(
            [_deduplicate_chunk(chunk, window) for chunk in rebatch_by_size([batch])]
        )

    unmatched_df, candidates_df = joins.split_by_bloom_filter(
        select_texts(docs_df, F.struct("*").alias("document")), duplicates_df
    )
    annotated_df = unmatched_df.unionByName(
        candidates_df.join(duplicates_df, "doc_id", "left"), allowMissingColumns=True
    )
    # Mark as nondeterministic, or filter pushdown on the result would evaluate the UDF twice.
    result = deduplicate_udf.asNondeterministic()("text", "marks")
    return annotated_df.select("doc_id", result.alias("cut"), "document").select(
        "doc_id", "cut.*", "document"
    )


def deduplicate_passages(docs_df: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate passages from `docs_df` and drop documents whose words are all removed.

    `n_chars`, if present, is recomputed for modified texts. Other rows are returned unchanged.
    """
    n_removed = F.col("n_removed")
    deduped_df = remove_duplicate_substrings(docs_df, window).filter(
        (n_removed == 0) | (n_removed < F.col("n_words"))
    )
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs_df.columns:
        updated_doc = updated_doc.withField("n_chars", F.length("text"))
    document = F.when(n_removed > 0, updated_doc).otherwise(F.col("document"))
    return deduped_df.select(document.alias("document")).select("document.*")
