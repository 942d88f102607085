"""Writes and reads a tokenized corpus as Huffman-coded files.

A corpus is a directory of three Parquet tables:

- `frames/` has one file per range partition of documents, in ascending order. Each row is a frame
  of whole documents: their ids and lengths, the encoded payload, and one checkpoint per block.
- `parts/` holds the global token offset of each of those files.
- `code/` holds the code length of every token id, and the block size. It is written last, so a
  partially written corpus cannot be read.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.llm.arrays import lengths_to_offsets, to_binary
from spendloom.llm.batches import rebatch_by_size, iter_rows, map_batches
from spendloom.llm.huffman import HuffmanCode, compute_code_lengths
from spendloom.llm.scratch import ScratchSpace, write_table
from spendloom.llm.tokenizing import extract_token_ids

_FRAME_SCHEMA = (
    "start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " checkpoints array<long>, payload binary"
)


def count_token_ids(tokens_df: DataFrame) -> np.ndarray:
    """Return the frequency of each id in a token table, as an array indexed by token id."""

    def count_partition(batches):
        counts = np.zeros(0, np.int64)
        for chunk in rebatch_by_size(batches, "ids"):
            updated_counts = np.bincount(
                extract_token_ids(chunk)[0], minlength=len(counts)
            )
            updated_counts[: len(counts)] += counts
            counts = updated_counts
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = map_batches(
        tokens_df.select("n_tokens", "ids"), count_partition, "id long, n long"
    )
    ids, totals = (
        c.to_numpy() for c in partial_counts_df.groupBy("id").sum("n").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _encode_frames(
    tokens_df: DataFrame, code_lengths: np.ndarray, block_ids: int
) -> DataFrame:
    def encode(batches):
        codec = HuffmanCode(code_lengths, block_ids)
        tokens_written = 0
        for chunk in rebatch_by_size(batches, "ids"):
            ids, offsets = extract_token_ids(chunk)
            payload, checkpoints = codec.encode(ids)
            doc_ids = chunk["doc_id"].to_numpy()
            yield [tokens_written], [len(ids)], [doc_ids], [np.diff(offsets)], [
                checkpoints
            ], [payload]
            tokens_written += len(ids)

    # Break ties on the stored row index so that even identical rows can be split across partitions.
    sort_keys = ("doc_id", F.xxhash64("ids"), "copy")
    sorted_df = (
        tokens_df.withColumn("copy", F.col("_metadata.row_index"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_batches(sorted_df, encode, _FRAME_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )


def write_token_files(
    tokens_df: DataFrame, path: str, max_code_bits: int = 20, block_ids: int = 256
) -> None:
    """Write a token table to a new directory, sorted by ascending `doc_id`.

    All files share one Huffman code built from global token frequencies. `max_code_bits` caps the
    code length, which bounds the decoding table size. Rows with the same `doc_id` are all written
    consecutively, ordered by a hash of their token ids. An empty table produces an empty corpus.
    """
    with ScratchSpace() as scratch:
        tokens_df = scratch.store(tokens_df.select("doc_id", "n_tokens", "ids"))
        code_lengths = compute_code_lengths(count_token_ids(tokens_df), max_code_bits)
        frames_df = write_table(
            _encode_frames(tokens_df, code_lengths, block_ids), f"{path}/frames"
        )
    part_sizes_df = frames_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    write_table(
        part_sizes_df.select("part", part_start.alias("part_start")), f"{path}/parts"
    )
    code_table = pa.table(
        {"lengths": [code_lengths.tobytes()], "block_ids": [block_ids]}
    )
    write_table(tokens_df.sparkSession.createDataFrame(code_table), f"{path}/code")


def _load_token_files(
    spark: SparkSession, path: str
) -> tuple[DataFrame, np.ndarray, int]:
    """Return the frames with their global `start` offset, the code lengths and the block size."""
    code_lengths, block_ids = spark.read.parquet(f"{path}/code").first()
    # Safe to broadcast: one row per file is smaller than the file listing the driver already holds.
    parts_df = F.broadcast(spark.read.parquet(f"{path}/parts"))
    frames_df = spark.read.parquet(f"{path}/frames").join(parts_df, "part")
    start = F.col("part_start") + F.col("start_in_part")
    return (
        frames_df.withColumn("start", start),
        np.frombuffer(code_lengths, np.uint8),
        block_ids,
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode a whole corpus without a shuffle.

    Returns `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`, packed as
    little-endian unsigned 32-bit integers.
    """
    frames_df, code_lengths, block_ids = _load_token_files(spark, path)

    def decode(batches):
        codec = HuffmanCode(code_lengths, block_ids)
        for frame in iter_rows(batches):
            doc_lengths = frame["doc_tokens"].values.to_numpy()
            offsets = lengths_to_offsets(doc_lengths)
            checkpoints = frame["checkpoints"].values.to_numpy()
            ids = codec.decode(frame["payload"].as_py(), checkpoints, offsets[-1])
            starts = frame["start"].as_py() + offsets[:-1]
            yield frame["doc_ids"].values, starts, doc_lengths, to_binary(ids, offsets)

    return map_batches(
        frames_df, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at positions `[start, stop)`, decoding only the blocks that contain them.

    Returns one row per overlapping frame with `start` (its first position in the range) and `ids`.
    """
    frames_df, code_lengths, block_ids = _load_token_files(spark, path)

    def decode(batches):
        codec = HuffmanCode(code_lengths, block_ids)
        for frame in iter_rows(batches):
            frame_start = frame["start"].as_py()
            low = max(start - frame_start, 0)
            high = min(stop - frame_start, frame["n_tokens"].as_py())
            first_block, block_offset = divmod(low, block_ids)
            checkpoints = frame["checkpoints"].values.to_numpy()[
                first_block : -(-high // block_ids)
            ]
            ids = codec.decode(
                frame["payload"].as_py(), checkpoints, block_offset + high - low
            )
            yield [frame_start + low], [ids[block_offset:].tobytes()]

    overlap_stop = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    overlapping_df = frames_df.filter(F.greatest("start", F.lit(start)) < overlap_stop)
    return map_batches(overlapping_df, decode, "start long, ids binary")
