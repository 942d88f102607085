"""Helpers for running vectorised Python over DataFrames in size-bounded Arrow batches."""

import gc
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom.llm.arrays import lengths_to_offsets, get_run_offsets

MEGABYTE = 1 << 20
# Fixed per-row overhead, so that batches of empty texts are also bounded.
ROW_BYTES = 64
# This module is deserialised for each task, so per-worker state is kept in an environment variable.
_FROZEN_WORKER = "SPENDLOOM_FROZEN_WORKER"

# A task function yields its output as tuples of columns, in schema order.
TaskFunction = Callable[..., Iterable[Sequence]]


def sanitize_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, sanitised `text` and `extra_cols` from rows with a non-null ID."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_utf8("text").alias("text"),
        *extra_cols
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size plus row overhead, which operators use to pick a group count."""
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    return docs.agg(F.sum(row_size)).first()[0] or 0


def _concat_batches(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
    return slices[0] if len(slices) == 1 else pa.concat_batches(slices)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting a batch once `column` plus row overhead reaches `size` bytes."""
    pending, pending_bytes = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + size - pending_bytes),
                len(batch),
            )
            pending.append(batch[start:stop])
            pending_bytes += offsets[stop] - offsets[start]
            start = stop
            if pending_bytes >= size:
                yield _concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield _concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch for each run of consecutive rows with the same `key`."""
    pending, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise(get_run_offsets(keys)):
            if pending and keys[start] != current_key:
                yield _concat_batches(pending)
                pending = []
            pending.append(batch[start:stop])
            current_key = keys[start]
    if pending:
        yield _concat_batches(pending)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Yield rows one at a time. Intended for tables whose cells hold entire arrays."""
    for batch in batches:
        yield from batch.to_struct_array()


def freeze_gc_once() -> None:
    """Freeze existing objects so the GC does not rescan loaded libraries after each short task.

    Only the first call in a process has an effect, so garbage from later tasks is still collected.
    """
    if os.environ.get(_FROZEN_WORKER) != str(os.getpid()):
        os.environ[_FROZEN_WORKER] = str(os.getpid())
        gc.collect()
        gc.freeze()


def _wrap_arrow_function(func: TaskFunction, schema: str) -> tuple[Callable, pa.Schema]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(*inputs):
        for columns in func(*inputs):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        # An idle worker would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return wrapper, arrow_schema


def map_batches(df: DataFrame, func: TaskFunction, schema: str) -> DataFrame:
    """Call `func` once per partition with an iterator of its batches."""
    arrow_func, _ = _wrap_arrow_function(func, schema)
    return df.mapInArrow(lambda batches: arrow_func(batches), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: TaskFunction, schema: str
) -> DataFrame:
    """Call `func` with each group as an Arrow table. The caller must bound the group size."""
    arrow_func, arrow_schema = _wrap_arrow_function(func, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches(arrow_func(group), arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: TaskFunction,
    schema: str,
) -> DataFrame:
    """Call `func` with each group of `left_df` and the rows of `right_df` with matching keys."""
    arrow_func, arrow_schema = _wrap_arrow_function(func, schema)

    def process_cogroup(left, right):
        return pa.Table.from_batches(
            arrow_func(left, right) if len(left) else [], arrow_schema
        )

    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )
