"""Converts columns between Arrow batches and NumPy inside a task. Null and NaN map to each other."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike


def to_writable_numpy(column: pa.Array) -> np.ndarray:
    """Return a writable NumPy copy of the column."""
    return column.to_numpy(zero_copy_only=False, writable=True)


def to_feature_matrix(batch: pa.RecordBatch, feature_cols: Sequence[str]) -> np.ndarray:
    """Stack the given columns into a float64 matrix with one column per feature."""
    return np.stack(
        [to_writable_numpy(batch[name]) for name in feature_cols], axis=1, dtype=float
    )


def replace_column_values(
    batch: pa.RecordBatch, columns: Mapping[str, ArrayLike]
) -> pa.RecordBatch:
    """Replace the values of existing numeric columns, broadcasting scalars to all rows."""
    for name, values in columns.items():
        field = batch.schema.field(name)
        column = pa.array(np.full(len(batch), values), field.type, from_pandas=True)
        batch = batch.set_column(batch.schema.get_field_index(name), field, column)
    return batch


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the total length."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
