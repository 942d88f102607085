"""Serializes a model's trees into a single binary value.

A trained forest has thousands of nodes. In a nested column, Spark would process each node
separately on every write, read or shuffle, which costs many times more time and memory.

Trees with any node layout are packed as an Arrow record batch with one row per tree. Forests fitted
per key use a much smaller compact format. Both preserve thresholds and leaf values bit for bit.
"""

import json
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.models.batches import to_writable_numpy
from spendloom.models.forest import LEAF, Forest, build_level_order_forest
from spendloom.schemas import TREES

# Limits how many models a task unpacks at once, as they are many times larger when unpacked.
MODELS_AT_ONCE = 64

# Magic byte identifying the compact format. An Arrow record batch begins with 0xFF.
_COMPACT = b"\x01"

_NODE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "leaf_value": pa.float64(),
    }
)
_TREE = pa.list_(_NODE)
_MODEL = pa.schema({"nodes": _TREE})


def pack_model(trees: pa.ListArray) -> bytes:
    """Serialize one model's trees as an Arrow record batch."""
    return pa.record_batch([trees.cast(_TREE)], schema=_MODEL).serialize().to_pybytes()


def _compress_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Compress integer arrays, with one block per byte plane so that similar bytes are grouped."""
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    parts = []
    for array in arrays:
        unsigned = array.astype("<u8")
        width = (int(unsigned.max(initial=1)).bit_length() + 7) // 8
        parts.append(compressor.compress(bytes([width]) + len(array).to_bytes(4)))
        for plane in unsigned.view(np.uint8).reshape(-1, 8).T[:width]:
            parts += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zlib.Z_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def _decompress_arrays(compressed: bytes) -> Iterator[np.ndarray]:
    data, offset = zlib.decompress(compressed), 0
    while offset < len(data):
        width = data[offset]
        length = int.from_bytes(data[offset + 1 : offset + 5])
        planes = np.frombuffer(data, np.uint8, width * length, offset + 5).reshape(
            width, length
        )
        array = np.zeros((length, 8), np.uint8)
        array[:, :width] = planes.T
        yield array.view("<i8").ravel()
        offset += 5 + planes.size


def pack_forest(forest: Forest, features: Sequence[str]) -> bytes:
    """Serialize a forest from `build_level_order_forest` in the compact format.

    Child indices are omitted because level order implies them. Trees trained on the same history
    share most thresholds and leaf values, so both are dictionary-encoded.
    """
    is_leaf = forest.feature == LEAF
    names = np.frombuffer(json.dumps(list(features)).encode(), np.uint8)
    arrays = [names, np.diff(forest.starts), forest.feature - LEAF]
    for values in (forest.threshold[~is_leaf], forest.value[is_leaf]):
        arrays += np.unique(values.view(np.int64), return_inverse=True)
    return _COMPACT + _compress_arrays(arrays)


def _unpack_model(model: bytes) -> pa.ListArray:
    if not model.startswith(_COMPACT):
        return pa.ipc.read_record_batch(pa.py_buffer(model), _MODEL)["nodes"]
    names, sizes, codes, thresholds, threshold_indices, leaves, leaf_indices = (
        _decompress_arrays(model[1:])
    )
    feature = codes + LEAF
    values = np.empty(len(codes))
    values[feature != LEAF] = thresholds.view("<f8")[threshold_indices]
    values[feature == LEAF] = leaves.view("<f8")[leaf_indices]
    features = json.loads(names.astype(np.uint8).tobytes())
    return build_level_order_forest(sizes, feature, values, values).to_arrow(features)


def get_model_slices(models: pa.Array) -> list[slice]:
    """Return slices that each cover at most `MODELS_AT_ONCE` models and any number of nulls."""
    boundaries = np.flatnonzero(to_writable_numpy(models.is_valid()))[
        MODELS_AT_ONCE::MODELS_AT_ONCE
    ]
    return [
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(models)])
    ]


def _pack_models(models: pa.Array) -> pa.Array:
    unpacked = unpack_models(models)
    return pa.array(
        [pack_model(m.values) if m.is_valid else None for m in unpacked], pa.binary()
    )


def unpack_models(models: pa.Array) -> pa.Array:
    """Deserialize each model into a list of trees. Already unpacked input is returned unchanged."""
    if pa.types.is_list(models.type):
        return models
    trees, offsets = [pa.array([], _TREE)], [0]
    for model in models:
        if model.is_valid:
            trees.append(_unpack_model(model.as_py()))
        offsets.append(offsets[-1] + (len(trees[-1]) if model.is_valid else 0))
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(trees), mask=models.is_null()
    )


def _make_sliced_udf(
    convert: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable:
    def convert_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for models in batches:
            yield from (
                convert(models[row_slice]) for row_slice in get_model_slices(models)
            )

    return F.arrow_udf(convert_all, result_type)


def pack_model_column(trees: Column | str) -> Column:
    """Serialize a column of models to binary."""
    return _make_sliced_udf(_pack_models, "binary")(trees)


def unpack_model_column(trees: Column | str) -> Column:
    """Deserialize a column of models into arrays of trees that can be queried with SQL."""
    return _make_sliced_udf(unpack_models, TREES)(trees)
