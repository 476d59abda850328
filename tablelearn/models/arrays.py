"""Conversions between Spark's Arrow batches and NumPy arrays."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa


def to_matrix(
    table: pa.Table | pa.RecordBatch, column_names: Sequence[str]
) -> np.ndarray:
    """Convert the given columns to a float64 matrix with one row per table row. Nulls become NaN."""
    values = [np.asarray(table[name], dtype=np.float64) for name in column_names]
    return np.column_stack(values) if values else np.empty((len(table), 0))


def lists_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return np.asarray(combined.flatten(), dtype=np.float64).reshape(len(combined), -1)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest candidate dtype that represents all values exactly."""
    dtypes = [np.uint8, np.int16, np.int32] + [np.float32] * (values.dtype.kind == "f")
    with np.errstate(invalid="ignore", over="ignore"):
        return next(
            (
                downcast
                for downcast in map(values.astype, dtypes)
                if (downcast == values).all()
            ),
            values,
        )


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort indices of integer keys, the distinct keys in ascending order, and their counts."""
    index_bits = len(keys).bit_length()
    keys = keys.astype(np.int64, copy=False)
    if (
        max(int(keys.max(initial=0)), -int(keys.min(initial=0))).bit_length()
        + index_bits
        < 64
    ):
        # Sorting keys with their index packed into the low bits is several times faster than argsort.
        sorted_keys = keys << index_bits | np.arange(len(keys))
        sorted_keys.sort()
        order = sorted_keys & (2**index_bits - 1)
        sorted_keys >>= index_bits
    else:
        order = np.argsort(keys, kind="stable")
        sorted_keys = keys[order]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = sorted_keys[1:] != sorted_keys[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return order, sorted_keys[boundaries[:-1]], np.diff(boundaries)


def to_fixed_length_lists(values: np.ndarray | pa.Array, length: int) -> pa.Array:
    """Split a flat array into lists of the given length."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, np.int32), values
    )


def grouped_lists(
    num_rows: int, row_indices: np.ndarray, values: Mapping[str, np.ndarray]
) -> dict[str, pa.Array]:
    """Group each named array by ``row_indices`` into a list column with ``num_rows`` rows."""
    order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(num_rows + 1)).astype(
        np.int32
    )
    return {
        name: pa.ListArray.from_arrays(offsets, array[order])
        for name, array in values.items()
    }
