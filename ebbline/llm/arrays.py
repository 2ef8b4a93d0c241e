"""Array helpers for code that runs on executors.

Variable-length sequences are stored as one flat array plus an offsets array, `bounds`: sequence `i`
is `flat[bounds[i]:bounds[i + 1]]`. This matches Arrow's memory layout, so the data is not copied.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard


def flatten(values: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary Arrow array as a flat `dtype` array and the offsets of its values."""
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
        values.offset :
    ]
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, ((bounds - bounds[0]) // flat.itemsize).astype(np.int64)


def binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary Arrow array from a flat array and its offsets. Inverse of `flatten`."""
    if flat.nbytes > np.iinfo(np.int32).max:
        raise OverflowError(
            "a single value of over 2 GiB does not fit into a Spark row"
        )
    offsets = (bounds * flat.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_bytes_array(values: pa.Array) -> np.ndarray:
    """Convert a binary Arrow array to a NumPy object array, 10x faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_bounds(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of identical rows across the equal-length `columns`."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def split_into_spans(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices that group sequences into chunks of up to about `size` items, splitting none."""
    num_spans = int(bounds[-1]) // size + 1
    split_points = np.searchsorted(
        bounds, bounds[-1] * np.arange(num_spans) // num_spans
    )
    for start, stop in pairwise(np.unique([*split_points, len(bounds) - 1]).tolist()):
        yield slice(start, stop)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to about `size` bytes of the binary `column`."""
    for batch in batches:
        for span in split_into_spans(flatten(batch[column])[1], size):
            yield batch[span]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because rows can be large."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]


def sort_with_indices(
    keys: np.ndarray, positions: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit keys and return them with their original positions.

    `positions` must be ascending and defaults to 0, 1, ...

    NumPy's sort is several times faster than argsort, so each key's position is packed into its low
    bits. If key bits are dropped to make room, a second pass over the nearly sorted result corrects
    the order.
    """
    key_bits = int(keys.max(initial=0)).bit_length()
    indices = np.arange(len(keys)) if positions is None else positions
    index_bits = int(indices[-1]).bit_length() if len(indices) else 0
    overflow_bits = max(0, key_bits + index_bits - 64)
    if overflow_bits and positions is not None:
        keys, order = sort_with_indices(keys)
        return keys, positions[order]
    packed_keys = keys.view(np.uint64) >> np.uint64(overflow_bits)
    packed_keys <<= np.uint64(index_bits)
    packed_keys |= indices.view(np.uint64)
    packed_keys.sort()
    indices = (packed_keys & np.uint64((1 << index_bits) - 1)).view(np.int64)
    if not overflow_bits:
        packed_keys >>= np.uint64(index_bits)
        return packed_keys.view(keys.dtype), indices
    keys = keys[indices]
    if (keys[:-1] <= keys[1:]).all():
        return keys, indices
    order = np.argsort(keys, kind="stable")
    return keys[order], indices[order]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers as a one-byte width header and zstd-compressed byte planes."""
    dtype = np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
    planes = values.astype(dtype).view(np.uint8).reshape(-1, dtype.itemsize).T
    return bytes([dtype.itemsize]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of `pack` into an array of `dtype`."""
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    return np.stack(planes, axis=1).view(f"<u{width}").ravel().astype(dtype)
