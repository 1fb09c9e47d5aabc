"""Vectorized operations on Arrow byte buffers, avoiding per-row Python strings."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2 * 2**20


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of n strings and the n + 1 offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_utf8(strings: pa.Array) -> list[str]:
    """Decode a binary array to Python strings, replacing invalid UTF-8 with U+FFFD."""
    # For short strings, converting via NumPy is ten times as fast as `to_pylist`.
    items = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [item.decode("utf-8", "replace") for item in items]


def concat_segments(strings: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the strings in each segment between consecutive `bounds`."""
    data, offsets = to_byte_buffer(strings)
    return from_byte_buffer(data, offsets[bounds])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive `bounds`. The last bound must equal `len(values)`."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=sums.dtype)
    return sums


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, e.g. lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def iter_block_slices(
    strings: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole strings, about `block_bytes` per slice, to limit working memory."""
    _, offsets = to_byte_buffer(strings)
    block_starts = np.flatnonzero(np.diff(offsets[:-1] // block_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *block_starts.tolist(), len(strings)])
    )


def block_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to blocks of binary strings.

    Each block's result is yielded immediately. Unused memory is released to the OS after each
    batch, since Python workers are reused across tasks.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (func(batch[block]) for block in iter_block_slices(batch))
            pa.default_memory_pool().release_unused()

    udf = F.arrow_udf(process_batches, return_type)
    return lambda column: udf(column.cast("binary"))
