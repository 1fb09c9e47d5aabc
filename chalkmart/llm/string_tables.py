"""An array-backed hash table and cache for byte strings, with vectorized lookups.

They use about a third of the memory of a `dict` and allocate no Python object per hit.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chalkmart.llm.buffers import iter_block_slices, to_byte_buffer, positions_in_runs

MAX_KEY_BYTES = 64
"""Longer keys are too rare to be worth storing and would make a table's size unbounded."""

_BYTE_WEIGHTS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, dtype=np.uint64))
_HASH_BATCH_SIZE = 2**16


class StringTable:
    """An open-addressing hash table of distinct strings, with about 30 bytes of overhead each."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.large_binary())
        self._hashes = _hash(self.strings)
        self._bits = len(strings).bit_length() + 1
        home_slots = self._homes(self._hashes)
        order = np.argsort(home_slots)
        ranks = np.arange(len(order))
        # Linear probing continues past the last home slot instead of wrapping around.
        slots = np.maximum.accumulate(home_slots[order] - ranks) + ranks
        self._slots = np.full(slots.max(initial=2**self._bits) + 2, -1, np.int32)
        self._slots[slots] = order

    def find(self, keys: pa.Array, hashes: np.ndarray | None = None) -> np.ndarray:
        """Return each key's index in `strings`, or -1. Hash matches are verified byte for byte."""
        keys = keys.cast(pa.large_binary())
        hashes = _hash(keys) if hashes is None else hashes
        indices = np.full(len(keys), -1, np.int64)
        pending = np.arange(len(keys))
        slots = self._homes(hashes)
        while len(pending):
            occupied = self._slots[slots] >= 0
            pending = pending[occupied]
            slots = slots[occupied]
            entries = self._slots[slots]
            hit = self._hashes[entries] == hashes[pending]
            are_equal = pc.equal(
                self.strings.take(entries[hit]), keys.take(pending[hit])
            )
            hit[np.flatnonzero(hit)] = are_equal.to_numpy(zero_copy_only=False)
            indices[pending[hit]] = entries[hit]
            pending, slots = pending[~hit], slots[~hit] + 1
        return indices

    def _homes(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)


class Cache:
    """Caches computed values for at most `capacity` short string keys.

    Each batch of new results forms its own table. Tables of similar size are merged, but never
    beyond a sixth of the capacity, which bounds the memory a merge needs. When the cache is full,
    the newer half is evicted. Frequent keys tend to be seen first, so they stay cached.
    """

    def __init__(self, capacity: int = 1_500_000):
        self._capacity = capacity
        self._tables: list[tuple[StringTable, pa.Array]] = []

    def __len__(self) -> int:
        return sum(len(values) for _, values in self._tables)

    def get(self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the values for the distinct `keys`, computing all cache misses in one call."""
        keys = keys.cast(pa.large_binary())
        hashes = _hash(keys)
        missing = np.arange(len(keys))
        hit_indices, hit_values = [], []
        for table, values in self._tables:
            entries = table.find(keys.take(missing), hashes[missing])
            hit_indices.append(missing[entries >= 0])
            hit_values.append(values.take(entries[entries >= 0]))
            missing = missing[entries < 0]
        new_keys = keys.take(missing)
        computed = compute(new_keys)
        cacheable = np.flatnonzero(
            pc.binary_length(new_keys).to_numpy() <= MAX_KEY_BYTES
        )
        to_cache = cacheable[: self._capacity // 2]
        self._add(new_keys.take(to_cache), computed.take(to_cache))
        order = np.empty(len(keys), np.int64)
        order[np.concatenate([*hit_indices, missing])] = np.arange(len(keys))
        return pa.concat_arrays([*hit_values, computed]).take(order)

    def _add(self, keys: pa.Array, values: pa.Array) -> None:
        if len(self) + len(keys) > self._capacity:
            while len(self) > self._capacity // 2:
                self._tables.pop()
        max_size = self._capacity // 6
        while self._tables and len(self._tables[-1][1]) <= min(
            2 * len(keys), max_size - len(keys)
        ):
            older_table, older_values = self._tables.pop()
            keys = pa.concat_arrays([older_table.strings, keys])
            values = pa.concat_arrays([older_values, values])
        if len(keys):
            self._tables.append((StringTable(keys), values))


def _hash(strings: pa.Array) -> np.ndarray:
    """Compute a polynomial hash of each string, with well-mixed high bits."""
    hashes = np.empty(len(strings), np.uint64)
    for block in iter_block_slices(strings, _HASH_BATCH_SIZE):
        content, offsets = to_byte_buffer(strings[block])
        weights = _BYTE_WEIGHTS[positions_in_runs(np.diff(offsets)) & 255]
        prefix_sums = np.cumulative_sum(
            weights * content + weights, include_initial=True
        )
        hashes[block] = np.diff(prefix_sums[offsets])
    return hashes
