"""NumPy building blocks for tasks. A ragged table is its values in a row plus the ``bounds`` between owners."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MIXING_STEPS = (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Turn lengths into the positions at which the owners begin, followed by the total."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Tell for each value which owner it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Chain the integer ranges with the given starts and lengths."""
    bounds = lengths_to_offsets(lengths)
    chained = np.repeat(starts - bounds[:-1], lengths)
    chained += np.arange(bounds[-1])
    return chained


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort integers and drop repeats, several times faster than ``np.unique`` does by hashing."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


def distinct_pairs(
    owners: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs of small non-negative integers and drop repeats."""
    packed = distinct(owners.astype(np.int64) << 32 | values)
    return packed >> 32, packed & 0xFFFFFFFF


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers one to one, with the finalizer of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO)
    for shift, factor in _MIXING_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Turn a ragged table into an Arrow column of lists."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Zip arrays into an Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class PairHashTable:
    """A hash table from pairs of non-negative 32-bit integers to integers, asked a whole array at a time."""

    def __init__(
        self, firsts: np.ndarray, seconds: np.ndarray, values: np.ndarray, missing: int
    ):
        bits = max(4, (3 * len(values)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._mask = 2**bits - 1
        self._keys = np.full(2**bits, -1, np.int64)
        self._values = np.full(2**bits, missing, np.int32)
        keys, slots = self._locate(firsts, seconds)
        while len(keys):
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys = keys[~placed]
            values = values[~placed]
            slots = (slots[~placed] + 1) & self._mask

    def get(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        """Look up pairs, given as two arrays of one shape."""
        keys, slots = self._locate(firsts, seconds)
        found = self._keys[slots]
        probing = np.flatnonzero((found != keys) & (found != -1))
        while len(probing):
            slots[probing] = (slots[probing] + 1) & self._mask
            found = self._keys[slots[probing]]
            probing = probing[(found != keys[probing]) & (found != -1)]
        return self._values[slots].reshape(firsts.shape)

    def get_one(self, first: int, second: int) -> int:
        """Look up a single pair, without the fixed cost of array operations."""
        key = first << 32 | second
        mixed = (key + _GOLDEN_RATIO) % 2**64
        for shift, factor in _MIXING_STEPS:
            mixed = (mixed ^ mixed >> shift) * factor % 2**64
        slot = (mixed ^ mixed >> 31) >> int(self._shift)
        while self._keys.item(slot) not in (key, -1):
            slot = (slot + 1) & self._mask
        return self._values.item(slot)

    def _locate(
        self, firsts: np.ndarray, seconds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (firsts.astype(np.int64) << 32 | seconds).ravel()
        return keys, (splitmix64_mix(keys) >> self._shift).view(np.int64)
