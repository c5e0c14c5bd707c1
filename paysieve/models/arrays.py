"""Small NumPy helpers for the code that runs inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def as_matrix(features: pa.Array) -> np.ndarray:
    """View an Arrow batch of equally long feature arrays as a rows-by-features matrix."""
    values = features.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(features), len(values) // max(len(features), 1))


def as_bytes(features: pa.Array) -> pa.Array:
    """Each array of doubles as one binary value. A null inside an array becomes NaN, as in ``as_matrix``."""
    values = features.values.to_numpy(zero_copy_only=False)
    offsets = features.offsets.to_numpy().astype(np.int64)
    is_valid = np.packbits(
        features.is_valid().to_numpy(zero_copy_only=False), bitorder="little"
    )
    buffers = [
        pa.py_buffer(part) for part in (is_valid, offsets * values.itemsize, values)
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(features), buffers).cast(
        pa.binary()
    )


def as_lists(features: pa.Array) -> pa.Array:
    """The inverse of ``as_bytes``. Arrays of numbers pass unchanged."""
    if features.type not in (pa.binary(), pa.large_binary()):
        return features
    features = features.cast(pa.large_binary())
    is_valid, offsets, content = features.buffers()
    offsets = np.frombuffer(offsets, np.int64, features.offset + len(features) + 1) // 8
    values = pa.array(np.frombuffer(content, float, offsets[-1]))
    buffers = [is_valid, pa.py_buffer(offsets)]
    return pa.Array.from_buffers(
        pa.large_list(values.type),
        len(features),
        buffers,
        offset=features.offset,
        children=[values],
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities that belong to log odds."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash (the SplitMix64 finaliser). All randomness comes from it, so a retried task repeats itself."""
    mixed = np.asarray(values).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def take_unchecked(
    values: np.ndarray, places: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """``values[places]`` without the bounds check, which would take two thirds of the time."""
    return values.take(places, axis, mode="wrap")


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Consecutive numbers from each of ``starts``, as many as its size, in one array."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


@dataclass(frozen=True)
class SparseSums:
    """An integer array packed for a shuffle: a bitmap of what is not zero, and those ``values`` in the smallest type.

    NumPy's functions take it for the array itself.
    """

    shape: tuple[int, ...]
    is_filled: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray) -> SparseSums:
        """Pack an array."""
        is_filled = sums != 0
        values = take_unchecked(sums, np.flatnonzero(is_filled))
        kind = np.min_scalar_type(
            min(values.min(initial=0), -values.max(initial=0) - 1)
        )
        return cls(sums.shape, np.packbits(is_filled), values.astype(kind))

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        sums = np.zeros(self.shape, self.values.dtype if dtype is None else dtype)
        sums.ravel()[
            np.flatnonzero(np.unpackbits(self.is_filled).view(bool))
        ] = self.values
        return sums
