"""Compact, lossless encodings of a block's features. Every training pass reads them, so their size drives runtime."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from paysieve.models.arrays import take_unchecked

MAX_LEVELS = 256


class FeatureColumns(NamedTuple):
    """Columnar feature storage with dictionary encoding for low-cardinality features.

    Features flagged by ``is_coded`` are stored as one-byte ``codes`` into ``levels``; the rest are ``plain`` doubles.
    """

    is_coded: np.ndarray
    levels: np.ndarray
    codes: np.ndarray
    plain: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> FeatureColumns:
        """Encode a (features, rows) matrix."""
        distinct = [np.unique(column) for column in columns]
        is_coded = np.array([len(values) <= MAX_LEVELS for values in distinct], bool)
        levels = np.zeros((is_coded.sum(), MAX_LEVELS))
        codes = np.empty((is_coded.sum(), columns.shape[1]), np.uint8)
        for coded_idx, feature in enumerate(np.flatnonzero(is_coded)):
            levels[coded_idx, : len(distinct[feature])] = distinct[feature]
            codes[coded_idx] = distinct[feature].searchsorted(columns[feature])
        return cls(is_coded, levels, codes, columns[~is_coded])

    @classmethod
    def from_bytes(
        cls, row_count: int, is_coded: bytes, levels: bytes, codes: bytes, plain: bytes
    ) -> FeatureColumns:
        """Deserialise from the ``tobytes`` output of each field."""
        return cls(
            np.frombuffer(is_coded, bool),
            np.frombuffer(levels).reshape(-1, MAX_LEVELS),
            np.frombuffer(codes, np.uint8).reshape(-1, row_count),
            np.frombuffer(plain).reshape(-1, row_count),
        )

    def unpacked(self, rows: slice = slice(None)) -> np.ndarray:
        """Decode the selected rows into a (features, rows) matrix."""
        codes = self.codes[:, rows]
        columns = np.empty((len(self.is_coded), codes.shape[1]))
        columns[self.is_coded] = take_unchecked(
            self.levels, codes + MAX_LEVELS * np.arange(len(codes))[:, None]
        )
        columns[~self.is_coded] = self.plain[:, rows]
        return columns


class BitPlanes(NamedTuple):
    """Bin indices packed at each feature's minimum bit width, as one row bitmap per bit, most significant first."""

    row_count: int
    planes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> BitPlanes:
        """Encode a (rows, features) matrix of bin indices."""
        masks = [
            (1 << np.arange(int(high).bit_length())[::-1, None]).astype(np.uint8)
            for high in codes.max(axis=0)
        ]
        planes = [
            np.packbits(column & column_masks, axis=1)
            for column, column_masks in zip(codes.T, masks)
        ]
        return cls(
            len(codes), np.concatenate(planes), np.cumsum([0, *map(len, planes)])
        )

    def unpacked(self, features: np.ndarray) -> np.ndarray:
        """Decode the given ``features`` into a column-major matrix, leaving all other columns zero."""
        columns = np.zeros((len(self.starts) - 1, self.row_count), np.uint8)
        for feature in np.unique(features):
            column = columns[feature]
            for plane in self.planes[self.starts[feature] : self.starts[feature + 1]]:
                column += column
                column += np.unpackbits(plane, count=self.row_count)
        return columns.T

    def at_most(self, feature: int, bins: np.ndarray) -> np.ndarray:
        """Return a bitmap of the rows where ``feature`` is at or below each of ``bins``, without unpacking."""
        planes = list(self.planes[self.starts[feature] : self.starts[feature + 1]])
        is_greater = np.zeros((len(bins), self.planes.shape[1]), np.uint8)
        for bitmap, threshold in zip(
            is_greater, np.minimum(bins, 2 ** len(planes) - 1).tolist()
        ):
            for bit, plane in enumerate(reversed(planes)):
                (np.bitwise_and if threshold >> bit & 1 else np.bitwise_or)(
                    bitmap, plane, out=bitmap
                )
        return ~is_greater
