"""Bitmap-based assignment of rows to open nodes during tree training.

Each distinct split predicate (feature and bin threshold) is evaluated once per block, however many nodes use it. A
node's row bitmap is then the bitwise AND of its parent's bitmap and that of its own split outcome. This is cheap enough
to recompute in every pass, so row-to-node assignments do not need to be cached.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from paysieve.models.arrays import take_unchecked
from paysieve.models.columns import BitPlanes

BIN_CODES = 256
# Nodes are traversed in small chunks so that their bitmaps stay in the CPU cache.
BITMAP_BYTES_PER_STEP = 2**19


class Paths(NamedTuple):
    """The decision paths from the roots of ``trees`` to a set of target nodes at the same depth.

    ``tests`` holds the distinct predicates on those paths, encoded as ``feature * BIN_CODES + bin``. For the nodes at
    each depth, deepest first, ``parents`` indexes into the level above and ``outcomes`` into ``outcome_bitmaps``.
    """

    trees: np.ndarray
    tests: np.ndarray
    parents: list[np.ndarray]
    outcomes: list[np.ndarray]

    @classmethod
    def to(cls, nodes: np.ndarray, target_ids: np.ndarray) -> Paths:
        """Build the paths to ``target_ids``. Children in ``nodes`` must be in the same order as their parents."""
        parents, predicates, sides = [], [], []
        for _ in range(nodes["depth"][target_ids[0]]):
            parent_ids = nodes["parent"][target_ids]
            predicates.append(
                nodes["feature"][parent_ids].astype(np.int64) * BIN_CODES
                + nodes["threshold"][parent_ids]
            )
            sides.append(target_ids - nodes["left"][parent_ids])
            target_ids, parent_idx = np.unique(parent_ids, return_inverse=True)
            parents.append(parent_idx.astype(np.int32))
        distinct = np.unique(np.concatenate([np.empty(0, np.int64), *predicates]))
        outcomes = [
            (2 * distinct.searchsorted(keys) + side).astype(np.int32)
            for keys, side in zip(predicates, sides)
        ]
        return cls(nodes["tree"][target_ids], distinct, parents, outcomes)

    def diverted(self, redirected: list[int], skipped: list[int]) -> Paths:
        """Return paths in which ``redirected`` targets get their siblings' rows and ``skipped`` targets get no rows."""
        if not self.outcomes:
            return self
        target_outcomes = self.outcomes[0].copy()
        target_outcomes[redirected] ^= 1
        target_outcomes[skipped] = 2 * len(self.tests)
        return self._replace(outcomes=[target_outcomes, *self.outcomes[1:]])

    def outcome_bitmaps(self, codes: np.ndarray | BitPlanes) -> np.ndarray:
        """Return two bitmaps per predicate: the rows of ``codes`` that go left, then those that go right.

        An empty bitmap comes last. All are padded to whole 64-bit words.
        """
        features, bins = np.divmod(self.tests, BIN_CODES)
        is_packed = isinstance(codes, BitPlanes)
        num_bytes = -(-(codes.row_count if is_packed else len(codes)) // 8)
        bitmaps = np.zeros((2 * len(self.tests) + 1, -(-num_bytes // 8)), np.uint64)
        left_bitmaps = bitmaps.view(np.uint8)[::2, :num_bytes]
        for feature, start, count in zip(
            *np.unique(features, return_index=True, return_counts=True)
        ):
            span = slice(start, start + count)
            if is_packed:
                left_bitmaps[span] = codes.at_most(feature, bins[span])
            else:
                left_bitmaps[span] = np.packbits(
                    codes[:, feature].copy() <= bins[span, None].astype(np.uint8),
                    axis=1,
                )
            bitmaps[1::2][span] = ~bitmaps[::2][span]
        return bitmaps

    def occupants(
        self, run: slice, root_bitmaps: np.ndarray, outcomes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices for a ``run`` of target nodes, grouped by node, and each row's node index in the run.

        ``root_bitmaps`` has a row bitmap for each of ``trees``, and ``outcomes`` comes from ``outcome_bitmaps``.
        """
        steps = []
        for level_parents, level_outcomes in zip(self.parents, self.outcomes):
            parent_idx = level_parents[run]
            steps.append((parent_idx - parent_idx[0], level_outcomes[run]))
            run = slice(parent_idx[0], parent_idx[-1] + 1)
        words_per_bitmap = outcomes.shape[1]
        positions = []
        words = []
        padded_roots = np.zeros((len(root_bitmaps[run]), words_per_bitmap), np.uint64)
        padded_roots.view(np.uint8)[:, : root_bitmaps.shape[1]] = root_bitmaps[run]
        for offset, bitmaps in _iter_descendant_bitmaps(
            padded_roots, steps[::-1], outcomes
        ):
            nonzero_idx = np.flatnonzero(bitmaps != 0)
            positions.append(nonzero_idx + offset * words_per_bitmap)
            words.append(take_unchecked(bitmaps, nonzero_idx))
        return _find_set_bits(
            np.concatenate(words), np.concatenate(positions), words_per_bitmap
        )


def _iter_descendant_bitmaps(
    root_bitmaps: np.ndarray,
    steps: list[tuple[np.ndarray, np.ndarray]],
    outcomes: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the deepest level's bitmaps in ordered chunks, each with the index of its first bitmap."""
    stack = [(0, 0, root_bitmaps)]
    while stack:
        depth, offset, bitmaps = stack.pop()
        if depth == len(steps):
            yield offset, bitmaps
        elif 2 * bitmaps.nbytes > BITMAP_BYTES_PER_STEP and (mid := len(bitmaps) // 2):
            stack += [
                (depth, offset + mid, bitmaps[mid:]),
                (depth, offset, bitmaps[:mid]),
            ]
        else:
            parent_idx, outcome_idx = steps[depth]
            start, stop = parent_idx.searchsorted(
                (offset, offset + len(bitmaps))
            ).tolist()
            child_bitmaps = take_unchecked(bitmaps, parent_idx[start:stop] - offset, 0)
            child_bitmaps &= take_unchecked(outcomes, outcome_idx[start:stop], 0)
            stack.append((depth + 1, start, child_bitmaps))


def _find_set_bits(
    words: np.ndarray, positions: np.ndarray, words_per_bitmap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of every set bit within its bitmap, and the index of that bitmap.

    ``positions`` locates each of ``words`` in the flattened bitmaps. Most bytes are zero and are never unpacked.
    """
    bitmap_idx = positions // words_per_bitmap
    word_bytes = words.view(np.uint8)
    nonzero_idx = np.flatnonzero(word_bytes != 0)
    word_idx = nonzero_idx >> 3
    byte_offsets = 8 * (
        positions - bitmap_idx * words_per_bitmap - np.arange(len(words))
    )
    bit_offsets = 8 * (
        nonzero_idx
        + take_unchecked(byte_offsets, word_idx)
        - np.arange(len(nonzero_idx))
    )
    bits = np.flatnonzero(
        np.unpackbits(take_unchecked(word_bytes, nonzero_idx)).view(bool)
    )
    byte_idx = bits >> 3
    return bits + take_unchecked(bit_offsets, byte_idx), take_unchecked(
        take_unchecked(bitmap_idx, word_idx), byte_idx
    )
