"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) array construction for one shard of text.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and Karkkainen,
Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is *S-type* if it is smaller than the
suffix at the next position and *L-type* if it is larger. An *LMS* (leftmost S-type) suffix is an S-type suffix that
follows an L-type suffix.
"""

import numpy as np

from paysieve.llm.text import concat_ranges

EMPTY, AWAITED = -1, -2
COMPARED_WORDS = 1 << 14


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.uint16)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols, 257)[1:]


def permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in the suffix array, in text order.

    If both suffixes are preceded by the same byte, ``PLCP[i] = PLCP[i - 1] - 1``. Only the remaining (irreducible)
    positions are compared, eight bytes at a time.
    """
    size = len(data)
    previous = np.full(size, size, np.int32)
    previous[suffixes[1:]] = suffixes[:-1]
    preceding_byte = np.concatenate([[-1], data[:-1], [-2]]).astype(np.int16)
    positions = np.flatnonzero(preceding_byte[:size] != preceding_byte[previous])

    words = uint64_windows(data)
    match_ends = np.zeros(size, np.int64)
    left = positions
    right = previous[positions].astype(np.int64)
    while len(positions):
        # Compare more words per iteration as positions finish, so the last few long matches advance quickly.
        offsets = 8 * np.arange(max(1, COMPARED_WORDS // len(positions)))[:, None]
        difference = (
            words[np.minimum(left + offsets, size)]
            ^ words[np.minimum(right + offsets, size)]
        )
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        max_step = 8 * len(offsets)
        step = np.where(equal_bytes < 8, offsets + equal_bytes, max_step).min(axis=0)
        step = np.minimum(step, size - np.maximum(left, right))
        match_ends[positions] = left + step
        active = np.flatnonzero(step == max_step)
        positions = positions[active]
        left = left[active] + max_step
        right = right[active] + max_step
    return np.maximum.accumulate(match_ends) - np.arange(size)


def uint64_windows(data: np.ndarray, padding: int = 1) -> np.ndarray:
    """Read a zero-padded, little-endian uint64 at each byte offset, including ``padding`` offsets past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def _sort_suffixes(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Sort the suffixes of ``symbols``, which must end with a unique 0 sentinel."""
    bucket_sizes = np.bincount(symbols, minlength=alphabet_size)
    if bucket_sizes.max() == 1:
        return np.argsort(symbols)
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    sorter = _InducedSorter(symbols, is_s_type, bucket_sizes)

    # Inducing from unsorted LMS suffixes sorts the LMS substrings; their names form a string at most half as long.
    lms_index = np.full(len(symbols), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_index[
        sorter.induce(lms_positions[np.argsort(symbols[lms_positions], kind="stable")])
    ]
    names = _name_lms_substrings(symbols, lms_positions, lms_order[lms_order >= 0])
    return sorter.induce(lms_positions[_sort_suffixes(names, int(names.max()) + 1)])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(np.append(symbols[:-1] != symbols[1:], True))
    is_ascending = np.append(symbols[:-1] < symbols[1:], True)
    return np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1))


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring (from one LMS position to the next) by its dense rank in the sorted ``order``."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=len(symbols) - 1)[order] + 1
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    candidates = np.flatnonzero(~is_new)[1:]
    lengths = lengths[candidates]
    positions = concat_ranges(starts[candidates], lengths)
    differs = (
        symbols[positions]
        != symbols[
            positions + np.repeat(starts[candidates - 1] - starts[candidates], lengths)
        ]
    )
    is_new[candidates] = np.logical_or.reduceat(differs, np.cumsum(lengths) - lengths)
    ranks = np.cumsum(is_new)
    names = np.empty(len(order), np.uint16 if ranks[-1] < 1 << 16 else np.uint32)
    names[order] = ranks
    return names


class _InducedSorter:
    """Induced sorting for one text. Each symbol's bucket holds its L-type suffixes, then its S-type suffixes."""

    def __init__(
        self, symbols: np.ndarray, is_s_type: np.ndarray, bucket_sizes: np.ndarray
    ) -> None:
        self.symbols = symbols
        self.sizes = bucket_sizes
        self.ends = np.cumsum(bucket_sizes)
        type_counts = np.bincount(
            symbols.astype(np.int64) * 2 + is_s_type, minlength=2 * len(bucket_sizes)
        )
        self.is_larger_slot = np.repeat(
            np.tile([True, False], len(bucket_sizes)), type_counts
        )
        # Indexed by suffix position; the two trailing entries handle the negative indices EMPTY and AWAITED.
        self.follows_smaller = np.concatenate([[False], is_s_type[:-1], [False, False]])
        self.follows_larger = np.concatenate([[False], ~is_s_type[:-1], [False, False]])

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Place the ordered ``lms_suffixes`` at their bucket tails and induce the order of all other suffixes."""
        order = np.where(self.is_larger_slot, AWAITED, EMPTY)
        buckets = self.symbols[lms_suffixes]
        offsets = self.ends - np.cumsum(np.bincount(buckets, minlength=len(self.ends)))
        order[offsets[buckets] + np.arange(len(lms_suffixes))] = lms_suffixes
        self._sweep(order, self.ends - self.sizes, self.follows_larger)
        order = np.where(self.is_larger_slot[::-1], order[::-1], AWAITED)
        order[-1] = len(order) - 1
        self._sweep(order, len(order) - self.ends, self.follows_smaller)
        return order[::-1]

    def _sweep(
        self, order: np.ndarray, heads: np.ndarray, induce_mask: np.ndarray
    ) -> None:
        """Scan ``order`` once, appending the predecessor of each suffix in ``induce_mask`` to its bucket.

        All entries before the first ``AWAITED`` slot are final, so they can be processed in one vectorised step.
        """
        indices = np.arange(len(order))
        cursor, lookahead = 0, 64
        while cursor < len(order):
            ready = order[cursor : cursor + lookahead]
            min_idx = ready.argmin()
            if ready[min_idx] == AWAITED:
                ready = ready[:min_idx]
            cursor = cursor + len(ready)
            lookahead = 2 * len(ready) + lookahead // 4 + 64
            suffixes = ready[induce_mask[ready]] - 1
            if len(suffixes):
                ranks = indices[: len(suffixes)]
                sort_keys = self.symbols[suffixes].astype(np.int64) << 32 | ranks
                sort_keys.sort()
                buckets = sort_keys >> 32
                group_starts = ranks.copy()
                group_starts[1:] *= buckets[1:] != buckets[:-1]
                slots = heads[buckets] + ranks - np.maximum.accumulate(group_starts)
                order[slots] = suffixes[sort_keys & 0xFFFFFFFF]
                np.add.at(heads, buckets, 1)
