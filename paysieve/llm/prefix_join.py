"""Adaptive prefix filtering for set-similarity joins within a single task.

See Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). Tokens are globally ordered by ascending frequency.
If two sets meet the overlap threshold, their minimal prefixes share a token, and prefixes extended by ``m - 1`` tokens
share ``m``. Longer prefixes need more lookups but produce fewer candidates, so ``m`` is chosen per set.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from paysieve.llm.text import concat_ranges

MAX_MATCHES = 16


class TokenSet(NamedTuple):
    """A token set. Tokens unique to this set are omitted from ``tokens`` but counted in ``size``."""

    label: int
    size: int
    tokens: np.ndarray
    prefix: int
    matches: int


def min_overlap(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens a set must share with any similar set."""
    return -(-size * threshold.numerator // threshold.denominator)


def choose_matches(frequencies: np.ndarray, prefix: int) -> int:
    """Choose the required number of prefix matches that minimises estimated cost, given the token frequencies.

    Each prefix token scans one posting per other set containing it. Requiring ``m`` matches leaves at most one
    candidate per ``m`` postings, and the cost of verifying a candidate equals the set's token count.
    """
    n_postings = np.cumsum(frequencies[: prefix + MAX_MATCHES - 1] - 1)[prefix - 1 :]
    n_candidates = n_postings / np.arange(1, len(n_postings) + 1)
    return int(np.argmin(n_postings + n_candidates * len(frequencies))) + 1


def spanning_links(
    sets: Sequence[TokenSet], threshold: Fraction, split: int = 0
) -> Iterator[tuple[int, int]]:
    """Return an edge from each non-root label to the smallest label in its connected component of similar sets.

    If ``split`` is nonzero, only ``sets[:split]`` and ``sets[split:]`` are compared with each other. Candidates already
    in the same component are skipped, so a near-duplicate group needs one verification per member.
    """
    index = _PrefixIndex(sets, threshold, split)
    labels = [token_set.label for token_set in sets]
    roots = np.array(labels)
    for probe_idx in index.probing:
        candidates = index.candidates(probe_idx, roots != roots[probe_idx])
        while len(candidates):
            candidate_idx = candidates[0]
            candidates = candidates[1:]
            if _overlap(
                sets[probe_idx].tokens, sets[candidate_idx].tokens
            ) >= index.needed(probe_idx, candidate_idx):
                min_root, max_root = sorted((roots[probe_idx], roots[candidate_idx]))
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]
    return iter(
        {(label, root) for label, root in zip(labels, roots.tolist()) if label != root}
    )


def similar_pairs(
    sets: Sequence[TokenSet],
    threshold: Fraction,
    split: int,
    pair_filter: Callable[[int, int], bool],
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and Jaccard similarity of each similar pair accepted by ``pair_filter``.

    See ``spanning_links`` for ``split``.
    """
    index = _PrefixIndex(sets, threshold, split)
    all_eligible = np.ones(len(sets), bool)
    for probe_idx in index.probing:
        for candidate_idx in index.candidates(probe_idx, all_eligible).tolist():
            if pair_filter(probe_idx, candidate_idx):
                overlap = _overlap(sets[probe_idx].tokens, sets[candidate_idx].tokens)
                if overlap >= index.needed(probe_idx, candidate_idx):
                    yield probe_idx, candidate_idx, overlap / (
                        sets[probe_idx].size + sets[candidate_idx].size - overlap
                    )


class _PrefixIndex:
    """An inverted index of extended prefixes. Each set whose index is in ``probing`` probes for earlier sets."""

    def __init__(
        self, sets: Sequence[TokenSet], threshold: Fraction, split: int
    ) -> None:
        self.split = split
        self.probing = range(max(split, 1), len(sets))
        self.share_of_both = threshold / (1 + threshold)
        self.sizes, self.shared, self.matches = np.array(
            [(s.size, len(s.tokens), s.matches) for s in sets]
        ).T
        self.probes = [s.tokens[: s.prefix + s.matches - 1] for s in sets]

        prefixes = self.probes[: split or None]
        keys = np.concatenate(prefixes)
        set_indices = np.repeat(
            np.arange(len(prefixes)), [len(probe) for probe in prefixes]
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.holders = set_indices[order]

    def needed(self, probe_idx: int, others: int | slice) -> np.ndarray:
        """Return the overlap the probe set needs with each of ``others`` to meet the similarity threshold."""
        return min_overlap(
            self.sizes[others] + self.sizes[probe_idx], self.share_of_both
        )

    def candidates(self, probe_idx: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the indices of eligible sets that pass the size and prefix filters, by descending match count."""
        others = slice(self.split or probe_idx)
        probe = self.probes[probe_idx]
        can_match = is_eligible[others] & (
            self.needed(probe_idx, others)
            <= np.minimum(self.shared[others], self.shared[probe_idx])
        )
        if not can_match.any():
            return np.empty(0, np.intp)
        starts = np.searchsorted(self.keys, probe)
        postings = self.holders[
            concat_ranges(starts, np.searchsorted(self.keys, probe, "right") - starts)
        ]
        match_counts = np.bincount(postings, minlength=others.stop)[others]
        candidates = np.flatnonzero(
            can_match
            & (
                match_counts
                >= np.minimum(self.matches[others], self.matches[probe_idx])
            )
        )
        return candidates[np.argsort(-match_counts[candidates])]


def _overlap(first: np.ndarray, second: np.ndarray) -> int:
    merged = np.sort(np.concatenate([first, second]))
    return np.count_nonzero(merged[1:] == merged[:-1])
