"""Random sampling of candidates from a hyperparameter grid."""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np

SEED = 42
CANDIDATE_COUNT = 100


def draw(
    grid: Mapping[str, Sequence], count: int = CANDIDATE_COUNT, seed: int = SEED
) -> list[dict]:
    """Sample up to ``count`` combinations without replacement. ``RandomState`` is stable across NumPy releases."""
    combinations = list(product(*grid.values()))
    sampled_indices = np.random.RandomState(seed).permutation(len(combinations))[:count]
    return [dict(zip(grid, combinations[idx])) for idx in sampled_indices]
