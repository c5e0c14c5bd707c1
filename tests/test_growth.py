"""Tests for serialising and aggregating the histograms computed by tree training tasks."""

import pickle

import numpy as np
import pytest

from paysieve.models.arrays import SparseSums


@pytest.mark.parametrize("extreme", [0, 127, 128, -128, -129, 2**31, -(2**62)])
def test_sparse_histograms_serialise_compactly_and_sum_exactly(extreme):
    histogram = np.zeros((3, 10_001), np.int64)
    histogram[:, ::50] = extreme
    payload = pickle.dumps(SparseSums.of(histogram))
    assert len(payload) < histogram.size / 3
    np.testing.assert_array_equal(
        np.add(pickle.loads(payload), pickle.loads(payload), dtype=np.int64),
        2 * histogram,
    )
