"""Tests for sharing Hessian computation across logistic regression fits on the same rows."""

import numpy as np

from paysieve.models import descent


def test_hessians_are_exact_and_reused_for_identical_curvatures():
    rng = np.random.default_rng(4)
    design = rng.normal(size=(300, 5))
    curvatures = np.outer([1, 1, 1.001, 1e-20], rng.uniform(0.01, 0.25, 300))
    hessians = [
        block for (block,) in descent._hessian_diagonal_blocks(design, curvatures)
    ]
    assert hessians[1] is hessians[0]
    for block, curvature in zip(hessians, curvatures, strict=True):
        np.testing.assert_allclose(block, (design.T * curvature) @ design, rtol=1e-10)


def test_hessians_of_mostly_constant_columns_are_exact_and_use_few_multiplications():
    class CountingArray(np.ndarray):
        """Array that counts scalar multiplications in matrix products involving it or arrays derived from it."""

        products = 0

        def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
            if ufunc is np.matmul:
                CountingArray.products += inputs[0].size * inputs[1].shape[-1]
            kwargs |= (
                {"out": tuple(map(np.asarray, kwargs["out"]))}
                if "out" in kwargs
                else {}
            )
            return np.asarray(
                getattr(ufunc, method)(*map(np.asarray, inputs), **kwargs)
            ).view(CountingArray)

    rng = np.random.default_rng(6)
    sparse_features = rng.integers(1, 9, (2000, 60)) * (rng.random((2000, 60)) < 0.05)
    features = np.c_[
        1e7 * rng.random(2000),
        sparse_features,
        1e6 - sparse_features[:, 0],
        np.full(2000, 3.0),
    ]
    design = np.c_[np.ones(2000), features - features.mean(axis=0)]
    curvatures = rng.uniform(0, 0.25, (6, 2000)) * (
        np.arange(2000) % 6 != np.arange(6)[:, None]
    )
    hessians = list(
        descent._hessian_diagonal_blocks(
            design.view(CountingArray), curvatures.view(CountingArray)
        )
    )
    assert 0 < CountingArray.products < curvatures.size * design.shape[1] ** 2 / 10
    for (block,), curvature in zip(hessians, curvatures, strict=True):
        expected = (design.T * curvature) @ design
        scales = np.sqrt(np.outer(expected.diagonal(), expected.diagonal()))
        assert (np.abs(np.asarray(block) - expected) <= 1e-12 * scales).all()
