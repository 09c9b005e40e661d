"""Algebraic properties of the kernels, checked on generated inputs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from vecpipe.functions.kernels import fft_half_real, first_argmax, padded_width, random_fft_block, rectify
from vecpipe.functions.signs import sign_vector

finite = st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)


def matrices(min_width=1, max_width=70):
    return st.integers(min_width, max_width).flatmap(
        lambda d: arrays(np.float64, st.tuples(st.integers(1, 6), st.just(d)), elements=finite)
    )


@settings(max_examples=60, deadline=None)
@given(matrices(), st.floats(-3, 3), st.floats(-3, 3))
def test_fft_is_linear_and_bin0_is_the_sum(x, a, b):
    y = x[::-1].copy()
    scale = np.abs(x).sum() * (abs(a) + abs(b) + 1) + 1
    lhs = fft_half_real(a * x + b * y)
    rhs = a * fft_half_real(x) + b * fft_half_real(y)
    assert np.abs(lhs - rhs).max(initial=0) <= 1e-9 * scale
    if x.shape[1] > 1:
        assert np.allclose(fft_half_real(x)[:, 0], x.sum(axis=1), rtol=1e-12, atol=1e-6)
    assert fft_half_real(x).shape[1] == padded_width(x.shape[1]) // 2


@settings(max_examples=40, deadline=None)
@given(matrices(), st.integers(-(2**40), 2**40))
def test_signs_twice_is_identity(x, seed):
    s = sign_vector(seed, x.shape[1])
    assert np.array_equal(x * s * s, x)
    low = random_fft_block(x, s, -np.inf, 0.0)
    assert np.allclose(low, fft_half_real(x * s))


@settings(max_examples=40, deadline=None)
@given(matrices(), st.floats(-10, 10), st.floats(-10, 10))
def test_rectifier_floor_and_shift(x, floor, alpha):
    r = rectify(x, floor, alpha)
    assert (r >= floor).all()
    assert np.array_equal(r, np.maximum(floor, x - alpha))


@given(st.integers(1, 10), st.integers(2, 12))
def test_argmax_of_indicators_is_the_class(cls, k):
    cls = min(cls, k)
    ind = -np.ones((1, k))
    ind[0, cls - 1] = 1.0
    assert first_argmax(ind)[0] + 1 == cls


@settings(max_examples=30, deadline=None)
@given(arrays(np.float64, st.tuples(st.integers(8, 30), st.integers(1, 5)), elements=st.floats(-100, 100)),
       arrays(np.float64, st.tuples(st.just(30), st.integers(1, 3)), elements=st.floats(-5, 5)))
def test_normal_equations_residual_is_orthogonal(a, b):
    b = b[: a.shape[0]]
    ata = a.T @ a
    if np.linalg.cond(ata) > 1e8:
        return
    w = np.linalg.solve(ata, a.T @ b)
    assert np.abs(a.T @ (a @ w - b)).max() <= 1e-6 * (np.abs(a).max() ** 2 * a.shape[0] * (np.abs(b).max() + 1) + 1)
