import numpy as np

from vecpipe.functions.signs import derived_seed, sign_vector

# First 64 signs of the seed-0 sequence, as published for java.util.Random.
GOLDEN_64 = "--+--+-+-+++--+--+--+++-++-++-++--+--+--+--++---+--++-++--+++---"


def test_second_seed_of_seed_zero():
    assert derived_seed(0) == -4962768465676381896


def test_golden_signs():
    s = sign_vector(0, 784)
    assert "".join("+" if v > 0 else "-" for v in s[:64]) == GOLDEN_64
    assert int((s > 0).sum()) == 406
    assert list(s[:8]) == [-1, -1, 1, -1, -1, 1, -1, 1]


def test_prefix_and_values():
    long = sign_vector(7, 1000)
    assert np.array_equal(sign_vector(7, 10), long[:10])
    assert set(np.unique(long)) <= {-1.0, 1.0}
    assert not np.array_equal(sign_vector(1, 100), sign_vector(0, 100))
