import numpy as np

from tessera.functions import vectors


def test_squared_distances_keep_small_ones():
    x = np.random.default_rng(1).normal(size=(50, 8)) + 1000
    y = np.concatenate([x, x + 1e-6])
    exact = ((x[:, None] - y[None]) ** 2).sum(2)
    assert np.allclose(vectors.squared_distances(x, y), exact, rtol=1e-9, atol=0)


def test_rows_are_copied_a_bounded_number_of_times():
    assert [vectors.block_count(n) for n in (0, 2_000, 51_282, 600_000)] == [1, 1, 6, 12]
