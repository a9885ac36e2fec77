import tracemalloc

import numpy as np

from marketlens.operators.smoothing import loess, nearest


def test_nearest_points_are_found_side_by_side():
    x = np.sort(np.random.default_rng(1).choice(900, 200, replace=False)).astype(float)
    for q in (3, 40, 200):
        for at, begin in zip(x, nearest(x, q)):
            assert np.allclose(np.sort(np.abs(x[begin:begin + q] - at)), np.sort(np.abs(x - at))[:q])


def test_memory_of_a_long_series_stays_small():
    x = np.arange(5000.0)
    tracemalloc.start()
    smooth = loess(x, 3 * x + 1, 0.2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(smooth, 3 * x + 1)
    assert most < 20e6
