"""Array-column vector expressions evaluated on the JVM, and distances between blocks of vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)


def dist(a: Column, b: Column) -> Column:
    return F.sqrt(sq_dist(a, b))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def sq_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x)


def block_count(n: int, most: int = 50_000, least: int = 2_000, busy: int = 6) -> int:
    """Blocks into which ``n`` points are dealt when every block meets every other in its own task.

    Each point is copied once per block, so blocks are as large as a task's memory easily holds.
    """
    return max(-(-n // most), min(-(-n // least), busy), 1)


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all rows of ``y``, from one matrix product.

    The product rounds away small distances between long vectors, so those are computed again from the differences.
    """
    finite = np.isfinite(y).all(1)
    middle = y[finite].mean(0) if finite.any() else 0.0
    x, y = x - middle, y - middle
    long_x, long_y = (x * x).sum(1)[:, None], (y * y).sum(1)[:, None]
    out = np.hstack([-2 * x, long_x, np.ones((len(x), 1))]) @ np.hstack([y, np.ones((len(y), 1)), long_y]).T
    a, b = np.nonzero(out <= 1e-4 * (long_x + np.max(long_y, where=np.isfinite(long_y), initial=0)))
    out[a, b] = 0
    for j in range(x.shape[1] if len(a) else 0):
        out[a, b] += (x[a, j] - y[b, j]) ** 2
    return out
