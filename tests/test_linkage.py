"""Linkages against plain agglomeration: every step searches all pairs of clusters for the closest."""

from __future__ import annotations

import numpy as np
import pytest
from tessera.operators import linkage

COLS = ["x", "y", "z"]


def merge_plainly(x, how):
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    groups, heights = [[i] for i in range(len(x))], []
    while len(groups) > 1:
        best = min((how(apart[np.ix_(a, b)]), i, j) for i, a in enumerate(groups) for j, b in enumerate(groups[:i]))
        heights.append((best[0], len(groups[best[1]]) + len(groups[best[2]])))
        groups[best[2]] = groups[best[2]] + groups.pop(best[1])
    return heights


def frame(spark, x):
    return spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, x double, y double, z double")


@pytest.mark.parametrize("how", ["complete", "average", "single"])
def test_linkages_equal_plain_agglomeration(how):
    x = np.random.default_rng(1).normal(size=(60, 3))
    want = merge_plainly(x, {"complete": np.max, "average": np.mean, "single": np.min}[how])
    got = [(h, n) for _, _, h, n in linkage.agglomerate(x, np.ones(60), how)]
    assert np.allclose(got, want)


def test_equal_points_outliers_and_few_points(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([np.zeros((300, 3)), rng.integers(0, 4, (300, 3)), [[1e6, 0, 0], [1e6, 0, 1]], np.c_[np.zeros(200), rng.normal(size=(200, 2))]])
    got = linkage.single_linkage(frame(spark, x), "id", COLS, size=30).toPandas().sort_values("merge_no")
    assert np.allclose(got["height"], np.sort(linkage.spanning_edges(x)[2])) and got["size"].iloc[-1] == len(x)
    for n in (0, 1, 2):
        assert linkage.single_linkage(frame(spark, x[:n]) if n else frame(spark, x).limit(0), "id", COLS).count() == max(n - 1, 0)
