"""The all-pairs similarity of a layout against brute force, for dense, wide and odd layouts."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.layout import similarity_total


def brute_force(points):
    x = np.array([p for p in points if None not in p and not np.isnan(p).any()])
    d = ((x[:, None] - x[None]) ** 2).sum(-1)
    return ((1 / (1 + d)).sum() - len(x)) / 2


@pytest.mark.parametrize("width", [0.01, 1.0, 8.0, 300.0])
def test_similarity_total_matches_all_pairs(spark, width):
    rng = np.random.default_rng(5)
    points = rng.normal(0, width, (700, 2))
    points[:250] = points[0] + rng.normal(0, width / 50, (250, 2))  # a dense spot
    rows = [tuple(map(float, p)) for p in points] + [(None, 1.0), (float("nan"), 0.0)]
    got = similarity_total(spark.createDataFrame(rows, "x double, y double"))
    assert got == pytest.approx(brute_force(rows), rel=0.02)


def test_similarity_total_of_few_points(spark):
    assert similarity_total(spark.createDataFrame([], "x double, y double")) == 0
    assert similarity_total(spark.createDataFrame([(2.0, 3.0)], "x double, y double")) == 0
    assert similarity_total(spark.createDataFrame([(2.0, 3.0)] * 3, "x double, y double")) == pytest.approx(3)
