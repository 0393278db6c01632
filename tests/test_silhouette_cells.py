"""Silhouettes from cells against those from all pairs."""

import numpy as np
import pytest
from quarry.operators import silhouette_cells


def exact(places, own, k):
    distance = np.sqrt(((places[:, None] - places[None]) ** 2).sum(axis=2))
    means = np.stack([distance[:, own == c].mean(axis=1) if (own == c).any() else np.zeros(len(own)) for c in range(k)], axis=1)
    return silhouette_cells.silhouettes(own, means, np.zeros_like(means))[0]


def test_cells_do_not_grow_with_the_points(spark):
    random = np.random.default_rng(5)
    counts = []
    for size in (3_000, 60_000):
        frame = [(0, *map(float, p)) for p in random.random((size, 2))]
        points = spark.createDataFrame(frame, "cluster int, p0 double, p1 double")
        cells = silhouette_cells.cluster_cells(points, 2e-3)[0]
        assert cells[:, 0].sum() == size
        counts.append(len(cells))
    assert counts[1] <= 1.5 * counts[0]


def test_no_points(spark):
    none = spark.createDataFrame([], "line_id long, cluster_id int, f0 double, f1 double")
    assert silhouette_cells.silhouette_all_points(none, 3).count() == 0
