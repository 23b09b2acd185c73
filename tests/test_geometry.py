"""Tests for the per-task k-means step against a NumPy reference implementation."""

import numpy as np
import pytest

from basketwise.functions.geometry import VectorBatch


@pytest.mark.parametrize(("scale", "offset"), [(1, 0), (1, 1e4), (1e-30, 0), (1e30, 0)])
def test_cluster_totals_match_reference_with_ties_and_extreme_scales(scale, offset):
    matrix = np.random.default_rng(0).normal(size=(2000, 20))
    centers = np.vstack([matrix[:30], matrix[:5], matrix[5:10] + 1e-6, matrix[:1] + 50])
    matrix = matrix * scale + offset
    centers = centers * scale + offset
    distances = ((matrix[:, None] - centers) ** 2).sum(axis=2)
    membership = np.float64(
        distances.argmin(axis=1) == np.arange(len(centers))[:, None]
    )
    expected = membership @ np.column_stack(
        [np.ones(len(matrix)), distances.min(axis=1), matrix]
    )
    np.testing.assert_allclose(
        VectorBatch(matrix).cluster_totals(centers), expected, rtol=1e-9
    )


def test_only_ambiguous_points_fall_back_to_double_precision(monkeypatch):
    fallback_counts = []
    original_nearest = VectorBatch.nearest
    monkeypatch.setattr(
        VectorBatch,
        "nearest",
        lambda self, centers: fallback_counts.append(len(self.matrix))
        or original_nearest(self, centers),
    )
    matrix = np.random.default_rng(0).normal(size=(5000, 100))
    assert VectorBatch(matrix).cluster_totals(matrix[:150])[:, 0].sum() == len(matrix)
    assert sum(fallback_counts) < len(matrix) / 100
