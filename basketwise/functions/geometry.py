"""Executor-side distances, cluster assignments and clustering metrics for batches of vectors."""

from functools import cached_property

import numpy as np

from basketwise.functions.matrices import row_slices, squared_norms

# Both are relative to the squared norms involved: the error bound of a distance computed by matrix multiplication,
# and the distance below which that error would affect the leading digits.
ROUNDING, NEARLY_ZERO = 1e-12, 1e-3
# Squared norms between this limit and its reciprocal neither overflow nor underflow in float32.
FLOAT32_SAFE_LIMIT = 1e24


class VectorBatch:
    """A batch of vectors with precomputed squared norms, reusable across sets of cluster centers."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.squares = squared_norms(matrix)

    def nearest(self, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest center index and squared distance. Ties go to the lowest index."""
        labels = np.empty(len(self.matrix), np.int64)
        distances = np.empty(len(self.matrix))
        scales = self.squares + squared_norms(centers).max()
        for chunk, partial_distances in self._excess_distances(centers):
            nearest_idx = partial_distances.argmin(axis=1)
            row_min = partial_distances[np.arange(len(nearest_idx)), nearest_idx]
            within_tolerance = (
                partial_distances <= (row_min + ROUNDING * scales[chunk])[:, None]
            )
            if np.count_nonzero(within_tolerance) > len(nearest_idx):
                rows, columns = np.nonzero(within_tolerance)
                partial_distances[:] = np.inf
                partial_distances[rows, columns] = squared_norms(
                    self.matrix[chunk][rows] - centers[columns]
                )
                nearest_idx = partial_distances.argmin(axis=1)
            labels[chunk], distances[chunk] = nearest_idx, row_min + self.squares[chunk]
        near_zero_rows = np.flatnonzero(distances <= NEARLY_ZERO * self.squares)
        distances[near_zero_rows] = squared_norms(
            self.matrix[near_zero_rows] - centers[labels[near_zero_rows]]
        )
        return labels, distances

    def labels(self, centers: np.ndarray) -> np.ndarray:
        """Return the same labels as ``nearest``, using float32 wherever rounding error cannot change the result."""
        center_sq_norms = squared_norms(centers)
        n_dims = centers.shape[1]
        scales = self.squares + center_sq_norms.max()
        if not (
            1 / FLOAT32_SAFE_LIMIT < center_sq_norms.max()
            and scales.max(initial=0) < FLOAT32_SAFE_LIMIT
        ):
            return self.nearest(centers)[0]
        tolerances = np.float32(2 * (n_dims + 4) * np.finfo(np.float32).eps * scales)
        weights = np.float32(np.column_stack([-2 * centers, center_sq_norms]))
        # A single matrix product counts the candidate nearest centers and sums their indexes.
        aggregator = np.float32([np.ones(len(centers)), np.arange(len(centers))])
        candidate_stats = np.empty((2, len(scales)))
        for chunk in row_slices(len(scales), len(centers)):
            partial_distances = weights @ self._single[chunk].T
            candidate_stats[:, chunk] = aggregator @ np.float32(
                partial_distances <= partial_distances.min(axis=0) + tolerances[chunk]
            )
        labels = np.int64(candidate_stats[1])
        ambiguous_rows = np.flatnonzero(candidate_stats[0] != 1)
        labels[ambiguous_rows] = VectorBatch(self.matrix[ambiguous_rows]).nearest(
            centers
        )[0]
        return labels

    def cluster_totals(self, centers: np.ndarray) -> np.ndarray:
        """Return one row per cluster: point count, sum of squared distances to the center, and vector sum."""
        labels = self.labels(centers)
        n_centers = len(centers)
        sizes, sq_norm_sums = (
            np.bincount(labels, weights, n_centers) for weights in (None, self.squares)
        )
        label_order = np.argsort(
            labels.astype(np.min_scalar_type(n_centers)), kind="stable"
        )
        members = np.split(label_order, sizes.cumsum()[:-1])
        sums = np.array(
            [np.add.reduce(self.matrix.take(rows, axis=0)) for rows in members]
        )
        costs = sq_norm_sums + np.einsum(
            "ij,ij->i", centers, sizes[:, None] * centers - 2 * sums
        )
        for cluster_idx in np.flatnonzero(costs <= NEARLY_ZERO * sq_norm_sums):
            costs[cluster_idx] = squared_norms(
                self.matrix[members[cluster_idx]] - centers[cluster_idx]
            ).sum()
        return np.column_stack([sizes, costs, sums])

    def silhouettes(
        self,
        labels: np.ndarray,
        sizes: np.ndarray,
        means: np.ndarray,
        variances: np.ndarray,
    ) -> np.ndarray:
        """Compute each point's silhouette with squared Euclidean distance. Requires at least two non-empty clusters.

        The mean squared distance to a cluster's members is the squared distance to their mean plus their
        variance, so no pairwise distances are needed.
        """
        neighbor_labels = np.empty_like(labels)
        for chunk, partial_distances in self._excess_distances(means):
            partial_distances += np.where(sizes > 0, variances, np.inf)
            partial_distances[np.arange(len(partial_distances)), labels[chunk]] = np.inf
            neighbor_labels[chunk] = partial_distances.argmin(axis=1)
        intra_dist, inter_dist = (
            squared_norms(self.matrix - means[idx]) + variances[idx]
            for idx in (labels, neighbor_labels)
        )
        intra_dist *= sizes[labels] / np.maximum(sizes[labels] - 1, 1)
        is_defined = (sizes[labels] > 1) & (intra_dist != inter_dist)
        return np.divide(
            inter_dist - intra_dist,
            np.maximum(intra_dist, inter_dist),
            out=np.zeros(len(labels)),
            where=is_defined,
        )

    @cached_property
    def _single(self) -> np.ndarray:
        return np.float32(np.column_stack([self.matrix, np.ones(len(self.matrix))]))

    def _excess_distances(self, centers: np.ndarray):
        """Yield each row slice with its squared distances to all centers, minus each point's squared norm."""
        scaled_centers = -2 * centers.T
        center_sq_norms = squared_norms(centers)
        for chunk in row_slices(len(self.matrix), len(centers)):
            partial_distances = self.matrix[chunk] @ scaled_centers
            partial_distances += center_sq_norms
            yield chunk, partial_distances
