"""Slow but simple dense-matrix reference implementation of the factor model's loss and its exact minimization."""

import numpy as np


def build_count_matrix(
    pairs: list[tuple], customer_ids: np.ndarray, product_ids: np.ndarray
) -> np.ndarray:
    """Count lines per customer and product. The ID arrays must be sorted ascending and cover all pairs."""
    counts = np.zeros((len(customer_ids), len(product_ids)))
    row_ids, column_ids = np.array(pairs).T
    np.add.at(
        counts,
        (
            np.searchsorted(customer_ids, row_ids),
            np.searchsorted(product_ids, column_ids),
        ),
        1,
    )
    return counts


def compute_loss(counts: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    scores = x @ y.T
    return (
        scores**2
        + counts
        * (scores**2 - 4 * scores + 0.1 * ((x**2).sum(1)[:, None] + (y**2).sum(1)))
    ).sum()


def solve_nonnegative_factors(counts: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Find the non-negative row factors that minimize the loss, running coordinate descent to convergence."""
    quadratic = np.einsum("up,pi,pj->uij", 1 + counts, y, y, optimize=True)
    quadratic += 0.1 * counts.sum(1)[:, None, None] * np.eye(y.shape[1])
    linear = 2 * counts @ y
    x = np.zeros((len(counts), y.shape[1]))
    while True:
        x_prev = x.copy()
        for i in range(y.shape[1]):
            x[:, i] = np.maximum(
                0,
                x[:, i]
                + (linear[:, i] - (quadratic[:, i] * x).sum(1)) / quadratic[:, i, i],
            )
        if np.abs(x - x_prev).max() < 1e-13:
            return x
