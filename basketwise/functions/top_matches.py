"""Executor-side top-k vector search that scores a batch of queries against one block of candidates."""

from collections import defaultdict
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np

from basketwise.functions.matrices import row_slices, squared_norms, normalize_rows

COSINE_DECIMALS = 6
FIRST_TILE, WIDEST_TILE = 64, 1024
AXES_PER_BATCH = 64
# Duplicates of a vector beyond this count go into separate tiles, which are only scanned for very large k.
TYPICAL_DUPLICATE_COUNT = 16

# Each tile holds ascending ``ids``, their ``vectors``, the maximum norm (``longest``), the float32 vectors divided by
# that norm (``scaled``), and the minimum number of lower-id duplicates among its members (``copies_ahead``).
# A tile of similar vectors also holds a unit ``axis`` and the maximum ``angle`` between a member and that axis.
Block = list[dict]


class Matches(NamedTuple):
    """Parallel arrays of query row indexes within the batch, candidate ids and scores."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, indexer: np.ndarray) -> "Matches":
        return Matches(*(column[indexer] for column in self))

    def ranks(self) -> np.ndarray:
        """Return the 1-based rank of each match within its query. ``rows`` must be sorted in ascending order."""
        return _positions_within_runs(np.bincount(self.rows)) + 1


def score_tolerance(n_dims: int) -> float:
    """Return the maximum difference between a float32 score and the final rounded one, relative to the vector norms."""
    return 10.0**-COSINE_DECIMALS + (n_dims + 4) * float(np.finfo(np.float32).eps)


def prepare_block(ids: np.ndarray, vectors: np.ndarray, cosine: bool) -> Block:
    """Split candidates into tiles in descending order of norm."""
    vectors = normalize_rows(vectors) if cosine else vectors
    norms = np.sqrt(squared_norms(vectors))
    duplicate_ranks = _count_preceding_duplicates(ids, vectors)
    order = np.lexsort((-norms, duplicate_ranks // TYPICAL_DUPLICATE_COUNT))
    tiles, start = [], 0
    while start < len(order):
        indices = order[start : start + min(max(2 * start, FIRST_TILE), WIDEST_TILE)]
        tiles.append(_build_tile(indices, ids, vectors, norms, duplicate_ranks))
        start += len(indices)
    return tiles


def prepare_cell(
    ids: np.ndarray, vectors: np.ndarray, axis: np.ndarray, angles: np.ndarray
) -> Block:
    """Split candidates into tiles by their ``angles`` to an axis, so a cosine search can prune whole tiles."""
    vectors = normalize_rows(vectors)
    norms = np.sqrt(squared_norms(vectors))
    duplicate_ranks = np.zeros(len(ids), np.int64)
    return [
        _build_tile(indices, ids, vectors, norms, duplicate_ranks)
        | {"axis": axis, "angle": angles[indices].max()}
        for indices in np.array_split(np.argsort(angles), ceil(len(ids) / WIDEST_TILE))
    ]


def cosine_upper_bound(
    query_axis_cosine: np.ndarray, angle: np.ndarray | float
) -> np.ndarray:
    """Return a non-negative upper bound on a query's cosine similarity to any vector within ``angle`` of an axis."""
    return np.cos((np.arccos(query_axis_cosine.clip(-1, 1)) - angle).clip(0, np.pi / 2))


def find_top_matches(
    queries: np.ndarray,
    top_k: np.ndarray,
    min_scores: np.ndarray,
    block: Block,
    cosine: bool,
) -> Matches:
    """Return each query's ``top_k`` candidates by descending score, then ascending id.

    Candidates scoring below ``min_scores`` may be omitted. Pairs are prefiltered in float32, and only those that may
    enter the top k are scored exactly. Thresholds rise as results accumulate, and a query skips tiles whose norms are
    too small to reach its threshold.
    """
    unit_queries = normalize_rows(queries)
    queries = unit_queries if cosine else queries
    unit_queries_f32 = np.float32(unit_queries)
    axes = [tile["axis"] for tile in block if "axis" in tile]
    axis_cosines = (
        row
        for start in range(0, len(axes), AXES_PER_BATCH)
        for row in axes[start:][:AXES_PER_BATCH] @ unit_queries.T
    )
    norms = np.sqrt(squared_norms(queries))
    min_scores = np.where(norms > 0, min_scores, np.inf)
    top_matches, pending = (
        _match_zero_queries(np.flatnonzero(norms == 0), top_k, block),
        [],
    )
    for tile in block:
        # Scaled scores lie in [-1, 1], so convert each query's minimum score to a threshold on that scale.
        max_scores = norms * tile["longest"]
        thresholds = np.float32(
            (min_scores / np.where(max_scores > 0, max_scores, 1.0)).clip(-2, 2)
            - score_tolerance(queries.shape[1])
        )
        upper_bounds = (
            cosine_upper_bound(next(axis_cosines), tile["angle"])
            if "axis" in tile
            else 1
        )
        active_rows = np.flatnonzero(
            (thresholds <= upper_bounds) & (top_k > tile["copies_ahead"])
        )
        for chunk in row_slices(len(active_rows), len(tile["ids"])):
            rows = active_rows[chunk]
            candidate_mask = (
                unit_queries_f32[rows] @ tile["scaled"].T >= thresholds[rows, None]
            )
            row, column, scores = _compute_exact_scores(
                candidate_mask, queries[rows], top_k[rows], tile["vectors"], cosine
            )
            pending.append(Matches(rows[row], tile["ids"][column], scores))
        if sum(len(matches.rows) for matches in pending) > len(top_matches.rows):
            top_matches, pending = (
                _merge_top_matches([top_matches, *pending], top_k),
                [],
            )
            kth_matches = top_matches.take(
                top_matches.ranks() == top_k[top_matches.rows]
            )
            min_scores[kth_matches.rows] = np.maximum(
                min_scores[kth_matches.rows], kth_matches.scores
            )
    return (
        _merge_top_matches([top_matches, *pending], top_k) if pending else top_matches
    )


def _build_tile(
    indices: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    norms: np.ndarray,
    duplicate_ranks: np.ndarray,
) -> dict:
    indices = indices[np.argsort(ids[indices])]
    tile_vectors = vectors[indices]
    max_norm = norms[indices].max()
    return {
        "ids": ids[indices],
        "vectors": tile_vectors,
        "longest": max_norm,
        "scaled": np.float32(tile_vectors / (max_norm or 1.0)),
        "copies_ahead": duplicate_ranks[indices].min(),
    }


def _compute_exact_scores(
    candidate_mask: np.ndarray,
    queries: np.ndarray,
    top_k: np.ndarray,
    vectors: np.ndarray,
    cosine: bool,
):
    """Return the row indexes, column indexes and exact scores of the pairs in a tile that may enter the top k."""
    if np.count_nonzero(candidate_mask) <= 4 * top_k.sum():
        row, column = np.divmod(np.flatnonzero(candidate_mask), len(vectors))
        left, right = queries[row], vectors[column]
        return (
            row,
            column,
            (
                _round_half_up(np.einsum("ij,ij->i", left, right))
                if cosine
                else _ordered_dot(left, right)
            ),
        )

    # Too many pairs passed the prefilter (no results yet, or tied scores), so keep only each query's top k in this tile.
    scores = (
        _round_half_up(queries @ vectors.T)
        if cosine
        else _ordered_dot(queries[:, None, :], vectors[None, :, :])
    )
    kth_scores = np.sort(scores, axis=1)[
        np.arange(len(scores)), np.maximum(len(vectors) - top_k, 0)
    ][:, None]
    is_above = scores > kth_scores
    is_tied = scores == kth_scores
    top_k_mask = is_above | (
        is_tied & (is_tied.cumsum(axis=1) <= (top_k - is_above.sum(axis=1))[:, None])
    )
    row, column = np.nonzero(top_k_mask & candidate_mask)
    return row, column, scores[row, column]


def _ordered_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum dot products left to right. A matrix product may sum in any order, so identical vectors might not tie."""
    total = left[..., 0] * right[..., 0]
    for i in range(1, left.shape[-1]):
        total += left[..., i] * right[..., i]
    return total


def _round_half_up(cosines: np.ndarray) -> np.ndarray:
    scale = 10.0**COSINE_DECIMALS
    return np.trunc(cosines * scale + np.copysign(0.5, cosines)) / scale + 0.0


def _count_preceding_duplicates(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each candidate, count the identical vectors with lower ids."""
    duplicate_ranks = np.empty(len(ids), np.int64)
    counters = defaultdict(count)
    for row in np.argsort(ids).tolist():
        duplicate_ranks[row] = next(counters[vectors[row].tobytes()])
    return duplicate_ranks


def _match_zero_queries(rows: np.ndarray, top_k: np.ndarray, block: Block) -> Matches:
    """Match all-zero queries to the lowest candidate ids, since every candidate ties at a score of 0."""
    ids = (
        np.sort(np.concatenate([tile["ids"] for tile in block]))
        if block and len(rows)
        else np.empty(0, np.int64)
    )
    counts = np.minimum(top_k[rows], len(ids))
    return Matches(
        np.repeat(rows, counts),
        ids[_positions_within_runs(counts)],
        np.zeros(counts.sum()),
    )


def _merge_top_matches(partial_matches: list[Matches], top_k: np.ndarray) -> Matches:
    merged = Matches(
        *(np.concatenate(column) for column in zip(*partial_matches, strict=True))
    )
    # Sorting by a wide composite integer key and then a narrow one is several times faster than a three-column sort.
    score_ranks, id_ranks = (
        np.unique(values, return_inverse=True)[1]
        for values in (-merged.scores, merged.ids)
    )
    merged = merged.take(np.argsort(score_ranks * len(id_ranks) + id_ranks))
    merged = merged.take(
        np.argsort(merged.rows.astype(np.min_scalar_type(len(top_k))), kind="stable")
    )
    return merged.take(merged.ranks() <= top_k[merged.rows])


def _positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within consecutive runs of the given lengths."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )
