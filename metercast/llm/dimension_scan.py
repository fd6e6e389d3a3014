"""Nearest-neighbour scan of a block of rotated vectors, pruning after every few dimensions."""

from collections.abc import Iterator
from functools import cache

import numpy as np

BLOCK_WIDTH = 16

_PAIRS_PER_BATCH = 1 << 17
# Round distances to this many bits so floating-point noise from the rotation doesn't break ties.
_DISTANCE_BITS = 16
# Widen radii by this factor so rounding never prunes a tied candidate.
_TOLERANCE_FACTOR = 1 + 1e-4
# Above this fraction of remaining pairs, a dense matrix product is cheaper than gathering them.
_DENSE_FRACTION = 1 / 16
# Upper bound on the rounding error of a matrix product, relative to the squared norms.
_MATMUL_ERROR = 1e-14


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


@cache
def critical_shares(n_blocks: int, significance: float) -> np.ndarray:
    """Return critical values for the fraction of a squared distance in each prefix of blocks.

    Each value is exceeded with probability at most ``significance``. After a random rotation, the
    fraction contributed by d out of D dimensions follows Beta(d / 2, (D - d) / 2).
    """
    grid = np.linspace(0, 1, 513)[1:-1]
    alpha = np.arange(1, n_blocks)[:, None] * BLOCK_WIDTH / 2
    beta = n_blocks * BLOCK_WIDTH / 2 - alpha
    log_density = (alpha - 1) * np.log(grid) + (beta - 1) * np.log1p(-grid)
    cumulative_mass = np.exp(
        log_density - log_density.max(axis=1, keepdims=True)
    ).cumsum(axis=1)
    quantile_idx = (cumulative_mass < (1 - significance) * cumulative_mass[:, -1:]).sum(
        axis=1
    )
    return np.append(grid[quantile_idx] + grid[0], 1.0)


def scan_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    ids: np.ndarray,
    columns: np.ndarray,
    k: int,
    significance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query ids, candidate ids and squared distances for up to ``k`` candidates per query.

    ``queries`` and ``columns`` are indexed by column block, row and dimension. ``radii`` holds the
    maximum squared distance for each query. The null hypothesis is that a candidate lies within
    that radius, so each test prunes a true neighbour with probability at most ``significance``.
    """
    critical_values = critical_shares(len(columns), significance)
    batch_size = max(_PAIRS_PER_BATCH // len(ids), 1)
    for start in range(0, len(query_ids), batch_size):
        batch_ids, batch_queries, radius = (
            query_ids[start : start + batch_size],
            queries[:, start : start + batch_size],
            radii[start : start + batch_size],
        )
        partial = _distance_lower_bounds(batch_queries[0], columns[0])
        n_scanned = 1
        not_self = batch_ids[:, None] != ids
        if len(ids) > k:
            # Tighten the radius to the largest full distance among the first block's top k.
            top_k = np.argpartition(np.where(not_self, partial, np.inf), k - 1, axis=1)[
                :, :k
            ]
            full_distances = _squared_norms(
                batch_queries[:, :, None] - columns[:, top_k]
            ).sum(axis=0)
            radius = np.minimum(radius, full_distances.max(axis=1))
        thresholds = critical_values[:, None] * radius * _TOLERANCE_FACTOR
        active = not_self & (partial <= thresholds[0][:, None])
        while (
            n_scanned < len(columns)
            and np.count_nonzero(active) > _DENSE_FRACTION * active.size
        ):
            partial += _distance_lower_bounds(
                batch_queries[n_scanned], columns[n_scanned]
            )
            active &= partial <= thresholds[n_scanned][:, None]
            n_scanned += 1
        query_idx, row_idx = np.nonzero(active)
        partial = partial[query_idx, row_idx]
        for query_block, column_block, threshold in zip(
            batch_queries[n_scanned:], columns[n_scanned:], thresholds[n_scanned:]
        ):
            partial += _squared_norms(
                query_block.take(query_idx, axis=0) - column_block.take(row_idx, axis=0)
            )
            active = partial <= threshold[query_idx]
            query_idx, row_idx, partial = (
                query_idx[active],
                row_idx[active],
                partial[active],
            )
        squared = sum(
            _squared_norms(query_block[query_idx] - column_block[row_idx])
            for query_block, column_block in zip(batch_queries, columns)
        )
        mantissa, exponent = np.frexp(squared)
        squared = np.ldexp(
            np.ldexp(mantissa, _DISTANCE_BITS).round(), exponent - _DISTANCE_BITS
        )
        order = np.lexsort((ids[row_idx], squared, query_idx))
        nearest = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        if len(nearest):
            yield batch_ids[query_idx[nearest]], ids[row_idx[nearest]], squared[nearest]


def _distance_lower_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one matmul, biased so rounding never overestimates."""
    scaled_norms = [
        _squared_norms(side) * (1 - _MATMUL_ERROR) for side in (left, right)
    ]
    augmented_left = np.column_stack([-2 * left, scaled_norms[0], np.ones(len(left))])
    return (
        augmented_left
        @ np.column_stack([right, np.ones(len(right)), scaled_norms[1]]).T
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)
