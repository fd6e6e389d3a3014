"""Shared gradient boosting helpers: feature binning and Newton steps on the logistic loss."""

import numpy as np

# L2 regularization strength for leaf values.
LEAF_L2_PENALTY = 1.0


def bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute approximate quantile bin edges, each at the midpoint of two distinct values.

    The widest gaps also get an edge, since that is where classes tend to separate.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    n_gaps = max_bins // 4
    target_ranks = np.linspace(0, len(values), max_bins - n_gaps + 1)[1:-1]
    edge_idx = np.minimum(
        np.searchsorted(np.cumsum(counts), target_ranks), len(midpoints) - 1
    )
    return midpoints[
        np.union1d(edge_idx, np.argsort(np.diff(distinct))[len(midpoints) - n_gaps :])
    ]


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return bin indices, with one row per feature. A value on an edge falls in the left bin."""
    return np.array(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, features.T)]
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of the positive class, or zero if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def loss_derivatives(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each example's residual (negative gradient) and Hessian, stacked as two rows."""
    probabilities = sigmoid(log_odds)
    return np.array([labels - probabilities, probabilities * (1 - probabilities)])


def gradient_histogram(
    bins: np.ndarray, derivatives: np.ndarray, n_bins: int
) -> np.ndarray:
    """Sum both rows of :func:`loss_derivatives` by bin."""
    return np.array([np.bincount(bins, row, n_bins) for row in derivatives], float)


def leaf_value(sums: np.ndarray) -> np.ndarray:
    """Compute the Newton step for a leaf from its summed derivatives."""
    return sums[0] / (sums[1] + LEAF_L2_PENALTY)


def leaf_gain(sums: np.ndarray, value: np.ndarray | None = None) -> np.ndarray:
    """Compute the loss reduction for a leaf with ``value``, which defaults to the optimal value."""
    value = leaf_value(sums) if value is None else value
    return sums[0] * value - (sums[1] + LEAF_L2_PENALTY) * value**2 / 2
