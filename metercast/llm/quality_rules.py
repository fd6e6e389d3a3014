"""Quality rules: fixed thresholds, followed by gradient-boosted trees over text statistics.

Selected features have monotonic constraints, so more symbols or more repetition can never raise a
score, regardless of noise in the labelled sample.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from metercast.llm import boosting
from metercast.llm.arrays import with_text_columns
from metercast.llm.text_statistics import (
    FEATURES,
    compute_text_counts,
    build_features,
    labelled_sample,
)

# -1: the score is non-increasing in the feature. 1: it is non-decreasing.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "capital_share": -1,
    "exclamation_rate": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
    "distinct_word_share": 1,
}
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays. Both child indices of a leaf point to itself."""

    intercept: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Each level is vectorised over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.children[nodes, (values > self.threshold[nodes]).astype(int)]
        return boosting.sigmoid(self.intercept + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    n_trees: int = 50,
    depth: int = 4,
    learning_rate: float = 0.2,
    max_bins: int = 64,
    min_gain: float = 0.25,
) -> Forest:
    """Fit boosted trees with logistic loss. ``constraints`` holds -1, 0 or 1 for each feature.

    A split on a constrained feature must order its child values accordingly, and their midpoint
    bounds every descendant leaf. This makes each tree, and therefore the ensemble, monotonic.
    """
    edges = [boosting.bin_edges(column, max_bins) for column in features.T]
    bins = boosting.to_bins(features, edges)
    has_edge = (
        np.arange(max_bins) < np.array([len(col_edges) for col_edges in edges])[:, None]
    )
    intercept = boosting.prior_log_odds(labels)
    log_odds = np.full(len(labels), intercept)
    nodes = []

    def grow_tree(
        rows: np.ndarray, remaining_depth: int, low: float, high: float
    ) -> int:
        derivatives = boosting.loss_derivatives(log_odds[rows], labels[rows])
        total = derivatives.sum(axis=1)
        value = np.clip(boosting.leaf_value(total), low, high)
        if remaining_depth:
            sums = np.stack(
                [
                    boosting.gradient_histogram(col_bins[rows], derivatives, max_bins)
                    for col_bins in bins
                ],
                1,
            )
            gains, midpoints = _split_gains(sums, np.array(constraints), low, high)
            gains = np.where(
                has_edge, gains - boosting.leaf_gain(total, value), -np.inf
            )
            feature, split_bin = np.unravel_index(np.argmax(gains), gains.shape)
            if gains[feature, split_bin] > min_gain:
                lower = (low, midpoints[feature, split_bin])
                upper = (midpoints[feature, split_bin], high)
                child_bounds = {
                    0: [(low, high)] * 2,
                    1: [lower, upper],
                    -1: [upper, lower],
                }
                is_right = bins[feature, rows] > split_bin
                branches = zip(
                    (rows[~is_right], rows[is_right]),
                    child_bounds[constraints[feature]],
                )
                children = [
                    grow_tree(child_rows, remaining_depth - 1, *bounds)
                    for child_rows, bounds in branches
                ]
                nodes.append((feature, edges[feature][split_bin], children, 0.0))
                return len(nodes) - 1
        log_odds[rows] += learning_rate * value
        nodes.append((0, np.inf, [len(nodes)] * 2, learning_rate * value))
        return len(nodes) - 1

    roots = [
        grow_tree(np.arange(len(labels)), depth, -np.inf, np.inf)
        for _ in range(n_trees)
    ]
    return Forest(intercept, depth, np.array(roots), *map(np.array, zip(*nodes)))


def _split_gains(
    sums: np.ndarray, constraints: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain (-inf if disallowed) and child value midpoint for each feature and split."""
    left = sums.cumsum(axis=2)
    child_sums = np.stack([left, left[:, :, -1:] - left], 1)
    values = np.clip(boosting.leaf_value(child_sums), low, high)
    allowed = constraints[:, None] * (values[1] - values[0]) >= 0
    gains = boosting.leaf_gain(child_sums, values).sum(axis=0)
    return np.where(allowed, gains, -np.inf), values.mean(axis=0)


def train(
    docs: DataFrame,
    labels: DataFrame,
    constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    max_rows: int = 20_000,
) -> Forest:
    """Train on the texts of at most ``max_rows`` labelled documents (``doc_id``, ``label``).

    Without usable labels every text scores 0.5, so only the fixed thresholds reject documents.
    """
    if unknown := set(constraints) - set(FEATURES):
        raise ValueError(f"no such features: {sorted(unknown)}")
    ordered_constraints = [constraints.get(name, 0) for name in FEATURES]
    return fit_forest(*labelled_sample(docs, labels, max_rows), ordered_constraints)


def judge(
    docs: DataFrame, forest: Forest, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add the ``REPORTED_COUNTS``, ``score``, ``base_failed`` and ``kept`` in a single scan.

    A text fails the fixed thresholds if it is too short or too many of its words are in repeated
    trigrams. It is kept if it passes them and scores at least 0.5. Texts are never truncated; null
    and empty texts have zero counts and fail. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with the same names are overwritten.
    """

    def compute_metrics(texts):
        counts = compute_text_counts(texts)
        return counts | {"score": forest.score(build_features(counts))}

    ddl = ", ".join([*(f"{name} long" for name in REPORTED_COUNTS), "score double"])
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < min_words) | (100 * n_repeated > max_repeat_percent * n_words)
    return with_text_columns(docs, ddl, compute_metrics).withColumns(
        {"base_failed": failed, "kept": ~failed & (col("score") >= 0.5)}
    )
