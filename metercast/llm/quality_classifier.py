"""An interpretable quality classifier: a generalised additive model with pairwise interactions.

The log-odds of a text are an intercept plus one lookup table entry per feature and per selected
feature pair (Lou, Caruana, Gehrke and Hooker, 2013). Training boosts shallow trees cyclically over
the terms and accumulates each tree into its term's table, so scoring needs no tree traversal.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from metercast.llm import boosting
from metercast.llm.arrays import with_text_columns
from metercast.llm.text_statistics import (
    compute_text_counts,
    build_features,
    labelled_sample,
)

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``tables`` maps each term (one or two feature indices) to per-bin log-odds."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        bins = boosting.to_bins(features, self.edges)
        contributions = (
            table[tuple(bins[list(term)])] for term, table in self.tables.items()
        )
        return boosting.sigmoid(self.intercept + sum(contributions))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_cycles: int = 50,
    n_pairs: int = 4,
    learning_rate: float = 0.05,
    max_bins: int = 64,
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    edges = [boosting.bin_edges(column, max_bins) for column in features.T]
    bins = boosting.to_bins(features, edges)
    model = AdditiveModel(boosting.prior_log_odds(labels), edges, {})
    log_odds = np.full(len(labels), model.intercept)

    def fit_next_tree(term: Term) -> tuple[np.ndarray, float, np.ndarray]:
        shape = [len(edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index(bins[list(term)], shape)
        sums = boosting.gradient_histogram(
            cells, boosting.loss_derivatives(log_odds, labels), np.prod(shape)
        )
        fit_tree = _fit_interval_tree if len(term) == 1 else _fit_quadrant_tree
        return *fit_tree(sums.reshape(2, *shape)), cells

    def boost(terms: list[Term]) -> None:
        for term in terms * n_cycles:
            tree, _, cells = fit_next_tree(term)
            model.tables[term] = model.tables.get(term, 0) + learning_rate * tree
            log_odds[:] += learning_rate * tree.ravel()[cells]

    boost([(feature,) for feature in range(len(edges))])
    pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda pair: -fit_next_tree(pair)[1]
    )
    boost(pairs[:n_pairs])
    return model


def _fit_interval_tree(sums: np.ndarray, depth: int = 2) -> tuple[np.ndarray, float]:
    """Fit a greedy tree on one feature and return its per-bin values and gain."""
    n_bins, total = sums.shape[1], sums.sum(axis=1)
    if depth == 0 or n_bins == 1:
        return np.full(n_bins, boosting.leaf_value(total)), boosting.leaf_gain(total)
    left = sums.cumsum(axis=1)[:, :-1]
    split_bin = 1 + np.argmax(
        boosting.leaf_gain(left) + boosting.leaf_gain(total[:, None] - left)
    )
    values, gains = zip(
        *(
            _fit_interval_tree(child, depth - 1)
            for child in np.hsplit(sums, [split_bin])
        )
    )
    return np.concatenate(values), sum(gains)


def _fit_quadrant_tree(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree that splits both features once and return its per-cell values and gain."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left], 1
    )
    gains = boosting.leaf_gain(quadrants).sum(axis=0)
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    rows, columns = np.indices(gains.shape)
    values = boosting.leaf_value(quadrants[:, :, row, column])
    return values[2 * (rows > row) + (columns > column)], gains[row, column]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Train on the texts of at most ``max_rows`` labelled documents (``doc_id``, ``label``).

    Without usable labels, the model scores every text 0.5.
    """
    return fit_additive_model(*labelled_sample(docs, labels, max_rows))


def classify(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) to every row in a single scan.

    Scores depend only on the text, which is never truncated; null is scored as an empty string.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with the
    same names are overwritten.
    """
    scored = with_text_columns(
        docs,
        "score double",
        lambda texts: {
            "score": model.score(build_features(compute_text_counts(texts)))
        },
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_rejected(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return the rows classified as good quality, with their columns unchanged."""
    classified = classify(docs.select("text", struct("*").alias("row")), model)
    return classified.where("predicted = 1").select("row.*")
