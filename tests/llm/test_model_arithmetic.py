"""The vectorised tree, additive and embedding models match loop-based reference implementations."""

import math
import zlib
from itertools import product

import numpy as np
import pytest

from metercast.llm import language, quality_classifier, quality_rules
from metercast.llm.queries import predicted_languages
from metercast.llm.words import ODD_MULTIPLIER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_df,
    generate_text,
    collect_tuples,
)


@pytest.fixture(scope="module")
def examples():
    """Features with many ties, and noisy labels from one main effect and one interaction."""
    rng = np.random.default_rng(0)
    features = rng.integers(-6, 7, (400, 3)).astype(float)
    signal = 2 * features[:, 0] + features[:, 1] * features[:, 2]
    return features, (signal + rng.normal(0, 5, 400) > 0).astype(float)


@pytest.fixture(scope="module")
def unseen():
    """Test feature values that fall between, on and outside the bin edges."""
    return np.random.default_rng(1).integers(-16, 17, (200, 3)) / 2


def logistic(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def test_forest_scores_match_recursive_tree_traversal(examples, unseen):
    forest = quality_rules.fit_forest(*examples, [1, 0, 0], n_trees=12)

    def traverse(node, row):
        left, right = forest.children[node]
        if left == node:
            return forest.value[node]
        return traverse(
            left if row[forest.feature[node]] <= forest.threshold[node] else right, row
        )

    logits = [
        forest.intercept + sum(traverse(root, row) for root in forest.roots)
        for row in unseen
    ]
    assert forest.score(unseen) == pytest.approx(list(map(logistic, logits)))


def test_stump_selects_split_with_highest_gain(examples):
    features, labels = examples
    stump = quality_rules.fit_forest(features, labels, [0, 0, 0], n_trees=1, depth=1)
    prior = logistic(stump.intercept)

    def compute_gain(split):
        right_mask = features[:, split[0]] > split[1]
        leaves = labels[right_mask], labels[~right_mask]
        return sum(
            (leaf - prior).sum() ** 2 / (len(leaf) * prior * (1 - prior) + 1)
            for leaf in leaves
        )

    (root,) = stump.roots
    best_split = max(product(range(3), np.arange(-5.5, 6)), key=compute_gain)
    assert (stump.feature[root], stump.threshold[root]) == best_split


def test_additive_model_scores_match_per_table_lookups(examples, unseen):
    model = quality_classifier.fit_additive_model(*examples, n_cycles=10, n_pairs=1)

    def reference_score(row):
        bins = [
            sum(edge < value for edge in edges)
            for edges, value in zip(model.edges, row)
        ]
        contributions = (
            table[tuple(bins[n] for n in term)] for term, table in model.tables.items()
        )
        return logistic(model.intercept + sum(contributions))

    assert list(model.tables) == [(0,), (1,), (2,), (1, 2)]
    assert model.score(unseen) == pytest.approx(list(map(reference_score, unseen)))


def test_quadrant_tree_selects_split_pair_with_highest_gain():
    rng = np.random.default_rng(2)
    histograms = np.array([rng.normal(size=(5, 7)), rng.random((5, 7))])

    def compute_gain(row, column):
        halves = (slice(row), slice(row, None)), (slice(column), slice(column, None))
        leaves = (
            histograms[:, rows, columns].sum(axis=(1, 2))
            for rows, columns in product(*halves)
        )
        return sum(gradient**2 / (hessian + 1) / 2 for gradient, hessian in leaves)

    best_gain = max(
        compute_gain(*splits) for splits in product(range(1, 6), range(1, 8))
    )
    assert quality_classifier._fit_quadrant_tree(histograms)[1] == pytest.approx(
        best_gain
    )


@pytest.mark.parametrize("tied", [False, True])
def test_language_predictions_match_mean_subword_embedding_reference(spark, tied):
    rng = np.random.default_rng(3)
    langs = list("abcdefg")
    weights = np.zeros((4, 7)) if tied else rng.normal(size=(4, 7))
    embeddings = np.vstack([np.zeros(4), rng.normal(size=(65_535, 4))])
    model = language.LanguageModel(langs, embeddings, weights, 1.5, 0.2, 0.3)

    def reference_prediction(text):
        words = [b"<" + word + b">" for word in text.encode().lower().split()]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in range(2, 6)
            for i in range(len(w) - n + 1)
        ]
        hashes = (
            int.from_bytes(ngram, "little") * int(ODD_MULTIPLIER) % 2**64
            for ngram in ngrams
        )
        buckets = [bucket for ngram_hash in hashes if (bucket := ngram_hash >> 48)]
        exp_logits = np.exp(
            embeddings[buckets].mean(axis=0) @ weights * 1.5 * len(buckets) ** 0.2
        )
        return langs[exp_logits.argmax()], pytest.approx(
            exp_logits.max() / exp_logits.sum(), rel=5e-3
        )

    texts = [
        generate_text(seed, 1 + 9 * seed, lang)
        for seed in range(8)
        for lang in SYLLABLES
    ]
    result_df = language.identify_language(
        make_df(spark, list(enumerate(texts + EDGE_CASE_TEXTS[3:]))), model
    )
    for text, predicted, score in collect_tuples(
        result_df, "text", "lang_pred", "score"
    ):
        assert (predicted, score) == reference_prediction(text)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    langs = ["fr" if zlib.crc32(str(n).encode()) % 4 == 2 else "en" for n in range(80)]
    rows = [
        (doc_id, generate_text(doc_id, 30, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, lang string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = predicted_languages(spark, str(tmp_path))
    assert set(collect_tuples(result_df, "held_out", "lang_pred")) == {
        (False, "en"),
        (True, "en"),
    }
