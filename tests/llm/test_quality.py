"""Both quality models train on text features only, and the underlying counts are exact."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from metercast.llm import quality_classifier, quality_rules
from metercast.llm.queries import quality_scores, quality_verdicts
from metercast.llm.tables import read_table
from metercast.llm.text_statistics import compute_text_counts, labelled_sample
from tests.llm.corpus import (
    make_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, label long"


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab é#\n\r\x1c😀", max_size=40), min_size=1, max_size=8
    )
)
def test_counts_match_python_reference(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    actual = zip(*(counts[name] for name in quality_rules.REPORTED_COUNTS))
    assert list(actual) == [reference_counts(text) for text in texts]


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    accuracy = {}
    train_set = (features[:2000], labels[:2000])
    for n_pairs in (0, 1):
        model = quality_classifier.fit_additive_model(*train_set, n_pairs=n_pairs)
        accuracy[n_pairs] = np.mean(
            (model.score(features[2000:]) >= 0.5) == labels[2000:]
        )
    assert (1, 3) in model.tables
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (3000, 3))
    logits = (
        3 * features[:, 0] - 3 * features[:, 1] + 2 * np.sin(9 * features).sum(axis=1)
    )
    labels = (logits + rng.logistic(size=len(logits)) > 0).astype(float)

    def compute_score_deltas(forest, feature_index):
        grid = np.repeat(features[:40, None], 100, axis=1)
        grid[:, :, feature_index] = np.linspace(-1, 1, 100)
        return np.diff(forest.score(grid.reshape(-1, 3)).reshape(40, 100))

    unconstrained, constrained = (
        quality_rules.fit_forest(features, labels, signs)
        for signs in ([0] * 3, [1, -1, 0])
    )
    assert (
        compute_score_deltas(unconstrained, 0).min() < -0.05
        and compute_score_deltas(constrained, 2).min() < -0.05
    )
    assert (
        compute_score_deltas(constrained, 0).min() >= -1e-12
        and compute_score_deltas(constrained, 1).max() <= 1e-12
    )
    assert np.mean((constrained.score(features) >= 0.5) == labels) > 0.8


def test_only_fixed_thresholds_apply_without_labels(spark):
    half_repeated = " ".join(map(str, [*range(60), *range(20)]))
    rows = [
        (1, generate_text(1, 49)),
        (2, generate_text(2, 50)),
        (3, half_repeated),
        (4, half_repeated + " 20"),
    ]
    rows += make_edge_case_rows()
    docs = with_conflicting_columns(
        make_df(spark, rows), "n_words", "score", "kept", "label", "features"
    )
    labels = make_df(spark, [(1, None), (2, 7), (None, 1), (-4, 0)], LABELS_SCHEMA)
    verdicts_df = quality_rules.judge(docs, quality_rules.train(docs, labels))
    expected = []
    for doc_id, text in rows:
        counts = reference_counts(text)
        failed = counts[0] < 50 or 2 * counts[-1] > counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    columns = ["doc_id", *quality_rules.REPORTED_COUNTS, "base_failed", "kept"]
    assert collect_tuples(verdicts_df, *columns) == sort_rows(expected)
    assert [row[-1] for row in expected[:4]] == [False, True, True, False]
    scored_df = quality_classifier.classify(
        docs, quality_classifier.train(docs, labels)
    )
    assert collect_tuples(scored_df, "score", "predicted") == [(0.5, 1)] * len(rows)


def test_classifier_drops_low_quality_docs_and_scores_edge_cases(spark):
    # The low-quality documents are synthetic.
    texts = [
        generate_text(seed, 80).replace(" ", " ### " if seed % 3 == 0 else " ")
        for seed in range(90)
    ]
    docs = with_conflicting_columns(
        make_df(spark, list(enumerate(texts))), "score", "predicted", "row"
    )
    labels = make_df(
        spark, [(seed, int(seed % 3 > 0)) for seed in range(60)] * 2, LABELS_SCHEMA
    )
    model = quality_classifier.train(docs, labels)
    expected = [
        (doc_id, text, "mine", "mine", "mine")
        for doc_id, text in enumerate(texts)
        if doc_id % 3
    ]
    assert collect_tuples(quality_classifier.drop_rejected(docs, model)) == sort_rows(
        expected
    )
    scores = collect_tuples(
        quality_classifier.classify(make_df(spark, make_edge_case_rows()), model),
        "text",
        "score",
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(seed, generate_text(seed, 10 + seed)) for seed in range(40)]
    labels = make_df(spark, [(seed, seed % 2) for seed in range(400)], LABELS_SCHEMA)
    samples = [
        labelled_sample(make_df(spark, rows * n, n_partitions=n), labels, 9)
        for n in (1, 4)
    ]
    assert len(samples[0][1]) == 9
    np.testing.assert_equal(*samples)


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [])
    labels = make_df(spark, [], LABELS_SCHEMA)
    assert (
        collect_tuples(quality_rules.judge(docs, quality_rules.train(docs, labels)))
        == []
    )
    assert (
        collect_tuples(
            quality_classifier.classify(docs, quality_classifier.train(docs, labels))
        )
        == []
    )


def test_predicts_holdout_labels_without_leakage(spark, small, tmp_path):
    labels = read_table(spark, small, "labels")
    true_labels = dict(collect_tuples(labels, "doc_id", "quality"))
    scores = collect_tuples(quality_scores(spark, small))
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, is_holdout, *_ in scores
    )
    correct = [
        true_labels[doc_id] == predicted
        for doc_id, is_holdout, _, predicted in scores
        if is_holdout and doc_id in true_labels
    ]
    assert np.mean(correct) >= 0.97
    flipped_label = expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small}/documents.parquet")
    assert collect_tuples(quality_scores(spark, tmp_path)) == scores


def test_forest_rejects_low_quality_docs_that_pass_fixed_thresholds(spark, small):
    verdicts_df = quality_verdicts(spark, small).join(
        read_table(spark, small, "labels"), "doc_id"
    )
    holdout_df = verdicts_df.where("NOT base_failed AND crc32(string(doc_id)) % 3 = 1")
    confusion_matrix = Counter(collect_tuples(holdout_df, "quality", "kept"))
    assert confusion_matrix[0, False] >= 5
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.02 * confusion_matrix.total()
    )


def test_constraint_on_unknown_feature_raises(spark):
    with pytest.raises(ValueError, match="no such features"):
        quality_rules.train(
            make_df(spark, []), make_df(spark, [], LABELS_SCHEMA), {"typo": 1}
        )
