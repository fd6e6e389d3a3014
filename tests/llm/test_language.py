"""Language identification is accurate on unseen texts, and its confidence scores are calibrated."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from metercast.llm import language
from metercast.llm.queries import predicted_languages
from metercast.llm.tables import read_table
from tests.llm.corpus import (
    SYLLABLES,
    make_df,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_docs(seeds, n_words):
    langs = list(SYLLABLES)
    return [
        (seed, generate_text(seed, n_words, langs[seed % 3]), langs[seed % 3])
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(500, None, "xx"), (501, "123 !", "yy"), (502, "unlabelled", None)]
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            make_labelled_docs(range(150), 40) * 2 + invalid_rows,
            LABELLED_SCHEMA,
        ),
        "draw",
    )
    return language.train(docs_df)


def test_short_unseen_texts_are_identified(spark, model):
    result_df = language.identify_language(
        make_df(spark, make_labelled_docs(range(1000, 1200), 5), LABELLED_SCHEMA), model
    )
    assert model.languages == ["de", "en", "fr"]
    assert (
        np.mean(
            [
                lang == predicted
                for lang, predicted in collect_tuples(result_df, "lang", "lang_pred")
            ]
        )
        >= 0.98
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 30 = 42 😀"), (2, "漢")]
    result_df = language.identify_language(
        with_conflicting_columns(make_df(spark, rows), "score", "lang_pred"), model
    )
    results = collect_tuples(result_df, "text", "lang_pred", "score", "rejected")
    assert len(results) == len(rows)
    for text, *prediction in results:
        if any(map(str.isalpha, text or "")):
            assert prediction[0] in model.languages and 0 < prediction[1] <= 1
        else:
            assert prediction == ["und", 0, True]


def test_indistinguishable_languages_are_rejected(spark):
    def make_ambiguous_docs(seeds):
        rows = make_labelled_docs(seeds, 20)
        rows = [(n, text, lang + str(n % 2) * (lang == "en")) for n, text, lang in rows]
        return make_df(spark, rows, LABELLED_SCHEMA)

    result_df = language.identify_language(
        make_ambiguous_docs(range(1000, 1600)),
        language.train(make_ambiguous_docs(range(600))),
    )
    lang, predicted, score, rejected = map(
        np.array,
        zip(*collect_tuples(result_df, "lang", "lang_pred", "score", "rejected")),
    )
    assert score.mean() == pytest.approx(np.mean(lang == predicted), abs=0.06)
    assert np.mean((lang == predicted)[~rejected]) >= 0.96
    assert rejected[lang == "en0"].mean() > 0.8 and rejected[lang == "de"].mean() < 0.1


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    model = language.train(empty_df)
    assert collect_tuples(language.identify_language(empty_df, model)) == []
    result_df = language.identify_language(make_df(spark, [(1, "text")]), model)
    assert collect_tuples(result_df) == [(1, "text", "und", 0, True)]


def test_held_out_documents_are_identified(spark, small):
    result_df = predicted_languages(spark, small).join(
        read_table(spark, small, "documents"), "doc_id"
    )
    pairs = collect_tuples(result_df.where("held_out"), "lang", "lang_pred")
    assert 200 < len(pairs) < 300
    assert np.mean([lang == predicted for lang, predicted in pairs]) >= 0.98


def test_peak_memory_is_bounded_for_long_unspaced_text_and_100_languages():
    table = np.ones((1 << language._BUCKET_BITS, 1), np.float32) * np.arange(
        101, dtype=np.float32
    )
    text = pa.array(["漢字かな" * 170_000])
    tracemalloc.start()
    try:
        (sums,) = language._sum_over_subwords(text, table)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        sums / sums[1] == pytest.approx(np.arange(101), rel=1e-3) and peak_bytes < 200e6
    )
