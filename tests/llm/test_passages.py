"""Passage deduplication with a sparse suffix array matches a brute-force sliding-window scan."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from metercast.llm import passages
from metercast.llm.queries import repeated_passages
from metercast.llm.suffixes import find_anchors
from metercast.llm.tables import read_table
from metercast.llm.words import Words
from tests.llm.corpus import (
    apply_random_edits,
    make_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
    split_words,
)


def brute_force_passage_dedup(rows, window_size):
    """Yield each row's doc ID, remaining words, repeated word count and removed word count."""

    def iter_windows(words):
        return enumerate(zip(*(words[shift:] for shift in range(window_size))))

    ranks_by_window = defaultdict(set)
    rank = {doc_id: float("inf") if doc_id is None else doc_id for doc_id, _ in rows}
    for doc_id, text in rows:
        for _, window in iter_windows(split_words(text)):
            ranks_by_window[window].add(rank[doc_id])
    for doc_id, text in rows:
        words, repeated, removed = split_words(text), set(), set()
        for start, window in iter_windows(words):
            if len(ranks_by_window[window]) > 1:
                repeated.update(range(start, start + window_size))
            if min(ranks_by_window[window]) < rank[doc_id]:
                removed.update(range(start, start + window_size))
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, remaining_words, len(repeated), len(removed)


@pytest.fixture(scope="module")
def rows():
    """Full and partial copies of a passage, near-duplicates, and texts with few distinct words."""
    rng = random.Random(0)
    passage = split_words(generate_text(0, 120))
    texts = []
    for seed in range(1, 60):
        excerpt = " ".join(
            passage[rng.choice([0, 0, 10, 35]) : rng.choice([49, 50, 85, 120])]
        )
        texts.append(
            f"{generate_text(seed % 40, seed % 30)} {excerpt}\n{generate_text(seed + 99, seed % 7)}"
        )
    texts += [
        apply_random_edits(generate_text(200, 400), seed, seed % 6)
        for seed in range(20)
    ]
    texts += [
        " ".join(rng.choices("ab", [30, 1], k=rng.randint(40, 150))) for _ in range(15)
    ]
    texts += [
        generate_text(n, n % 4) + f" {generate_text(n % 3, n % 3 + 1)}" * 9 * n + " end"
        for n in range(20)
    ]
    texts.append(generate_text(9000, 60_000)[100_000:101_000])
    rng.shuffle(texts)
    return [*enumerate(texts), (None, " ".join(passage)), *make_edge_case_rows()]


@pytest.mark.parametrize(("min_words", "bucket_size"), [(50, 4096), (50, 4), (7, 50)])
def test_remove_repeats_matches_brute_force_with_skewed_seeds(
    spark, rows, min_words, bucket_size
):
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "removed", "spans", "row", "id_key"
    )
    result_df = passages.remove_repeats(docs_df, min_words, bucket_size)
    results = collect_tuples(
        result_df, "doc_id", "text", "n_repeated_words", "n_removed_words", "spans"
    )
    assert {row[-1] for row in results} == {"mine"}
    actual = sort_rows(
        (doc_id, split_words(text), *counts) for doc_id, text, *counts, _ in results
    )
    assert actual == sort_rows(brute_force_passage_dedup(rows, min_words))


def test_repeated_passages_query_matches_brute_force(spark, small):
    rows = collect_tuples(read_table(spark, small, "documents"), "doc_id", "text")
    columns = "doc_id", "text", "n_repeated_words", "n_removed_words"
    results = collect_tuples(repeated_passages(spark, small), *columns)
    actual = sort_rows(
        (doc_id, split_words(text), *counts) for doc_id, text, *counts in results
    )
    assert any(n_removed for *_, n_removed in actual)
    assert actual == sort_rows(brute_force_passage_dedup(rows, 50))


def test_drop_repeats_preserves_first_occurrence_and_other_text(spark):
    passage = generate_text(1, 50)
    rows = [
        (1, f"{passage}\n"),
        (2, f"Ünë\t{passage}  two\n"),
        (3, f"end {passage}"),
        (4, passage),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [*rows, (5, None), (6, ""), (7, " a  b ")]), "removed"
    )
    expected = [
        rows[0],
        (2, "Ünë\ttwo\n"),
        (3, "end"),
        (5, None),
        (6, ""),
        (7, " a  b "),
    ]
    assert collect_tuples(passages.drop_repeats(docs_df)) == [
        (*row, "mine") for row in expected
    ]


def test_periodic_text_produces_few_anchors():
    words = Words(pa.array(["tick tock " * 5000]))
    assert len(find_anchors(words, words.hashes(), 50).word) <= 3


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(passages.remove_repeats(make_df(spark, []))) == []
