"""Automaton-based phrase deduplication matches a sequential sliding-window scan."""

import random
from itertools import groupby

import pyarrow as pa
import pytest

from metercast.llm import phrases, queries_sql
from metercast.llm.phrase_dedup import _rebatch_by_anchor, remove_repeated_phrases
from metercast.llm.queries import repeated_phrases
from metercast.llm.spans import text_key
from metercast.llm.words import Words
from tests.compare import assert_same_rows, run_sql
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


def brute_force_phrase_dedup(docs, width):
    """Return each row's ID, retained words, total and removed word counts, and removed spans."""
    seen, results = set(), []
    rows = sorted(
        collect_tuples(docs.select(*text_key(), "doc_id", "text")),
        key=lambda row: row[:2],
    )
    for (_, _, doc_id, text), duplicates in groupby(rows):
        words = split_words(text)
        removal_mask = [False] * len(words)
        for start in range(len(words) - width + 1):
            window = " ".join(words[start : start + width])
            if window in seen:
                removal_mask[start : start + width] = [True] * width
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_words = [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ]
        removed_spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results += [
            (doc_id, retained_words, len(words), sum(removal_mask), removed_spans)
            for _ in duplicates
        ]
    return sort_rows(results)


def dedup_with_automata(docs, **options):
    rows = collect_tuples(remove_repeated_phrases(docs, **options))
    return sort_rows((doc_id, split_words(text), *rest) for doc_id, text, *rest in rows)


def repetitive_rows():
    original = generate_text(1, 300)
    boilerplate = split_words(generate_text(2, 45))
    texts = [original, *(apply_random_edits(original, seed, seed) for seed in range(8))]
    texts += [
        original.upper(),
        original.replace(" ", " \t\n"),
        "on and " * 200,
        "so " * 21,
    ]
    for n in range(15, 46):
        texts.append(
            f"{generate_text(100 + n, 30)} {' '.join(boilerplate[-n:])} {generate_text(200 + n, n % 3 * 9)}"
        )
    texts.append(f"{generate_text(3, 25)} pause {generate_text(3, 25)}")
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts, -5),
        *make_edge_case_rows(),
        (None, original),
        (3, original + " more"),
    ]


@pytest.mark.parametrize("crowd", [4096, 3, 0])
def test_dedup_matches_brute_force_regardless_of_anchor_splitting(spark, crowd):
    docs = with_conflicting_columns(
        make_df(spark, repetitive_rows()), "block", "task", "start", "id_key"
    )
    assert dedup_with_automata(docs, crowd=crowd) == brute_force_phrase_dedup(docs, 20)


@pytest.mark.parametrize("width", [1, 2, 7, 11])
def test_dedup_matches_brute_force_on_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices(["a", "aa"], k=rng.randrange(50))) for _ in range(60)]
    docs = make_df(spark, list(enumerate(texts)), n_partitions=5)
    assert dedup_with_automata(docs, width=width, crowd=30) == brute_force_phrase_dedup(
        docs, width
    )


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta b\nc  é\n"),
        (3, "y a b c \n"),
        (4, None),
        (5, "b c"),
        (6, ""),
    ]
    expected = [(1, "a b c"), (2, " x\té\n"), (3, "y "), (4, None), (5, "b c"), (6, "")]
    assert (
        collect_tuples(
            remove_repeated_phrases(make_df(spark, rows), 3), "doc_id", "text"
        )
        == expected
    )


def test_small_automata_find_all_occurrences_within_text_boundaries(monkeypatch):
    monkeypatch.setattr(phrases, "_WORDS_PER_AUTOMATON", 4)
    words = Words(pa.array(["a b a b a", "b ab a", None, "b a"]))
    match_batches = list(
        phrases.find_occurrences(words, pa.array(["a b", "b a", "a b a", "c"]))
    )
    assert len(match_batches) == 2
    assert sorted(row for batch in match_batches for row in zip(*batch)) == [
        *((0, start, start + 2) for start in (0, 2)),
        *((1, start, start + 2) for start in (1, 3, 8)),
        *((2, start, start + 3) for start in (0, 2)),
    ]


def test_rebatching_keeps_each_anchor_in_one_batch():
    batches = [
        pa.record_batch({"anchor": anchors})
        for anchors in ([1, 2], [2], [2, 3, 4], [4])
    ]
    assert [batch["anchor"].to_pylist() for batch in _rebatch_by_anchor(batches)] == [
        [1],
        [2, 2, 2, 3],
        [4, 4],
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(1, 40))]])
def test_tables_without_repeated_phrases_are_unchanged(spark, rows):
    assert (
        collect_tuples(remove_repeated_phrases(make_df(spark, rows)), "doc_id", "text")
        == rows
    )


def test_report_matches_reference_sql(spark, smallest):
    create_view_sql = f"CREATE VIEW documents AS FROM '{smallest}/documents.parquet';"
    expected = run_sql(smallest, create_view_sql + queries_sql.REPEATED_PHRASES)
    assert max(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(repeated_phrases(spark, smallest), expected)
