"""The Jaccard similarity join returns the same pairs as a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metercast.llm import jaccard
from metercast.llm.components import connected_components
from metercast.llm.partenum import SimilarityConfig, compute_signatures
from metercast.llm.queries import jaccard_classes
from metercast.llm.queries_sql import JACCARD_CLASSES
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    sort_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    threshold = Fraction(str(similarity.threshold))
    return shingle_sets, [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def reference_components(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.fixture(scope="module")
def families():
    """Near-duplicates of varied lengths around the threshold, plus a chain and a large cluster."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "É a",
        "é a",
        generate_text(0, 30_000),
    ]
    texts.append(apply_random_edits(texts[-1], 0, 200))
    for length in (4, 8, 11, 12, 13, 20, 35, 60, 150, 400):
        texts += [
            apply_random_edits(
                generate_text(length, length), n, n * length // 250 + n % 2
            )
            for n in range(12)
        ]
    texts += [
        apply_random_edits(generate_text(1, 120), seed, seed % 4) for seed in range(150)
    ]
    texts += [
        generate_text(2, 80) + " " + generate_text(seed, seed % 12)
        for seed in range(500, 530)
    ]
    chain_words = split_words(generate_text(3, 200))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8, cells=4)]
)
def test_classes_match_brute_force_when_groups_span_blocks(spark, families, similarity):
    shingle_sets, edges = brute_force_similar_pairs(families, similarity)
    root = reference_components(shingle_sets, edges)
    docs_df = with_conflicting_columns(
        make_df(spark, families), "pivot", "root", "n_shingles", "signature"
    )
    result_df = jaccard.similarity_classes(docs_df, similarity, block_shingles=2000)
    expected = sort_rows(
        (doc_id, len(shingle_sets[doc_id]), root[doc_id]) for doc_id in shingle_sets
    )
    assert collect_tuples(result_df, "doc_id", "n_shingles", "component_id") == expected


def test_similar_pairs_match_brute_force_on_distinct_shingle_sets(spark, families):
    shingle_sets, edges = brute_force_similar_pairs(families, SimilarityConfig())
    canonical_ids = set(
        {
            frozenset(shingle_set): doc_id
            for doc_id, shingle_set in reversed(shingle_sets.items())
        }.values()
    )
    result_df = jaccard.find_similar_pairs(
        make_df(spark, families), block_shingles=4000
    )
    assert collect_tuples(result_df) == sort_rows(
        edge for edge in edges if set(edge) <= canonical_ids
    )


def test_link_counts_include_exact_duplicates(spark, families):
    shingle_sets, edges = brute_force_similar_pairs(families, SimilarityConfig())
    degree = Counter(node for edge in edges for node in edge)
    result_df = jaccard.count_links(make_df(spark, families))
    assert collect_tuples(result_df) == sort_rows(
        (doc_id, degree[doc_id]) for doc_id in shingle_sets
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.sampled_from([0.5, 0.8, 0.9, 0.97]),
    st.integers(2, 5),
    st.integers(0),
)
def test_signature_overlap_at_threshold_exceeds_spare_count(n, threshold, cells, seed):
    rng = np.random.default_rng(seed)
    similarity = SimilarityConfig(3, threshold, cells)
    union = rng.integers(0, 1 << 52, similarity.largest_partner(n), np.uint64)
    overlap_start = rng.integers(len(union) - n + 1)
    pair = [union[: overlap_start + n], union[overlap_start:]]
    sizes = np.array([len(hashes) for hashes in pair])
    band = next(
        upper_bound
        for upper_bound in similarity.band_tops(sizes.max())
        if upper_bound >= sizes.max()
    )
    signatures, max_spare = [set(), set()], 0
    for next_band in (False, True):
        set_indices, columns = compute_signatures(
            np.concatenate(pair), sizes, similarity, next_band
        )
        for row in np.flatnonzero(columns["band"] == band):
            signatures[set_indices[row]].add(columns["signature"][row])
            max_spare = max(max_spare, columns["spare"][row])
    assert len(union) == n or len(signatures[0] & signatures[1]) > max_spare


def test_deduplication_keeps_one_document_per_class_and_preserves_columns(spark):
    first = generate_text(1, 104)
    second = generate_text(2, 104)
    at_threshold, below_threshold = (
        " ".join(split_words(text)[:n]) for text, n in ((first, 84), (second, 83))
    )
    retained_rows = [
        (1, first),
        (1, second),
        (4, below_threshold),
        (5, None),
        (6, None),
        (7, ""),
        (None, first),
    ]
    duplicate_rows = [(1, first), (2, at_threshold), (3, second.upper())]
    docs_df = with_conflicting_columns(
        make_df(spark, retained_rows + duplicate_rows), "row", "stays", "count"
    )
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_tuples(deduped_df) == sort_rows(
        (*row, "mine", "mine", "mine") for row in retained_rows
    )


def test_empty_input_returns_no_classes(spark):
    assert collect_tuples(jaccard.similarity_classes(make_df(spark, []))) == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (600, 600),
    ]
    root = reference_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(make_df(spark, edges, "a long, b long"))
    assert collect_tuples(result_df) == sort_rows(
        pair for pair in root.items() if pair[0] != pair[1]
    )


def test_jaccard_classes_query_matches_reference_sql(spark, smallest):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{smallest}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(JACCARD_CLASSES).to_arrow_table()
    assert_same_rows(jaccard_classes(spark, smallest), expected)
