"""Adaptive nearest-neighbour search has high recall against brute force, with exact distances."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from metercast.llm import neighbours
from metercast.llm.dimension_scan import critical_shares, scan_block
from metercast.llm.queries import nearest_embeddings
from metercast.llm.sublists import BLOCK_KEY
from metercast.llm.tables import read_table
from tests.llm.corpus import make_df, collect_tuples, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def measure_recall(result_df, vectors, query_ids):
    """Validate result ordering and distances, then return recall@10 against brute force."""
    results_by_query, hits = defaultdict(list), 0
    for query_id, _, vec_id, score in sorted(collect_tuples(result_df)):
        results_by_query[query_id].append((score, vec_id))
    assert sorted(results_by_query) == list(query_ids)
    for query_id, results in results_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        scores, ids = map(list, zip(*results))
        assert results == sorted(results) and len(set(ids)) == 10
        assert scores == pytest.approx(distances[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(results_by_query))


def test_clustered_vectors_need_few_probes_and_duplicates_are_ordered_by_id(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
    vectors += rng.normal(0, 0.4, (3000, 40))
    vectors[::3] = vectors[0]
    vectors_df = with_conflicting_columns(
        make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA),
        "list",
        "radius",
    )
    index = neighbours.build_index(vectors_df, sample_rows=1000, block_rows=100)
    assert index.list_sizes.sum() == len(vectors)
    assert max(len(ids) for (ids,) in collect_tuples(index.blocks, "vec_ids")) < 150
    assert neighbours.estimate_probes(index, 10, 0.98).lists < len(index.centroids) / 3
    result_df = neighbours.search(
        index, vectors_df.where("vec_id % 50 = 0"), first_rows=20
    )
    assert measure_recall(result_df, vectors, range(0, 3000, 50)) >= 0.95
    assert [row[2] for row in sorted(collect_tuples(result_df))[:10]] == list(
        range(3, 33, 3)
    )


def test_candidates_per_query_grow_sublinearly_with_table_size(spark):
    rng = np.random.default_rng(2)
    candidates_per_query = []
    for n_rows in (3000, 24_000):
        vectors = rng.random((n_rows, 2)) @ rng.normal(size=(2, 32))
        vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
        queries_df = vectors_df.where("vec_id % 100 = 0")
        index = neighbours.build_index(vectors_df, max_lists=6, sublist_rows=64)
        assert (
            sum(len(ids) for (ids,) in collect_tuples(index.blocks, "vec_ids"))
            == n_rows
        )
        probes = neighbours.estimate_probes(index, 10, 0.98)
        batches_df = neighbours._build_query_batches(
            index, queries_df.withColumn("radius", lit(1.0)), probes, 0, False
        )
        pair_count_df = batches_df.join(index.blocks, BLOCK_KEY).agg(
            F.sum(size("query_ids") * size("vec_ids"))
        )
        candidates_per_query.append(pair_count_df.first()[0] / (n_rows / 100))
    assert candidates_per_query[1] < 2 * candidates_per_query[0]
    result_df = neighbours.search(index, queries_df, first_rows=20)
    assert measure_recall(result_df, vectors, range(0, n_rows, 100)) >= 0.95


def test_recall_is_high_for_unclustered_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 64))
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df)
    result_df = neighbours.search(
        index, vectors_df.where("vec_id % 50 = 0"), first_rows=200
    )
    assert measure_recall(result_df, vectors, range(0, 4000, 50)) >= 0.95
    assert neighbours.measure_recall(index) >= 0.95


def test_equidistant_vectors_are_ordered_by_id(spark):
    vectors_df = make_df(spark, list(enumerate(np.eye(60).tolist())), VECTORS_SCHEMA)
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.where("vec_id % 50 = 0")
    )
    assert measure_recall(result_df, np.eye(60), [0, 50]) == 1


def test_false_rejection_rate_matches_significance_level():
    squares = np.random.default_rng(0).normal(size=(40_000, 4, 16)) ** 2
    cumulative_shares = (
        squares.sum(axis=2).cumsum(axis=1) / squares.sum(axis=(1, 2))[:, None]
    )
    assert (cumulative_shares > critical_shares(4, 0.05)).mean(axis=0)[
        :3
    ] == pytest.approx(0.05, abs=0.01)


def test_candidate_is_pruned_on_leading_dimensions():
    # Both candidates are within the radius, but the second has all its distance in the first block.
    columns = np.zeros((4, 2, 16))
    columns[:, 0], columns[0, 1] = 0.12, 0.24
    query = np.array([0]), np.zeros((4, 1, 16)), np.array([1.0])
    ((_, ids, _),) = scan_block(
        *query, np.array([1, 2]), columns, k=10, significance=0.01
    )
    assert ids.tolist() == [1]


def test_duplicates_far_from_origin_are_found_with_zero_radius():
    columns = (
        np.random.default_rng(0).normal(1e6, 1, size=(4, 1, 16)).repeat(30, axis=1)
    )
    query = np.array([0]), columns[:, :1], np.array([0.0])
    ((_, ids, squared_distances),) = scan_block(
        *query, np.arange(30), columns, k=10, significance=0.01
    )
    assert ids.tolist() == list(range(1, 11)) and not squared_distances.any()


def test_search_skips_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [
        (0, [1.0, 0]),
        (0, [1.0, 0]),
        (1, [1.0, 2]),
        (2, [1.0, -2]),
        (2, [1.0, -2]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0],
        [1.0, None],
        [np.nan, 1],
        [-np.inf, 1],
        [1.0, 0, 0],
    ]
    vectors_df = make_df(
        spark,
        [*valid_rows, (None, [1.0, 1]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.where("vec_id NOT IN (1, 2)")
    )
    assert collect_tuples(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_neighbours(spark, rows):
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    assert (
        collect_tuples(
            neighbours.search(neighbours.build_index(vectors_df), vectors_df)
        )
        == []
    )


def test_nearest_embeddings_queries_every_hundredth_row(spark, smallest):
    rows = sorted(
        collect_tuples(read_table(spark, smallest, "embeddings"), "vec_id", "embedding")
    )
    vectors = np.array([vector for _, vector in rows])
    assert (
        measure_recall(
            nearest_embeddings(spark, smallest), vectors, range(0, len(rows), 100)
        )
        >= 0.95
    )


@pytest.mark.parametrize(("share", "unit"), [(1, 1.0), (0.4, 1.0), (0, 1e-60)])
def test_recall_is_robust_to_extreme_scales_and_outliers(spark, share, unit):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 24)) * unit
    vectors[:, 0] = 1.7e9 * (rng.random(2000) < share)
    vectors[100] = 3e38
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.where("vec_id % 50 = 0")
    )
    assert measure_recall(result_df, vectors, range(0, 2000, 50)) >= 0.9
