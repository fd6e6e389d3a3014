"""Sequence packing preserves every token, uses the fewest sequences and balances attention cost."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metercast.llm import packing
from metercast.llm.queries import packed_pieces
from metercast.llm.tables import read_table
from tests.compare import to_records
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
)


def assert_contiguous(spans, total=None):
    starts, lengths = zip(*sorted(spans))
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]
    assert total in (None, sum(lengths))


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), min_size=1, max_size=40), st.integers(1, 32))
def test_pieces_cover_documents_contiguously_in_fewest_sequences(lengths, capacity):
    pieces = packing.assign(np.array(lengths), capacity, model_width=2)
    document, start, length, sequence, offset = pieces.T
    for idx, total in enumerate(lengths):
        assert_contiguous(zip(start[document == idx], length[document == idx]), total)
    assert set(sequence) == set(range(-(-sum(lengths) // capacity)))
    for idx in set(sequence):
        assert_contiguous(zip(offset[sequence == idx], length[sequence == idx]))
    assert (offset + length).max() <= capacity and length.min() > 0


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), min_size=1, max_size=40), st.integers(1, 32))
def test_assignment_matches_greedy_reference(lengths, capacity):
    sequences = range(-(-sum(lengths) // capacity))
    free_space = [capacity for _ in sequences]
    costs = [0.0 for _ in sequences]
    expected = []
    pending = [(-length, document, 0) for document, length in enumerate(lengths)]
    while pending:
        (neg_length, document, start), *pending = sorted(pending)
        piece_length = min(-neg_length, max(free_space))
        best_seq = min(
            (seq for seq in sequences if free_space[seq] >= piece_length),
            key=costs.__getitem__,
        )
        expected.append(
            [document, start, piece_length, best_seq, capacity - free_space[best_seq]]
        )
        free_space[best_seq] -= piece_length
        costs[best_seq] += packing.attention_cost(piece_length, 2)
        pending += (
            [(neg_length + piece_length, document, start + piece_length)]
            if piece_length < -neg_length
            else []
        )
    assert (
        packing.assign(np.array(lengths), capacity, model_width=2).tolist() == expected
    )


def test_assignment_prefers_lowest_cost_over_most_free_space():
    # The single 10-token piece costs 26.7, while 6 + 5 cost 21.2 despite having more tokens.
    pieces = packing.assign(np.array([1, 5, 10, 6]), capacity=12, model_width=1)
    assert pieces.tolist() == [
        [2, 0, 10, 0, 0],
        [3, 0, 6, 1, 0],
        [1, 0, 5, 1, 6],
        [0, 0, 1, 1, 11],
    ]


def test_cost_variance_is_lower_than_naive_concatenation():
    lengths = np.random.default_rng(0).integers(1, 1200, 2000)
    pieces = packing.assign(lengths, 2048, 256)
    balanced_costs = np.bincount(
        pieces[:, 3], packing.attention_cost(pieces[:, 2], 256)
    )
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 2048))
    naive_costs = np.bincount(
        boundaries[:-1] // 2048, packing.attention_cost(np.diff(boundaries), 256)
    )[:-1]
    assert balanced_costs.std() < naive_costs.std() / 2


@pytest.mark.parametrize("name", ["word_bpe", "byte_bpe"])
def test_packed_sequences_preserve_all_tokens(request, spark, name):
    tokenizer = request.getfixturevalue(name)
    rows = [
        *((seed, generate_text(seed, seed * 5)) for seed in range(40)),
        *make_edge_case_rows(),
    ]
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id].append(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
    docs_df = with_conflicting_columns(make_df(spark, rows), "task", "ids", "offset")
    packed_df = packing.pack_documents(
        docs_df, tokenizer, end_id=1, capacity=256, pool_bytes=1
    )
    sequences = {
        row["sequence_id"]: row
        for row in to_records(packing.to_sequences(packed_df, 256, 7))
    }
    actual = defaultdict(list)
    for piece in sorted(to_records(packed_df), key=lambda piece: piece["start"]):
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")
        actual[piece["doc_id"]] += ids[piece["offset"] :][: piece["length"]].tolist()
    for doc_id, token_lists in expected.items():
        assert actual[doc_id] == token_lists[0] or len(token_lists) > 1
        assert sorted(actual[doc_id]) == sorted(sum(token_lists, []))
    for row in sequences.values():
        n_tokens = sum(row["lengths"])
        assert np.frombuffer(row["ids"], "<u4")[n_tokens:].tolist() == [7] * (
            256 - n_tokens
        )


def test_empty_input_returns_no_pieces(spark, word_bpe):
    assert (
        collect_tuples(packing.pack_documents(make_df(spark, []), word_bpe, end_id=1))
        == []
    )


def test_packed_pieces_query_returns_correct_checksums(spark, smallest, word_bpe):
    texts = collect_tuples(read_table(spark, smallest, "documents"), "doc_id", "text")
    tokens_by_doc = {
        n: [*word_bpe.encode(text, add_special_tokens=False).ids, 1]
        for n, text in texts
    }
    pieces = to_records(packed_pieces(spark, smallest))
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece["doc_id"]], "<u4")
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == n_tokens
    assert len({piece["sequence_id"] for piece in pieces}) == -(-n_tokens // 2048)
