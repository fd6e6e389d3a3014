"""Tests that DataFrame BPE encoding and decoding match the tokenizer's output on whole texts."""

import copy
import hashlib
import random

import pyarrow as pa
import pytest

from metercast.llm import bpe
from metercast.llm.queries import token_digests
from metercast.llm.tables import read_table
from metercast.llm.tokenizer import encode_texts, encode_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
)


def make_fuzz_texts(n_texts):
    """Generate random strings from characters likely to expose bugs at split boundaries."""
    rng = random.Random(0)
    parts = [*"aZéİ1.,.'s!  \n\t ́ 漢", "<|endoftext|>", "'ll"]
    return ["".join(rng.choices(parts, k=30)) for _ in range(n_texts)]


@pytest.mark.parametrize("name", ["word_bpe", "byte_bpe"])
def test_encode_and_decode_match_tokenizer(request, spark, name):
    tokenizer = request.getfixturevalue(name)
    rows = [
        *enumerate(
            [
                *make_fuzz_texts(400),
                generate_text(1, 300, "de"),
                generate_text(2, 300, "fr"),
            ]
        ),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "ids", "words", "block")
    encoded = bpe.encode(docs, tokenizer, block_bytes=1)
    encoded = with_conflicting_columns(
        encoded.withColumn("id", encoded.ids), "row", "text"
    )
    decoded = bpe.decode(encoded, tokenizer)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, ids, "mine", tokenizer.decode(ids, skip_special_tokens=False))
        )
    assert collect_tuples(decoded) == sort_rows(expected)
    if name == "byte_bpe":
        assert [row[-1] for row in expected] == [text or "" for _, text in rows]


@pytest.mark.parametrize("name", ["word_bpe", "byte_bpe"])
def test_encode_texts_with_word_deduplication_matches_tokenizer(request, name):
    tokenizer = request.getfixturevalue(name)
    texts = [*EDGE_CASE_TEXTS, *make_fuzz_texts(2000)]
    actual = [
        ids
        for batch in encode_texts(tokenizer, pa.array(texts))
        for ids in batch.to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe", "byte_bpe"])
@pytest.mark.parametrize("added", [[], ["Za"]])
def test_encode_words_fast_path_matches_tokenizer(request, name, added):
    tokenizer = copy.deepcopy(request.getfixturevalue(name))
    tokenizer.add_tokens(added)
    rng = random.Random(1)
    characters = [*map(chr, range(32, 256)), "Za"]
    stems = (
        "".join(rng.choices(characters, k=rng.randrange(5))) for _ in range(20_000)
    )
    words = [
        rng.choice(["", " "]) + stem + rng.choice(["", ".", ",.", "\n"])
        for stem in stems
    ]
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert encode_words(tokenizer, pa.array(words)).to_pylist() == expected


def test_decode_skips_null_and_out_of_vocabulary_ids(spark, word_bpe):
    rows = [(1, None), (2, []), (3, [None, 0, -1, 10**6, 1]), (4, [10**6])]
    decoded = bpe.decode(make_df(spark, rows, "doc_id long, ids array<int>"), word_bpe)
    assert collect_tuples(decoded) == [(1, ""), (2, ""), (3, '! "'), (4, "")]


def test_encode_and_decode_handle_empty_input(spark, word_bpe):
    assert (
        collect_tuples(bpe.decode(bpe.encode(make_df(spark, []), word_bpe), word_bpe))
        == []
    )


def test_token_digests_hashes_all_documents_in_single_scan(spark, smallest, word_bpe):
    expected = []
    for doc_id, text in collect_tuples(
        read_table(spark, smallest, "documents"), "doc_id", "text"
    ):
        ids = word_bpe.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), word_bpe.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    report = token_digests(spark, smallest)
    assert collect_tuples(report) == sort_rows(expected)
    plan = (
        report._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1
