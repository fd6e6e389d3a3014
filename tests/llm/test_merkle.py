"""The manifest matches a reference Merkle tree, and its inclusion proofs detect any change."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from metercast.llm import merkle
from tests.llm.corpus import (
    make_df,
    sort_rows,
    make_edge_case_rows,
    collect_tuples,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, position in zip(proofs, positions):
            siblings, offset = sibling_groups[position // arity], position % arity
            proof.append({"left": siblings[:offset], "right": siblings[offset + 1 :]})
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        reference_tree(list(map(leaf_of, by_source[name])), arity) for name in sources
    ]
    root, source_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    return [
        (row[0], name, leaf_of(row), subroot, root, proof + source_proof)
        for name, (subroot, proofs), source_proof in zip(sources, trees, source_proofs)
        for row, proof in zip(by_source[name], proofs)
    ]


def sources_of_many_sizes() -> list[tuple]:
    """Build sources sized near powers of three, whose names sort differently in UTF-8 and UTF-16."""
    sizes = {None: 4, "": 1, "A": 2, "a": 3, "é": 9, "\uffff": 10, "😀": 27, "hot": 244}
    names = [name for name, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 307 - 50, name, "en", n, f"line\n{n}") for n, name in enumerate(names)
    ]
    return rows + [
        (doc_id, "odd", None, None, text) for doc_id, text in make_edge_case_rows()
    ]


@pytest.mark.parametrize(("arity", "block_levels"), [(3, 6), (3, 2), (2, 5)])
def test_manifest_matches_reference_for_any_block_size(spark, arity, block_levels):
    rows = sources_of_many_sizes()
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "tree", "hash", "rank", "root", "load"
    )
    manifest_df = merkle.build_manifest(
        docs_df, carry=["root"], arity=arity, block_levels=block_levels
    )
    assert collect_tuples(manifest_df) == sort_rows(reference_manifest(rows, arity))
    assert "Join" not in manifest_df._jdf.queryExecution().executedPlan().toString()


def test_root_equals_leaf_hash_for_single_document(spark):
    row = (7, "web", None, 2, "é")
    leaf_hash = digest("1:7", "3:web", "-", "1:2", "2:é")
    result_df = merkle.verify_proofs(
        merkle.build_manifest(make_df(spark, [row], DOCUMENTS_SCHEMA)), "leaf"
    )
    assert collect_tuples(result_df) == [
        (7, "web", leaf_hash, leaf_hash, leaf_hash, [], leaf_hash, True)
    ]


def test_modified_and_unlisted_documents_fail_verification(spark):
    rows = [
        (n, f"source {n % 2}", "en", 0, "" if n == 1 else f"text {n}") for n in range(8)
    ]
    manifest_df = merkle.build_manifest(make_df(spark, rows, DOCUMENTS_SCHEMA)).drop(
        "source"
    )
    rows[1:3] = [(1, "source 1", "en", 0, None), (2, "source 0", "de", 0, "text 2")]
    current_df = make_df(
        spark, [*rows, (8, "source 0", "en", 0, "new")], DOCUMENTS_SCHEMA
    )
    result_df = merkle.verify_proofs(current_df.join(manifest_df, "doc_id", "left"))
    assert collect_tuples(result_df.where(~col("verified")), "doc_id") == [
        (1,),
        (2,),
        (8,),
    ]


def test_empty_input_returns_empty_manifest(spark):
    assert (
        collect_tuples(merkle.build_manifest(make_df(spark, [], DOCUMENTS_SCHEMA)))
        == []
    )
