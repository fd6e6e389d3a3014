"""Each stage consumes the previous stage's output. The low-quality text and password are fake."""

from collections import Counter

import numpy as np

import corpus_pipeline
from tests.compare import to_records
from tests.llm.corpus import (
    apply_random_edits,
    make_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, data_dir, rows, labels):
    rows = [
        (n, text, "en" if n else None, "web", text and len(text) or 0)
        for n, text in rows
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "row", "spans", "score"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality long").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    pieces_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    return stage_dfs, pieces_df


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, word_bpe
):
    clean = {n: generate_text(n, 60 + 3 * n) for n in range(60)}
    low_quality = {
        n: generate_text(n, 90).replace(" ", "$$$ ") for n in range(100, 130)
    }
    repeated_passage = " ".join(clean[50].split()[20:80])
    injected = {
        200: clean[10],
        201: apply_random_edits(clean[59], 1, 2),
        202: f"{generate_text(202, 90)} {repeated_passage}",
        203: f"{generate_text(203, 90)} password=madeupvalue {generate_text(204, 9)}",
    }
    labels = [(n, int(n in clean)) for n in [*clean, *low_quality]]
    rows = [*(clean | low_quality | injected).items(), *make_edge_case_rows()]
    stage_dfs, pieces_df = run_stages(spark, tmp_path, rows, labels)
    quality_filtered, doc_deduped, passage_deduped, redacted = (
        dict(collect_tuples(stage_df.where("doc_id < 1000"), "doc_id", "text"))
        for stage_df in stage_dfs
    )
    assert quality_filtered == clean | injected
    assert doc_deduped == clean | {202: injected[202], 203: injected[203]}
    assert passage_deduped == doc_deduped | {202: generate_text(202, 90)}
    assert redacted == passage_deduped | {
        203: injected[203].replace("password=madeupvalue", "[REDACTED]")
    }
    assert stage_dfs[-1].where("n_chars <> length(text)").isEmpty()
    packed = {n: [] for n in redacted}
    for piece in to_records(pieces_df.where("doc_id < 1000").orderBy("start")):
        packed[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    for doc_id, text in redacted.items():
        assert packed[doc_id] == [
            *word_bpe.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_stages_after_classifier_preserve_distinct_edge_case_rows(
    spark, tmp_path, word_bpe
):
    docs_df = with_conflicting_columns(
        make_df(spark, make_edge_case_rows()), "row", "spans", "ids", "start"
    )
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
    distinct_rows = set(make_edge_case_rows())
    assert collect_tuples(docs_df) == sort_rows(
        (*row, *["mine"] * 4) for row in distinct_rows
    )

    pieces = collect_tuples(
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)), "doc_id", "ids"
    )
    packed = Counter(
        (n, token_id)
        for n, ids in pieces
        for token_id in np.frombuffer(ids, "<u4").tolist()
    )
    encoded = (
        (n, word_bpe.encode(text or "", add_special_tokens=False))
        for n, text in distinct_rows
    )
    assert packed == Counter(
        (n, token_id) for n, tokens in encoded for token_id in [*tokens.ids, 1]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    _, pieces_df = run_stages(spark, tmp_path, [], [])
    assert to_records(pieces_df) == []
