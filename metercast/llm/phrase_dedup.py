"""Deduplicate repeated phrases using Aho-Corasick automata.

A single automaton of all phrases would grow with the corpus, and scanning every text against each
of its shards would take quadratic time. Phrases are therefore partitioned by document block: each
block compiles the phrases it repeats and scans its own documents. A phrase that occurs throughout
the corpus costs only one row per block, which keeps the load balanced across tasks.

1. Count the anchors of all windows. A window can only repeat if its anchor does.
2. Group the text around each repeated anchor and verify the candidate phrases in it.
3. Find every occurrence of those phrases and remove all but the first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from metercast.llm import phrases
from metercast.llm.arrays import (
    coalesce_batches,
    run_starts,
    slice_by_size,
    slice_text_batches,
)
from metercast.llm.phrases import PLACE
from metercast.llm.spans import TEXT_KEY, text_key
from metercast.llm.tables import checkpoint_and_cleanup
from metercast.llm.words import Words
from metercast.operators.joins import skew_aware_join
from metercast.session import spread

_PHRASE_SCHEMA = "text string, id_key long, text_key long, start long, block long"
_CANDIDATE_SCHEMA = f"anchor long, n long, {_PHRASE_SCHEMA}"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)
_SEGMENTS_PER_BATCH = 1 << 13


def remove_repeated_phrases(
    docs: DataFrame, width: int = 20, block_bytes: int = 1 << 20, crowd: int = 4096
) -> DataFrame:
    """Remove every word in a run of ``width`` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same document.
    Words are split on ASCII whitespace and compared exactly against the original input.

    Returns each row's ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, and the
    ``removed`` spans as half-open ranges of word positions. Other columns are ignored.

    A null text stays null and, like an empty text, has no words. Long texts are not split. Null ids
    sort last. Rows with the same id are ordered by text hash, and duplicate rows count as one
    document and get the same result. Empty input returns no rows.

    Args:
        block_bytes: Bytes of text per block. Documents in a block share the same automata.
        crowd: Skew threshold. Anchors with more occurrences are split into individual windows,
            which Spark then counts. Neither this nor ``block_bytes`` affects the result.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    blocks = checkpoint_and_cleanup(_build_blocks(docs, block_bytes))
    repeated_phrases = _verify_block_candidates(
        checkpoint_and_cleanup(_find_block_candidates(blocks, width, crowd)), width
    )

    def deduplicate_block(block: pa.Table, block_phrases: pa.Table) -> pa.Table:
        return phrases.remove_later_occurrences(
            _deserialize_batch(block["docs"][0]), block_phrases
        )

    return (
        _group_by_block(blocks)
        .cogroup(_group_by_block(repeated_phrases))
        .applyInArrow(deduplicate_block, _RESULT_SCHEMA)
    )


def _group_by_block(df: DataFrame):
    return spread(df, ["block"]).groupBy("block")


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to compressed Arrow IPC bytes to reduce storage and shuffle cost."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def _deserialize_rows(df: DataFrame, column: str, ddl: str) -> DataFrame:
    def deserialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return filter(
            len,
            (_deserialize_batch(value) for batch in batches for value in batch[column]),
        )

    return df.select(column).mapInArrow(deserialize_partition, ddl)


def _build_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per ``block``, with its sorted documents serialized in ``docs``."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(
            coalesce_batches(slice_text_batches(batches), block_bytes)
        ):
            sorted_docs = batch.drop_columns("task").sort_by(
                [(key, "ascending") for key in TEXT_KEY]
            )
            block_id = batch["task"][0].as_py() << 32 | batch_idx
            yield pa.record_batch(
                {"block": [block_id], "docs": [_serialize_batch(sorted_docs)]}
            )

    partition_id = spark_partition_id().alias("task")
    keyed_docs = docs.select(
        col("doc_id").cast("long"), *text_key(), "text", partition_id
    )
    return spread(
        keyed_docs.mapInArrow(serialize_blocks, "block long, docs binary"), ["block"]
    )


def _find_block_candidates(blocks: DataFrame, width: int, crowd: int) -> DataFrame:
    """Run :func:`phrases.find_candidates` on each block.

    Returns serialized segments in ``stretches`` and individual windows in ``windows``.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, payload in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            anchors, _, _ = phrases.find_anchor_segments(
                Words(_deserialize_batch(payload)["text"]), width
            )
            anchors, counts = np.unique(anchors, return_counts=True)
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(anchors)),
                    "anchor": anchors,
                    "n": counts,
                }
            )

    def extract_candidates(block: pa.Table, block_anchors: pa.Table) -> pa.Table:
        anchors = block_anchors["anchor"].to_numpy()
        candidates = {"stretches": [], "windows": []}
        skewed_anchors = anchors[block_anchors["crowded"].to_numpy()]
        for batch in phrases.find_candidates(
            _deserialize_batch(block["docs"][0]), anchors, skewed_anchors, width
        ):
            batch = batch.append_column(
                "block", pa.repeat(block["block"][0], len(batch))
            )
            candidates["stretches"].append(
                _serialize_batch(batch.filter(batch["anchor"].is_valid()))
            )
            candidates["windows"].append(
                _serialize_batch(batch.filter(batch["anchor"].is_null()))
            )
        return pa.table(
            {name: pa.array(values, pa.binary()) for name, values in candidates.items()}
        )

    anchor_counts = blocks.mapInArrow(count_anchors, "block long, anchor long, n long")
    totals = (
        anchor_counts.groupBy("anchor")
        .agg(F.sum("n").alias("total"))
        .where("total > 1")
    )
    repeated_anchors = totals.select("anchor", (col("total") > crowd).alias("crowded"))
    cogrouped = _group_by_block(blocks).cogroup(
        _group_by_block(
            skew_aware_join(anchor_counts.drop("n"), repeated_anchors, ["anchor"])
        )
    )
    return cogrouped.applyInArrow(
        extract_candidates, "stretches binary, windows binary"
    )


def _verify_block_candidates(candidates: DataFrame, width: int) -> DataFrame:
    """Return each phrase's ``text`` and first location for every ``block`` that may repeat it."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            yield pa.record_batch(
                {"found": [_serialize_batch(phrases.verify_candidates(batch, width))]}
            )

    segments = spread(
        _deserialize_rows(candidates, "stretches", _CANDIDATE_SCHEMA), ["anchor"]
    )
    verified = checkpoint_and_cleanup(
        segments.sortWithinPartitions("anchor").mapInArrow(
            verify_partition, "found binary"
        )
    )
    windows = _deserialize_rows(candidates, "windows", _CANDIDATE_SCHEMA)
    first_location = F.min(struct(*PLACE))
    window_counts = windows.groupBy("text").agg(
        F.sum("n").alias("n"), first_location.alias("first")
    )
    repeated_windows = window_counts.where("n > 1").select("text", "first.*")
    window_phrases = skew_aware_join(
        windows.select("text", "block"), repeated_windows, ["text"]
    )
    return _deserialize_rows(verified, "found", _PHRASE_SCHEMA).unionByName(
        window_phrases
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into small batches, keeping each anchor's rows in the same batch."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        group_starts = np.flatnonzero(run_starts(rows["anchor"].to_numpy()))
        for group_slice in slice_by_size(np.diff(group_starts), _SEGMENTS_PER_BATCH):
            yield rows[group_starts[group_slice.start] : group_starts[group_slice.stop]]
        carryover = [rows[group_starts[-1] :]]
    yield from carryover
