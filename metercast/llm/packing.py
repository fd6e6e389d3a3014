"""Pack documents into full training sequences with balanced compute cost.

Attention does not cross document boundaries, so one long chunk costs more than many short chunks
of the same total length. Chunks are assigned longest first to the lowest-cost sequence they fit in.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from metercast.llm.arrays import (
    lengths_to_offsets,
    coalesce_batches,
    ranges,
    slice_by_size,
    slice_text_batches,
    to_binary,
)
from metercast.llm.tokenizer import encode_texts

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)
_TOKENS_PER_BATCH = 1 << 20


def attention_cost(length, model_width: int):
    """Estimate a chunk's cost in tokens, from 24*n*d^2 FLOPs per layer plus 4*n^2*d for attention."""
    return length + length**2 / (6 * model_width)


def assign(lengths: np.ndarray, capacity: int, model_width: int) -> np.ndarray:
    """Bin-pack documents into the minimum number of sequences.

    Returns one row (document, start, length, sequence, offset) per chunk. A chunk that does not fit
    in any sequence fills the one with the most free space and its remainder is requeued, so there
    is at most one split per sequence. Ties are broken by lowest document and sequence index.
    """
    queue = [
        (-length, doc_idx, 0)
        for doc_idx, length in enumerate(lengths.tolist())
        if length
    ]
    heapq.heapify(queue)
    # Chunk lengths never increase, so sequences stay in a max-heap by free space until a chunk fits.
    pending = [
        (-capacity, 0.0, seq_idx) for seq_idx in range(-(-lengths.sum() // capacity))
    ]
    eligible, chunks = [], []
    while queue:
        neg_length, doc_idx, start = heapq.heappop(queue)
        length = -neg_length
        while pending and (-pending[0][0] >= length or not eligible):
            neg_free_space, cost, seq_idx = heapq.heappop(pending)
            heapq.heappush(eligible, (cost, seq_idx, -neg_free_space))
        cost, seq_idx, free_space = heapq.heappop(eligible)
        n_packed = min(length, free_space)
        chunks.append((doc_idx, start, n_packed, seq_idx, capacity - free_space))
        if n_packed < length:
            heapq.heappush(queue, (n_packed - length, doc_idx, start + n_packed))
        if n_packed < free_space:
            cost += attention_cost(n_packed, model_width)
            heapq.heappush(pending, (n_packed - free_space, cost, seq_idx))
    return np.array(chunks, np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 2048,
    model_width: int = 1024,
    pool_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and return one row per packed chunk.

    A chunk is ``length`` token ids of a document beginning at ``start``, placed at ``offset`` in
    its sequence; ``ids`` stores them as little-endian uint32. Each task packs pools of
    ``pool_bytes`` of text, which avoids a shuffle and needs less than one sequence of padding per
    pool. Sequence ids are unique and stable across task retries, but not consecutive.

    A null or empty text produces only ``end_id``, and a long text spans multiple sequences. Every
    row is packed, including rows with null or duplicate ids.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for pool in coalesce_batches(slice_text_batches(batches), pool_bytes):
            ids, doc_tokens = _tokenize(tokenizer, pool["text"], end_id)
            doc_offsets = lengths_to_offsets(doc_tokens)
            base_sequence_id = (pool["task"][0].as_py() << 32) + n_sequences
            chunks = assign(doc_tokens, capacity, model_width)
            chunks = chunks[np.lexsort((chunks[:, 4], chunks[:, 3]))]
            n_sequences += int(chunks[-1, 3]) + 1
            for row_slice in slice_by_size(chunks[:, 2], _TOKENS_PER_BATCH):
                doc_idx, start, length, seq_idx, offset = chunks[row_slice].T
                yield pa.record_batch(
                    {
                        "doc_id": pool["doc_id"].take(doc_idx),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_tokens[doc_idx],
                        "sequence_id": base_sequence_id + seq_idx,
                        "offset": offset,
                        "cost": attention_cost(length, model_width),
                        "ids": to_binary(
                            ids[ranges(doc_offsets[doc_idx] + start, length)], length
                        ),
                    }
                )

    return (
        docs.select(col("doc_id").cast("long"), "text")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("task", spark_partition_id())
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def _tokenize(
    tokenizer: Tokenizer, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for encoded in encode_texts(tokenizer, texts):
        offsets = encoded.offsets.to_numpy()
        ids.append(
            np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
        )
        lengths.append(np.diff(offsets).astype(np.int64) + 1)
    return np.concatenate(ids), np.concatenate(lengths)


def to_sequences(chunks: DataFrame, capacity: int = 2048, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``lengths`` for attention masks, and cost."""
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(4, "little"))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("cost").alias("cost"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, 4 * capacity, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
            "cost",
        )
    )
