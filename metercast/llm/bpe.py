"""Byte-pair encoding via a join on distinct words, and decoding via a join on the vocabulary.

Joining one row per word occurrence would shuffle several times the corpus size, with "the" as a
hot key. Instead, each task dictionary-encodes a block of texts into its distinct words and an index
per position. Only distinct words join the word table, so a frequent word appears once per block.
"""

import gc
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, decoders

from metercast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    coalesce_batches,
    run_starts,
    slice_by_size,
    to_binary,
)
from metercast.llm.tokenizer import (
    LETTER,
    drops_white_space,
    encode_words,
    spaces_lead_words,
    expand_word_ids,
)
from metercast.session import spread

_BLOCK_SCHEMA = (
    "block long, part long, doc_ids array<long>, positions binary, words binary"
)
_LOOKUP_BATCH_BYTES = 16 << 20
_WORDS_PER_PART = 1 << 17
# Token ids packed into each row when decoding, since a row costs far more than a lookup.
_IDS_PER_ROW = 8


def split_words(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Split text at boundaries that no token can span, so words can be encoded independently.

    The tokenizer must either drop whitespace or be byte-level with leading spaces on words.
    """
    _check_supported(tokenizer)
    space_pattern = (
        r"[ \n]" if drops_white_space(tokenizer) else r"(?U)(?<=\S)(?=[ \n])"
    )
    return split(
        coalesce(text, lit("")), rf"(?=[ \n.,])(?:{space_pattern}|(?<={LETTER}))"
    )


def build_word_table(words: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` with its token ``ids`` and its block count, ``n_blocks``."""

    def add_token_ids(batches):
        for batch in batches:
            yield batch.append_column("ids", encode_words(tokenizer, batch["word"]))

    distinct_words = words.groupBy("word").agg(F.count("place").alias("n_blocks"))
    # Sorted words share prefixes, as do their token ids, so the table compresses better.
    sorted_words = distinct_words.sortWithinPartitions("word")
    return sorted_words.mapInArrow(
        add_token_ids, "word string, n_blocks long, ids array<int>"
    )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, block_bytes: int = 40 << 20
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, matching the tokenizer with no special tokens added.

    Texts are never truncated; null and empty texts have no token ids. Each input row produces one
    output row, even if its ``doc_id`` is null or duplicated.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from chain.from_iterable(
            map(
                _dictionary_encode_block,
                count(),
                coalesce_batches(batches, block_bytes),
            )
        )
        _release_memory()

    # Sort so that a retried task builds the same blocks.
    blocks = spread(
        docs.select(col("doc_id").cast("long"), "text")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", split_words("text", tokenizer).alias("words"))
        .withColumn("task", spark_partition_id())
        .mapInArrow(build_blocks, _BLOCK_SCHEMA),
        ["block"],
    )
    words = blocks.mapInArrow(_explode_block_words, "place long, word string")
    words = spread(words.where("word IS NOT NULL"), ["word"])
    encoded = words.join(spread(build_word_table(words, tokenizer), ["word"]), "word")
    lookups = encoded.select("place", "ids").mapInArrow(
        _collect_block_ids, "block long, answer binary"
    )
    by_block = spread(lookups, ["block"]).groupBy("block")
    block_lookups = (
        by_block.agg(collect_list("answer")).toDF("answered", "answers").hint("merge")
    )
    return (
        blocks.join(block_lookups, expr("block = answered AND part = 0"), "left")
        .sortWithinPartitions("block", "part")
        .mapInArrow(_expand_token_ids, "doc_id long, ids array<int>")
    )


def build_vocab_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Return the tokenizer's vocabulary as (``id``, ``piece``) rows."""
    pieces, ids = zip(*tokenizer.get_vocab().items())
    return spark.createDataFrame(
        pa.table({"id": pa.array(ids, pa.int32()), "piece": pieces})
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, keeping special tokens and all other columns.

    Unknown and null ids are skipped, and a null or empty list decodes to an empty string. The
    broadcast vocabulary join preserves row order, so pieces are concatenated without a shuffle.
    """
    _check_supported(tokenizer)
    decoder = tokenizer.decoder
    separator = "" if decoder else " "
    schema = StructType([*encoded.drop("ids", "text").schema]).add("text", "string")
    passthrough = struct(encoded.colRegex("`(?!(ids|text)$).*`"), lit("").alias("text"))

    def decode_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        doc_starts = np.flatnonzero(rows["row"].is_valid())
        has_piece = rows["piece"].is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(has_piece)[np.append(doc_starts, len(rows))]
        pieces = pa.ListArray.from_arrays(offsets, rows["piece"].drop_null())
        texts = pc.binary_join(pieces, separator)
        if decoder:
            texts = pa.array(
                [decoder.decode([text]) for text in texts.to_pylist()], pa.string()
            )
        return pa.record_batch(
            [*rows["row"].take(doc_starts).flatten()[:-1], texts], schema.names
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        pending = []
        for batch in coalesce_batches(batches, 1 << 20):
            doc_starts = np.flatnonzero(batch["row"].is_valid())
            if len(doc_starts):
                yield decode_batch(
                    pa.concat_batches([*pending, batch[: doc_starts[-1]]])
                )
                pending, batch = [], batch[doc_starts[-1] :]
            pending.append(batch)
        if pending:
            yield decode_batch(pa.concat_batches(pending))

    def build_chunk(start: Column) -> Column:
        row_if_first = when(start == 1, col("row")).alias("row")
        return struct(row_if_first, F.slice("ids", start, _IDS_PER_ROW).alias("run"))

    starts = sequence(lit(1), greatest(size("ids"), lit(1)), lit(_IDS_PER_ROW))
    rows = encoded.select(passthrough.alias("row"), "ids")
    rows = rows.select(inline(transform(starts, build_chunk)))
    vocabulary = broadcast(build_vocab_table(encoded.sparkSession, tokenizer))
    piece_cols = [f"piece_{n}" for n in range(_IDS_PER_ROW)]
    for n, name in enumerate(piece_cols):
        rows = rows.withColumn("id", get("run", n))
        rows = rows.join(vocabulary.toDF("id", name), "id", "left")
    piece = when(
        coalesce(*piece_cols).isNotNull(), concat_ws(separator, *piece_cols)
    ).alias("piece")
    return rows.select("row", piece).mapInArrow(decode_partition, schema)


def _check_supported(tokenizer: Tokenizer) -> None:
    is_word_level = tokenizer.decoder is None and drops_white_space(tokenizer)
    is_byte_level = isinstance(
        tokenizer.decoder, decoders.ByteLevel
    ) and spaces_lead_words(tokenizer)
    if not is_word_level and not is_byte_level:
        raise ValueError(
            "the tokenizer must be byte-level, or drop spaces and have no decoder"
        )


def _release_memory() -> None:
    """Release memory that a reused Python worker still holds from earlier stages."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _dictionary_encode_block(
    number: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a block and yield it in small parts, with the dictionary in the first.

    Frequent words get the lowest slots (dictionary indices), which compress best.
    """
    words = batch["words"].flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    counts = np.zeros(len(words.dictionary), np.int64)
    np.add.at(counts, codes, 1)
    table = pa.table({"count": counts, "word": words.dictionary})
    order = pc.sort_indices(
        table, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    word_bytes, lengths = from_binary(words.dictionary.take(order), np.uint8)
    code_to_slot = np.argsort(order)
    n_words = batch["words"].value_lengths().to_numpy()
    offsets = lengths_to_offsets(n_words)
    for part, rows in enumerate(slice_by_size(n_words, _WORDS_PER_PART)):
        slots = code_to_slot[codes[offsets[rows.start] : offsets[rows.stop]]]
        doc_ids = batch["doc_id"][rows]
        yield pa.record_batch(
            {
                "block": [(number << 24 | batch["task"][0].as_py()) << 26],
                "part": [part],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "positions": [_compress_arrays(n_words[rows], slots)],
                "words": pa.array(
                    [None if part else _compress_arrays(lengths, word_bytes)],
                    pa.binary(),
                ),
            }
        )


def _compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of small unsigned integers using a byte shuffle followed by Zstandard."""
    header = [len(arrays), *map(len, arrays)]
    payload = np.concatenate([header, *arrays], dtype="<u4", casting="unsafe")
    return zstandard.compress(
        payload.view(np.uint8).reshape(-1, 4).T.tobytes(), level=1
    )


def _decompress_arrays(packed: pa.BinaryScalar) -> list[np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    payload = np.column_stack(byte_planes).view("<i4").ravel()
    sizes, values = np.split(payload[1:], [payload[0]])
    return np.split(values, np.cumsum(sizes)[:-1])


def _explode_block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct word in each block, with ``place`` set to block id plus slot."""
    for batch in batches:
        batch = batch.filter(batch["words"].is_valid())
        for block_id, packed in zip(batch["block"].to_pylist(), batch["words"]):
            lengths, word_bytes = _decompress_arrays(packed)
            words = to_binary(word_bytes.astype(np.uint8), lengths).view(pa.string())
            yield pa.record_batch(
                {"place": block_id + np.arange(len(words)), "word": words}
            )


def _collect_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the token ids in each coalesced batch into one compressed row per block."""
    for batch in coalesce_batches(batches, _LOOKUP_BATCH_BYTES):
        batch = batch.sort_by("place")
        blocks, slots = np.divmod(batch["place"].to_numpy(), 1 << 26)
        block_starts = np.flatnonzero(run_starts(blocks))
        lookups = []
        for rows in map(slice, block_starts, [*block_starts[1:], len(batch)]):
            ids = batch["ids"][rows]
            slot_deltas = np.diff(slots[rows], prepend=0)
            lookups.append(
                _compress_arrays(
                    slot_deltas,
                    ids.value_lengths().to_numpy(),
                    ids.flatten().to_numpy(),
                )
            )
        yield pa.record_batch({"block": blocks[block_starts] << 26, "answer": lookups})


def _order_ids_by_slot(lookups: pa.ListScalar) -> pa.ListArray:
    """Return the token ids of a block's distinct words, ordered by slot."""
    slot_deltas, lengths, ids = zip(*map(_decompress_arrays, lookups.values))
    token_ids = pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )
    return token_ids.take(
        np.argsort(np.concatenate([np.cumsum(deltas) for deltas in slot_deltas]))
    )


def _expand_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand the slot at each word position into its token ids, a few documents at a time."""
    _release_memory()
    for batch in batches:
        for doc_ids, packed, lookups in zip(
            batch["doc_ids"], batch["positions"], batch["answers"]
        ):
            if lookups.is_valid:
                ids_by_slot = _order_ids_by_slot(lookups)
                _release_memory()
            (n_words, slots), offset = _decompress_arrays(packed), 0
            for ids in expand_word_ids(ids_by_slot, slots, n_words):
                chunk_doc_ids = doc_ids.values[offset : offset + len(ids)]
                yield pa.record_batch({"doc_id": chunk_doc_ids, "ids": ids})
                offset += len(ids)
