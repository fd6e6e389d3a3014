"""Deduplicate passages across documents using a sparse, word-level suffix array.

A word is removed if it is in a run of ``min_words`` words that also occurs in a document with a
smaller id, so the first occurrence is kept. Matching is case-sensitive and ignores whitespace
differences. About one in eighteen suffixes is sampled, and only those whose leading words occur in
multiple documents are sorted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    regexp_count,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from metercast.llm.arrays import run_starts, slice_text_batches
from metercast.llm.spans import (
    TEXT_KEY,
    attach_spans,
    merge_spans,
    restore_rows,
    text_key,
)
from metercast.llm.suffixes import (
    Anchors,
    extract_contexts,
    extend_matches,
    find_anchors,
)
from metercast.llm.tables import checkpoint_and_cleanup
from metercast.llm.words import Words
from metercast.operators.arrow_output import arrow_schema, to_table
from metercast.operators.joins import skew_aware_join
from metercast.session import spread

# Seeds with more suffixes than this are salted across multiple tasks.
BUCKET_SIZE = 4096

_ROWS_PER_COMPARISON = 4096
_SUFFIX_SCHEMA = (
    "seed long, id_key long, text_key long, position long, stretch long, suffix binary, "
    "before binary, n_parts long"
)
_MATCH_SCHEMA = (
    "id_key long, text_key long, later boolean, start long, end long, window long"
)


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return the maximal word spans that also occur in other documents, keyed by ``TEXT_KEY``.

    Rows where ``later`` is false cover all repeated spans. Rows where it is true cover the spans
    that also occur in a document with a smaller id.
    """
    texts = docs.select(*text_key(), "text")
    suffixes = _extract_suffixes(
        texts, _find_repeated_seeds(texts, min_words, bucket_size), min_words
    )
    salt = pmod(xxhash64(*TEXT_KEY, "position"), "n_parts")
    bucketed = suffixes.withColumns(
        {"bucket": xxhash64("seed", salt), "crowded": col("n_parts") > 1}
    ).drop("seed", "n_parts")
    schema = arrow_schema(_MATCH_SCHEMA)

    def match_suffixes(batches):
        for batch in _rebatch_by_bucket(batches):
            for row_idx, columns in extend_matches(batch, min_words):
                keys = {name: batch[name].take(row_idx) for name in TEXT_KEY}
                yield from to_table(schema, len(row_idx), keys | columns).to_batches()

    sorted_suffixes = spread(bucketed, ["bucket"]).sortWithinPartitions(
        "bucket", "suffix"
    )
    matches = checkpoint_and_cleanup(
        sorted_suffixes.mapInArrow(match_suffixes, _MATCH_SCHEMA)
    )
    spans = matches.where("window IS NULL").unionByName(
        _resolve_skewed_matches(matches)
    )
    return merge_spans(spans.repartition(*TEXT_KEY), [*TEXT_KEY, "later"])


def remove_repeats(
    docs: DataFrame, min_words: int = 50, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add deduplication statistics.

    Adds ``removed`` (zero-based, half-open spans of word positions), ``n_removed_words``, and
    ``n_repeated_words``, which includes first occurrences. Existing columns with these names are
    overwritten. Every row is kept, even if all its words are removed. Null, empty and short texts
    are unchanged. Rows with the same id form one document, and repeats within a document are kept.
    Rows with a null id form one document that sorts last. Empty input returns no rows.
    """
    docs_with_spans = attach_spans(
        docs, find_repeated_spans(docs, min_words, bucket_size)
    )
    return restore_rows(
        _remove_spans(docs_with_spans), {name: col(name) for name in _REMOVAL_COLUMNS}
    )


def drop_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Like :func:`remove_repeats`, but add no columns and drop rows whose words are all removed."""
    docs_with_spans = attach_spans(
        docs, find_repeated_spans(docs, min_words).where("later")
    )
    first_span = try_element_at("spans", lit(1))
    n_words = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    is_fully_removed = when(
        first_span["start"] == 0, first_span["end"] == n_words
    ).otherwise(False)
    return restore_rows(
        _remove_spans(docs_with_spans.where(~is_fully_removed)), {"text": col("text")}
    )


_REMOVAL_COLUMNS = ("text", "n_repeated_words", "n_removed_words", "removed")


def _remove_spans(docs_with_spans: DataFrame) -> DataFrame:
    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist())
        cleaned = [
            _remove_word_spans(text, row_spans) if row_spans else text
            for text, row_spans in rows
        ]
        return pa.array(cleaned, pa.binary()).view(pa.string())

    def filter_spans(later: bool):
        filtered = F.filter("spans", lambda span: span["later"] == later)
        return transform(filtered, lambda span: span.dropFields("later"))

    def count_words(later: bool):
        lengths = transform(
            filter_spans(later), lambda span: span["end"] - span["start"]
        )
        return aggregate(
            lengths, lit(0).cast("long"), lambda total, length: total + length
        )

    columns = (
        remove_spans_udf("text", filter_spans(True)),
        count_words(False),
        count_words(True),
        filter_spans(True),
    )
    return docs_with_spans.select("row", *columns).toDF("row", *_REMOVAL_COLUMNS)


def _remove_word_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove each span with its trailing whitespace, or leading whitespace if it ends the text."""
    words = Words(pa.array([text]))
    fragments = []
    cursor = 0
    for span in spans:
        fragments.append(text[cursor : words.starts[span["start"]]])
        if span["end"] == len(words.starts):
            return b"".join(fragments).rstrip()
        cursor = words.starts[span["end"]]
    return b"".join([*fragments, text[cursor:]])


def _find_repeated_seeds(
    texts: DataFrame, min_words: int, bucket_size: int
) -> DataFrame:
    """Return each text's seeds that also occur under another id, with their salt bucket counts."""

    def sample_seeds(batches):
        for batch in slice_text_batches(batches):
            words = Words(batch["text"])
            anchors = find_anchors(words, words.hashes(), min_words)
            keys = {name: batch[name].take(anchors.text) for name in TEXT_KEY}
            yield pa.record_batch(keys | {"seed": anchors.seed})

    seeds = checkpoint_and_cleanup(
        texts.mapInArrow(sample_seeds, "id_key long, text_key long, seed long")
    )
    seed_stats = seeds.groupBy("seed").agg(
        ceil(count("*") / bucket_size).alias("n_parts"),
        (F.min("id_key") < F.max("id_key")).alias("repeated"),
    )
    repeated = skew_aware_join(
        seeds, seed_stats.where("repeated").drop("repeated"), ["seed"]
    )
    seed_set = collect_set(struct("seed", "n_parts")).alias("seeds")
    return repeated.groupBy(*TEXT_KEY).agg(seed_set)


def _extract_suffixes(texts: DataFrame, seeds: DataFrame, min_words: int) -> DataFrame:
    def sample_suffixes(batches):
        for batch in slice_text_batches(batches):
            words = Words(batch["text"])
            hashes = words.hashes()
            anchors = find_anchors(words, hashes, min_words)
            repeated_seeds = batch["seeds"].flatten().sort(by="seed")
            seed_hashes = repeated_seeds.field("seed").to_numpy()
            seed_idx = np.minimum(
                np.searchsorted(seed_hashes, anchors.seed), len(seed_hashes) - 1
            )
            is_repeated = seed_hashes[seed_idx] == anchors.seed
            anchors = Anchors(*(column[is_repeated] for column in anchors))
            yield pa.record_batch(
                {
                    "seed": anchors.seed,
                    **{name: batch[name].take(anchors.text) for name in TEXT_KEY},
                    "position": anchors.word - words.offsets[anchors.text],
                    "stretch": anchors.stretch,
                    **extract_contexts(anchors, hashes, min_words),
                    "n_parts": repeated_seeds.field("n_parts").take(
                        seed_idx[is_repeated]
                    ),
                }
            )

    # Even a small corpus has too many repeated seeds to broadcast.
    texts_with_seeds = texts.join(
        checkpoint_and_cleanup(seeds).hint("merge"), list(TEXT_KEY)
    )
    return texts_with_seeds.mapInArrow(sample_suffixes, _SUFFIX_SCHEMA)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on bucket boundaries, carrying over only the last bucket on each flush."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_bucket_start = np.flatnonzero(run_starts(buffer["bucket"].to_numpy()))[-1]
        if last_bucket_start >= _ROWS_PER_COMPARISON:
            yield buffer[:last_bucket_start]
            buffer = buffer[last_bucket_start:]
    if buffer is not None:
        yield buffer


def _resolve_skewed_matches(matches: DataFrame) -> DataFrame:
    """For skewed seeds, compare each task's first occurrence of a window across all tasks."""
    windows = matches.where("window IS NOT NULL")
    id_bounds = windows.groupBy("window").agg(
        F.min("id_key").alias("least"), F.max("id_key").alias("greatest")
    )
    later_flags = array_distinct(array(lit(False), col("id_key") > col("least")))
    shared_windows = skew_aware_join(
        windows, id_bounds.where("least < greatest"), ["window"]
    )
    return shared_windows.withColumn("later", explode(later_flags)).select(
        *matches.columns
    )
