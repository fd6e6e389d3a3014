"""Text feature extraction and training data sampling for the quality models."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, pmod, xxhash64

from metercast.llm.arrays import owners, run_starts, run_sums, with_text_columns
from metercast.llm.tables import checkpoint_and_cleanup
from metercast.llm.words import Words, tag_by_text, untag, window_hashes

# Maps each count's name to the bytes it matches.
_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
    "n_continuation_bytes": bytes(range(0x80, 0xC0)),
}
_CLASS_OF_BYTE = bytes(
    next(
        (n for n, members in enumerate(_BYTE_CLASSES.values(), 1) if byte in members), 0
    )
    for byte in range(256)
)

# Every feature except the word count is a ratio, given as (numerator, denominator).
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_rate": ("n_stops", "n_words"),
    "exclamation_rate": ("n_exclamations", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("n_words", *_RATIOS)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character, word and line counts per text. All are zero for a null or empty text."""
    words = Words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    classes = np.frombuffer(words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    counts = {
        name: np.diff(
            np.searchsorted(np.flatnonzero(classes == class_id), words.text_offsets)
        )
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }
    counts["n_words"] = words.counts
    counts["word_chars"] = (
        run_sums(lengths, words.offsets) - counts["n_continuation_bytes"]
    )
    counts["n_short_words"] = run_sums(lengths <= 3, words.offsets, np.int64)
    counts["n_repeat_words"] = _words_in_repeated_windows(words, hashes, width=3)
    return counts | _vocabulary_counts(words, hashes) | _line_counts(texts)


def build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a feature matrix with one row per text and one column per entry in ``FEATURES``."""
    ratios = (
        counts[num] / np.maximum(counts[denom], 1) for num, denom in _RATIOS.values()
    )
    return np.column_stack([counts["n_words"], *ratios])


def _words_in_repeated_windows(
    words: Words, hashes: np.ndarray, width: int
) -> np.ndarray:
    starts, ngram_counts = words.windows(width)
    keys = tag_by_text(window_hashes(hashes, width)[starts], owners(ngram_counts))
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~run_starts(keys[order]))
    repeated_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx - 1])]]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(width)] = True
    return run_sums(is_repeated, words.offsets, np.int64)


def _vocabulary_counts(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    keys = np.sort(tag_by_text(hashes, owners(words.counts)))
    starts = np.flatnonzero(run_starts(keys))
    _, rows = untag(keys[starts])
    max_freq = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_freq, rows, np.diff(starts, append=len(keys)))
    return {
        "n_distinct_words": np.bincount(rows, minlength=len(max_freq)),
        "n_top_word": max_freq,
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    rows = lines_by_text.value_parent_indices().to_numpy()[has_word]
    keys = np.sort(rows << 32 | lines.dictionary_encode().indices.to_numpy()[has_word])
    return {
        "n_lines": np.bincount(rows, minlength=len(texts)),
        "n_dup_lines": np.bincount(keys[~run_starts(keys)] >> 32, minlength=len(texts)),
    }


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample features and labels for up to ``max_rows`` documents, independent of partitioning.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, multiple
    labels for a document are averaged, and duplicate document rows are dropped.
    """
    valid_labels = checkpoint_and_cleanup(
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    doc_hash = xxhash64("doc_id")
    candidates = valid_labels.where(
        pmod(doc_hash, max(valid_labels.count(), 1)) < 2 * max_rows
    )
    sampled_labels = candidates.orderBy(doc_hash).limit(max_rows)
    featurized = with_text_columns(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
        "features array<double>",
        lambda texts: {"features": build_features(compute_text_counts(texts))},
    )
    deduplicated = featurized.drop("text").distinct()
    rows = (
        deduplicated.orderBy(xxhash64("doc_id", "features")).limit(max_rows).toArrow()
    )
    features = (
        pc.list_flatten(rows["features"]).to_numpy().reshape(len(rows), len(FEATURES))
    )
    return features, rows["label"].to_numpy()
