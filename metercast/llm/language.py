"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2017).

Each text is represented by the mean embedding of its words' byte n-grams and classified by a linear
softmax. Held-out examples are used to fit a temperature that depends on the subword count, and a
score threshold below which predictions are rejected.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, pmod, xxhash64

from metercast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    run_sums,
    with_text_columns,
)
from metercast.llm.words import LOW_BYTE_MASKS, ODD_MULTIPLIER, sliding_uint64
from metercast.operators.arrow_output import arrow_schema
from metercast.operators.ordering import head
from metercast.session import spread

UNDETERMINED = "und"

# Each input byte needs one value per column, so languages are summed in chunks to limit memory.
_COLUMNS_PER_PASS = 5
_BUCKET_BITS = 16
_SUBWORD_BYTES = (2, 3, 4, 5)
# Training data is augmented with excerpts of these word counts so the model handles short texts.
_EXCERPT_WORDS = (2, 6, 20)
_EXAMPLE_SCHEMA = "lang string, draw long, part int, buckets binary, counts binary"

# A text's distinct hash buckets and their counts.
SubwordBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its calibration parameters.

    The logits of a text with n subwords are multiplied by ``sharpness * n ** growth``.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float
    growth: float
    min_score: float


def _hash_subwords(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each byte position for each subword length, and the word offsets.

    Subwords that extend past the end of a word map to bucket 0.
    """
    delimited = pc.binary_join_element_wise(b"<", words.cast(pa.binary()), b">", b"")
    data, sizes = from_binary(delimited, np.uint8)
    offsets = lengths_to_offsets(sizes)
    byte_windows = sliding_uint64(data).copy()
    bytes_left = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    buckets = []
    for length in _SUBWORD_BYTES:
        hashed = ((byte_windows & LOW_BYTE_MASKS[length]) * ODD_MULTIPLIER) >> (
            64 - _BUCKET_BITS
        )
        buckets.append(hashed.view(np.int64) * (bytes_left >= length))
    return buckets, offsets


def _split_words(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_trim_whitespace(texts.fill_null("")))
    )


def _sum_over_subwords(texts: pa.Array, lookup_table: np.ndarray) -> np.ndarray:
    """Sum the lookup table rows for each text's subwords, looking up each distinct word once."""
    tokens = _split_words(texts)
    words = tokens.flatten().dictionary_encode()
    buckets, offsets = _hash_subwords(words.dictionary)

    def sum_chunk(start: int) -> np.ndarray:
        columns = np.ascontiguousarray(
            lookup_table[:, start : start + _COLUMNS_PER_PASS]
        )
        per_word = run_sums(sum(columns.take(ids, axis=0) for ids in buckets), offsets)
        return run_sums(
            per_word.take(words.indices.to_numpy(), axis=0), tokens.offsets.to_numpy()
        )

    return np.hstack(
        [
            sum_chunk(start)
            for start in range(0, lookup_table.shape[1], _COLUMNS_PER_PASS)
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_examples(docs: DataFrame, max_rows: int, max_per_language: int) -> pa.Table:
    """Return subword bags for a stratified sample, as balanced across languages as possible."""
    labelled = docs.where(col("lang").isNotNull()).select("doc_id", "lang", "text")
    labelled = labelled.withColumn("draw", xxhash64("doc_id", "lang"))
    lang_counts = (
        labelled.groupBy("lang").count().orderBy(desc("count"), "lang").limit(max_rows)
    )
    # Downsample first so only a few thousand rows per language are ranked, however common it is.
    candidate_keys = (
        labelled.join(broadcast(lang_counts), "lang")
        .where(pmod("draw", "count") < 2 * max_per_language)
        .select("lang", "draw")
        .distinct()
    )
    ranked = head(candidate_keys, ["lang"], ["draw"], max_per_language, "rank")
    sampled_keys = ranked.orderBy("rank", "draw").limit(max_rows).select("draw")
    texts = (
        labelled.join(broadcast(sampled_keys), "draw")
        .where(col("text").rlike(r"\p{L}"))
        .groupBy("draw", "lang")
        .agg(F.min("text").alias("text"))
    )
    schema = arrow_schema(_EXAMPLE_SCHEMA)

    def build_bags(batches):
        for batch in batches:
            for row, words in zip(
                batch.drop_columns("text").to_pylist(), _split_words(batch["text"])
            ):
                buckets, offsets = _hash_subwords(words.values)
                rng = np.random.default_rng(abs(row["draw"]))
                rows = []
                lengths = [len(words), *(n for n in _EXCERPT_WORDS if n < len(words))]
                for part, length in enumerate(lengths):
                    start = rng.integers(len(words) - length + 1)
                    excerpt = [
                        ids[offsets[start] : offsets[start + length]] for ids in buckets
                    ]
                    bucket_ids, counts = np.unique(excerpt, return_counts=True)
                    bag = {
                        "buckets": bucket_ids[bucket_ids > 0]
                        .astype(np.uint16)
                        .tobytes(),
                        "counts": counts[bucket_ids > 0].astype(np.float32).tobytes(),
                    }
                    rows.append(row | bag | {"part": part})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spread(texts, ["draw"]).mapInArrow(build_bags, _EXAMPLE_SCHEMA).toArrow()


def _fit_sgd(
    bags: list[SubwordBag],
    labels: np.ndarray,
    n_languages: int,
    dimensions: int,
    n_epochs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy by SGD, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, n_languages)).astype(
        np.float32
    )
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(n_epochs)])
    for lr, example in zip(
        np.linspace(0.2, 0, len(order), False, dtype=np.float32), order
    ):
        buckets, counts = bags[example]
        freqs = counts / counts.sum()
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(mean @ weights)
        error[labels[example]] -= 1
        # Divide by the squared norm so the mean embedding's step size is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs * (lr / (freqs @ freqs)), weights @ error
        )
        weights -= lr / dimensions * np.outer(mean, error)
    return embeddings, weights


def _calibrate(
    logits: np.ndarray, subword_counts: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, float, float]:
    """Return maximum-likelihood sharpness and growth, and the lowest threshold meeting ``precision``."""
    if not len(labels):
        return 1.0, 0.0, 0.5

    def predict_proba(params):
        return _softmax(logits * params[0] * subword_counts[:, None] ** params[1])

    def log_likelihood(params):
        return np.log(
            predict_proba(params)[np.arange(len(labels)), labels] + 1e-4
        ).sum()

    best_params = max(
        product(np.geomspace(0.02, 4, 24), np.linspace(0, 0.5, 6)), key=log_likelihood
    )
    probs = predict_proba(best_params)
    order = np.argsort(-probs.max(axis=1))
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == labels)[order])
    valid_cutoffs = order[
        cumulative_correct >= precision * np.arange(1, len(order) + 1)
    ]
    return *map(float, best_params), (
        float(probs[valid_cutoffs[-1]].max()) if len(valid_cutoffs) else 1.0
    )


def train(
    docs: DataFrame,
    max_rows: int = 3000,
    max_per_language: int = 1000,
    dimensions: int = 16,
    n_epochs: int = 3,
    precision: float = 0.99,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of at most ``max_rows`` documents.

    Rows with a null language or no letters are skipped, and duplicate ids count once. A fifth of
    each language is held out for calibration. With no training data, every prediction is ``und``.
    """
    examples = _sample_examples(docs, max_rows, max_per_language)
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lang", "draw", "part")]
    )
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    languages = languages.tolist() or [UNDETERMINED]
    bags = [
        (
            np.frombuffer(buckets.as_buffer(), np.uint16),
            np.frombuffer(counts.as_buffer(), np.float32),
        )
        for buckets, counts in zip(examples["buckets"], examples["counts"])
    ]
    doc_indices = np.cumsum(examples["part"].to_numpy() == 0)
    is_holdout = (doc_indices - doc_indices[np.searchsorted(labels, labels)]) % 5 == 4
    train_bags, holdout_bags = (
        [bags[i] for i in np.flatnonzero(mask)] for mask in (~is_holdout, is_holdout)
    )
    embeddings, weights = _fit_sgd(
        train_bags, labels[~is_holdout], len(languages), dimensions, n_epochs
    )
    subword_counts = np.array([counts.sum() for _, counts in holdout_bags])
    logits = np.array(
        [n @ embeddings[buckets] @ weights / n.sum() for buckets, n in holdout_bags]
    )
    calibration = _calibrate(logits, subword_counts, labels[is_holdout], precision)
    return LanguageModel(languages, embeddings, weights, *calibration)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, in one scan.

    Rejected rows still report the most likely language, with ties broken by sort order. Texts are
    not truncated. Null texts and texts with no letters get ``und`` with score 0 and are rejected.
    Duplicate rows are preserved, and the output columns overwrite any with the same names.
    """
    # The model is linear, so per-bucket logits are precomputed. The last column counts subwords.
    logits = model.embeddings @ model.weights
    lookup_table = np.column_stack([logits, np.arange(len(logits)) > 0]).astype(
        np.float32
    )
    languages = np.array(model.languages, object)
    sharpness = model.sharpness
    growth = model.growth
    min_score = model.min_score

    def predict(texts):
        sums = _sum_over_subwords(texts, lookup_table).astype(float)
        probs = _softmax(
            sums[:, :-1] * sharpness * np.maximum(sums[:, -1:], 1) ** (growth - 1)
        )
        has_letter = pc.match_substring_regex(texts.fill_null(""), r"\p{L}")
        predicted = np.where(has_letter, languages[probs.argmax(axis=1)], UNDETERMINED)
        score = np.where(predicted != UNDETERMINED, probs.max(axis=1), 0.0)
        return {"lang_pred": predicted, "score": score, "rejected": score < min_score}

    return with_text_columns(
        docs, "lang_pred string, score double, rejected boolean", predict
    )
