"""Executor-side steps of phrase deduplication.

A *window* is a run of ``width`` words. Its *anchor* (minimizer) is the smallest hash of the shorter
n-grams inside it, so equal windows have equal anchors. A *segment*, or stretch, is the text of
consecutive windows that share an anchor. A *phrase* is a run of repeated windows whose first
occurrences form that same run, so any later occurrence of the phrase duplicates all of them.
"""

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metercast.llm.arrays import (
    lengths_to_offsets,
    owners,
    ranges,
    run_starts,
    slice_by_size,
    to_binary,
)
from metercast.llm.spans import TEXT_KEY
from metercast.llm.words import Words, window_hashes

# Location of an occurrence: the text key and the zero-based word offset within that text.
PLACE = (*TEXT_KEY, "start")

# An automaton uses about 250 bytes per phrase word.
_WORDS_PER_AUTOMATON = 1 << 18
_WORDS_PER_SLICE = 1 << 20
# State transitions are looked up by linear scan, so words are encoded in a small alphabet.
_LETTER_BITS = 6


def _word_strings(words: Words) -> pa.Array:
    """Return the words as a string array."""
    boundaries = np.column_stack([words.starts, words.ends]).ravel()
    gaps_and_words = to_binary(words.data, np.diff(boundaries, prepend=0)).view(
        pa.string()
    )
    return gaps_and_words.take(np.arange(1, len(boundaries), 2))


def _join_words(
    word_strings: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Join each range of words into a space-separated string."""
    word_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), word_strings.take(ranges(starts, lengths))
    )
    return pc.binary_join(word_lists, " ")


def _factorize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return dictionary codes, assigned in order of appearance, and the first index of each code."""
    codes = texts.dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(run_starts(np.maximum.accumulate(codes)))


def find_anchor_segments(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor, first word index and window count."""
    seed_words = -(-2 * width // 5)
    seeds = window_hashes(words.hashes(), seed_words)
    # Pack the position into the low 32 bits so the minimum also gives its index (leftmost on ties).
    packed = seeds << 32 | np.arange(len(seeds), dtype=np.uint64)
    minimizers = packed[: max(len(words.starts) - width + 1, 0)].copy()
    for shift in range(1, width - seed_words + 1):
        np.minimum(minimizers, packed[shift : shift + len(minimizers)], out=minimizers)
    starts, _ = words.windows(width)
    anchor_idx = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    boundaries = np.flatnonzero(run_starts(anchor_idx))
    return (
        seeds[anchor_idx[boundaries]].view(np.int64),
        starts[boundaries],
        np.diff(boundaries, append=len(starts)),
    )


def find_candidates(
    docs: pa.RecordBatch, repeated_anchors: np.ndarray, crowded: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield distinct segments for ``repeated_anchors``, with local counts and first locations.

    Segments with skewed anchors (``crowded``) are emitted as individual windows with a null anchor.
    ``docs`` must be sorted by ``TEXT_KEY``.
    """
    words = Words(docs["text"])
    anchors, starts, n_windows = find_anchor_segments(words, width)
    is_skewed = np.isin(anchors, crowded)
    n_rows = np.where(is_skewed, n_windows, np.isin(anchors, repeated_anchors))
    lengths = np.where(is_skewed, width, n_windows + width - 1).repeat(n_rows)
    anchors = pa.array(anchors, mask=is_skewed).take(owners(n_rows))
    starts = ranges(starts, n_rows)
    word_strings = _word_strings(words)
    for row_slice in slice_by_size(lengths, _WORDS_PER_SLICE, _WORDS_PER_SLICE):
        texts = _join_words(word_strings, starts[row_slice], lengths[row_slice])
        codes, distinct_idx = _factorize(texts)
        first_word = starts[row_slice][distinct_idx]
        doc_idx = np.searchsorted(words.offsets, first_word, "right") - 1
        yield pa.record_batch(
            {
                "anchor": anchors[row_slice].take(distinct_idx),
                "n": np.bincount(codes),
                "text": texts.take(distinct_idx),
                **{name: docs[name].take(doc_idx) for name in TEXT_KEY},
                "start": first_word - words.offsets[doc_idx],
            }
        )


def verify_candidates(stretches: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the verified phrases for each ``block`` that repeats them.

    ``stretches`` must contain all :func:`find_candidates` rows for each of its anchors. Windows are
    compared by text, so hash collisions cannot cause false matches.
    """
    stretches = stretches.sort_by([(name, "ascending") for name in PLACE])
    segment_codes, distinct_idx = _factorize(stretches["text"])
    words = Words(stretches["text"].take(distinct_idx))
    word_strings, (starts, n_windows) = _word_strings(words), words.windows(width)
    window_to_segment = owners(n_windows)
    window_codes, first_idx = _factorize(
        _join_words(word_strings, starts, np.full(len(starts), width))
    )
    window_counts = np.bincount(
        window_codes,
        np.bincount(segment_codes, stretches["n"].to_numpy())[window_to_segment],
    )

    repeat_idx = np.flatnonzero(window_counts[window_codes] > 1)
    origin_idx = first_idx[window_codes[repeat_idx]]
    run_keys = (
        repeat_idx - np.arange(len(repeat_idx)),
        origin_idx - repeat_idx,
        window_to_segment[repeat_idx],
        window_to_segment[origin_idx],
    )
    phrase_starts = np.flatnonzero(
        np.any([run_starts(key) for key in run_keys], axis=0)
    )
    lengths = np.diff(phrase_starts, append=len(repeat_idx)) + width - 1
    repeat_idx = repeat_idx[phrase_starts]
    origin_idx = origin_idx[phrase_starts]
    origin_locations = stretches.select(PLACE).take(
        distinct_idx[window_to_segment[origin_idx]]
    )
    phrases = pa.record_batch(
        {
            "text": _join_words(word_strings, starts[repeat_idx], lengths),
            **{name: origin_locations[name] for name in TEXT_KEY},
            "start": origin_locations["start"].to_numpy()
            + starts[origin_idx]
            - words.offsets[window_to_segment[origin_idx]],
        }
    )
    phrase_counts = np.bincount(
        window_to_segment[repeat_idx], minlength=len(distinct_idx)
    )
    row_idx = owners(phrase_counts[segment_codes])
    phrase_idx = ranges(
        lengths_to_offsets(phrase_counts)[segment_codes], phrase_counts[segment_codes]
    )
    is_first = (row_idx == distinct_idx[segment_codes[row_idx]]) & (
        origin_idx == repeat_idx
    )[phrase_idx]
    is_repeated = ~is_first | (stretches["n"].to_numpy()[row_idx] > 1)
    block_ids = stretches["block"].take(row_idx[is_repeated])
    return phrases.take(phrase_idx[is_repeated]).append_column("block", block_ids)


def _encode_as_letters(codes: np.ndarray, n_letters: int) -> str:
    """Encode each code as letters, using one alphabet per digit to keep matches word-aligned."""
    positions = np.arange(n_letters, dtype="<u4")
    digits = (
        codes.astype("<u4")[:, None] >> positions * _LETTER_BITS
        & (1 << _LETTER_BITS) - 1
    )
    return (digits + (positions << _LETTER_BITS) + 1).tobytes().decode("utf-32-le")


def find_occurrences(
    words: Words, phrases: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Compile the phrases into Aho-Corasick automata and scan the texts with each one.

    Yields arrays with the phrase index, start word and exclusive end word of every occurrence.
    """
    phrase_words = Words(phrases)
    word_strings = _word_strings(words)
    phrase_word_strings = _word_strings(phrase_words)
    for phrase_slice in slice_by_size(
        phrase_words.counts, _WORDS_PER_AUTOMATON, _WORDS_PER_AUTOMATON
    ):
        word_offsets = phrase_words.offsets[phrase_slice.start : phrase_slice.stop + 1]
        encoded = phrase_word_strings[
            word_offsets[0] : word_offsets[-1]
        ].dictionary_encode()
        unknown_code = len(encoded.dictionary)
        n_letters = -(-unknown_code.bit_length() // _LETTER_BITS)
        letters = _encode_as_letters(encoded.indices.to_numpy(), n_letters)
        letter_offsets = ((word_offsets - word_offsets[0]) * n_letters).tolist()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, (start, end) in enumerate(
            zip(letter_offsets, letter_offsets[1:]), phrase_slice.start
        ):
            automaton.add_word(letters[start:end], i)
        automaton.make_automaton()

        codes = (
            pc.index_in(word_strings, encoded.dictionary)
            .fill_null(unknown_code)
            .to_numpy()
        )
        matches = chain.from_iterable(
            automaton.iter(_encode_as_letters(codes, n_letters))
        )
        last_letter, phrase_idx = np.fromiter(matches, np.int64).reshape(-1, 2).T
        end = last_letter // n_letters + 1
        first_word = end - phrase_words.counts[phrase_idx]
        is_within_doc = (
            end <= words.offsets[np.searchsorted(words.offsets, first_word, "right")]
        )
        yield phrase_idx[is_within_doc], first_word[is_within_doc], end[is_within_doc]


def remove_later_occurrences(docs: pa.RecordBatch, phrases: pa.Table) -> pa.Table:
    """Remove every occurrence of each phrase except the one at its first location."""
    words = Words(docs["text"])
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    for phrase_idx, start, end in find_occurrences(
        words, phrases["text"].combine_chunks()
    ):
        doc_idx = np.searchsorted(words.offsets, start, "right") - 1
        location = (
            *(docs[name].to_numpy()[doc_idx] for name in TEXT_KEY),
            start - words.offsets[doc_idx],
        )
        is_duplicate = np.any(
            np.not_equal(
                location, [phrases[name].to_numpy()[phrase_idx] for name in PLACE]
            ),
            axis=0,
        )
        np.add.at(coverage_deltas, start[is_duplicate], 1)
        np.add.at(coverage_deltas, end[is_duplicate], -1)

    removed_idx = np.flatnonzero(coverage_deltas.cumsum())
    doc_idx = np.searchsorted(words.offsets, removed_idx, "right") - 1
    is_span_start = run_starts(removed_idx - np.arange(len(removed_idx))) | run_starts(
        doc_idx
    )
    start, end, span_to_doc = (
        removed_idx[is_span_start],
        removed_idx[np.roll(is_span_start, -1)] + 1,
        doc_idx[is_span_start],
    )
    # Remove each span with its trailing whitespace, and drop each text's terminator byte.
    text_ends = words.text_offsets[1:] - 1
    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[end], text_ends[span_to_doc]
    )
    n_removed_bytes = end_bytes - words.starts[start]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[ranges(words.starts[start], n_removed_bytes)] = keep_mask[text_ends] = (
        False
    )
    sizes = (
        np.diff(words.text_offsets)
        - 1
        - np.bincount(span_to_doc, n_removed_bytes, len(docs)).astype(np.int64)
    )
    cleaned_texts = to_binary(words.data[keep_mask], sizes).view(pa.string())

    span_bounds = [bound - words.offsets[span_to_doc] for bound in (start, end)]
    span_offsets = lengths_to_offsets(np.bincount(span_to_doc, minlength=len(docs)))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": pc.if_else(docs["text"].is_valid(), cleaned_texts, None),
            "n_words": words.counts,
            "n_removed": np.bincount(doc_idx, minlength=len(docs)),
            "removed": pa.ListArray.from_arrays(
                span_offsets, pa.StructArray.from_arrays(span_bounds, ["start", "end"])
            ),
        }
    )
