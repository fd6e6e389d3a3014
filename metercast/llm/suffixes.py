"""Executor-side steps of a sparse suffix array: sampling and comparing suffixes.

A window is a sequence of ``min_words`` words, and its minimiser is the seed (a shorter n-gram) in it
with the smallest hash. Equal windows have their minimiser at the same offset, so the suffixes that
start at minimisers are enough to find them all (Grabowski and Raniszewski, 2017).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from metercast.llm.arrays import (
    from_binary,
    mix64,
    owners,
    ranges,
    run_starts,
    to_binary,
)
from metercast.llm.words import ODD_MULTIPLIER, Words, window_hashes


class Anchors(NamedTuple):
    """Each minimiser's text index, seed hash, word offset, and first and last window start.

    In periodic text, the same windows repeat for another ``stretch`` words.
    """

    text: np.ndarray
    seed: np.ndarray
    word: np.ndarray
    first: np.ndarray
    last: np.ndarray
    stretch: np.ndarray


def find_anchors(words: Words, hashes: np.ndarray, min_words: int) -> Anchors:
    """Find the minimiser of every window, breaking ties by the leftmost seed.

    Periodic text has a minimiser in every period. Consecutive minimisers with identical windows
    would produce the same matches, so only the first becomes an anchor.
    """
    seed_words = -(-min_words // 3)
    seeds = window_hashes(hashes, seed_words)
    # Pack the position into the low 32 bits so that the sliding minimum also gives the argmin.
    minima = seeds << 32 | np.arange(len(seeds), dtype=np.uint64)
    n_covered, n_seeds = 1, min_words - seed_words + 1
    while n_covered < n_seeds:
        step = min(n_covered, n_seeds - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    starts, windows_per_text = words.windows(min_words)
    minimisers = (minima[starts] & 0xFFFFFFFF).view(np.int64)
    is_run_start = run_starts(minimisers)
    text_idx = owners(windows_per_text)[is_run_start]
    word_idx = minimisers[is_run_start]
    first = starts[is_run_start]
    last = starts[np.roll(is_run_start, -1)]

    # Three seeds cover a window, and the first and last windows cover those in between.
    seed_offsets = (0, min(seed_words, min_words - seed_words), min_words - seed_words)
    content_hashes = (
        seeds[start + offset] for start in (first, last) for offset in seed_offsets
    )
    is_anchor = np.any(
        [run_starts(key) for key in (text_idx, last - first, *content_hashes)], axis=0
    )
    stretch = word_idx[np.roll(is_anchor, -1)] - word_idx[is_anchor]
    seed = seeds[word_idx[is_anchor]].view(np.int64)
    return Anchors(
        text_idx[is_anchor],
        seed,
        word_idx[is_anchor],
        first[is_anchor],
        last[is_anchor],
        stretch,
    )


def extract_contexts(
    anchors: Anchors, hashes: np.ndarray, min_words: int
) -> dict[str, pa.Array]:
    """Return each anchor's suffix and left context within its windows, as 32-bit word hashes."""
    codes = hashes.astype(np.uint32)
    n_after = anchors.last + min_words - anchors.word
    n_before = anchors.word - anchors.first
    return {
        "suffix": to_binary(codes[ranges(anchors.word, n_after)], n_after),
        "before": to_binary(codes[-ranges(1 - anchors.word, n_before)], n_before),
    }


def _to_padded_matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    codes, lengths = from_binary(column, np.uint32)
    matrix = np.zeros((len(lengths), width), np.uint32)
    matrix[np.arange(width) < lengths[:, None]] = codes
    return matrix, lengths


def extend_matches(
    suffixes: pa.RecordBatch, min_words: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Find cross-document matches among sorted suffixes, yielding row indices and span columns.

    The longest common prefix (LCP) of adjacent suffixes gives how far a run matches to the right.
    Runs are then extended left word by word, and match wherever both lengths add up to a window.
    A span is flagged ``later`` if it also occurs in a document with a smaller id.

    The suffixes of a ``crowded`` seed (a hot key) are spread across tasks. Its windows that occur
    first within this task are also emitted individually, with a ``window`` hash, to be deduplicated
    across tasks.
    """
    ids = suffixes["id_key"].to_numpy()
    position = suffixes["position"].to_numpy()
    length = min_words + suffixes["stretch"].to_numpy()
    after, n_after = _to_padded_matrix(suffixes["suffix"], min_words)
    before, n_before = _to_padded_matrix(suffixes["before"], min_words)
    padded_lcp = np.logical_and.accumulate(after[1:] == after[:-1], axis=1).sum(axis=1)
    lcp = np.append(0, np.minimum(padded_lcp, np.minimum(n_after[1:], n_after[:-1])))

    shifts = np.arange(n_before.max() + 1)
    has_window = (shifts <= n_before[:, None]) & (
        shifts + n_after[:, None] >= min_words
    )
    shared_mask = np.zeros_like(has_window)
    later_mask = np.zeros_like(has_window)
    left_hash = np.zeros(len(ids), np.uint64)
    for shift in shifts:
        rows = np.flatnonzero(has_window[:, shift])
        run_ids = np.cumsum(lcp < min_words - shift, dtype=np.uint64)
        group_keys = (left_hash + run_ids)[rows]
        order = np.argsort(group_keys)
        rows = rows[order]
        is_group_start = run_starts(group_keys[order])
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        min_ids = np.minimum.reduceat(ids[rows], group_starts)[group_ids]
        shared_mask[rows, shift] = (
            np.maximum.reduceat(ids[rows], group_starts)[group_ids] > min_ids
        )
        later_mask[rows, shift] = ids[rows] > min_ids
        left_hash = mix64(left_hash + before[:, shift])

    for is_later, match_mask in ((False, shared_mask), (True, later_mask)):
        rows = np.flatnonzero(match_mask.any(axis=1))
        start = position[rows] - shifts[-1] + match_mask[rows, ::-1].argmax(axis=1)
        end = position[rows] - match_mask[rows].argmax(axis=1) + length[rows]
        yield rows, {"start": start, "end": end, "later": is_later}

    is_hot_key = suffixes["crowded"].to_numpy(zero_copy_only=False)
    rows, shift = np.nonzero(has_window & ~later_mask & is_hot_key[:, None])
    context = np.hstack([before[:, ::-1], after])
    window_hash = np.zeros(len(rows), np.uint64)
    for offset in range(min_words):
        window_hash = (
            window_hash * ODD_MULTIPLIER + context[rows, min_words - shift + offset]
        )
    start = position[rows] - shift
    yield rows, {
        "start": start,
        "end": start + length[rows],
        "window": window_hash.view(np.int64),
    }
