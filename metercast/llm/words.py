"""Vectorized word splitting and hashing, using flat arrays of byte offsets and hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from metercast.llm.arrays import (
    SLICE_ROWS,
    from_binary,
    mix64,
    lengths_to_offsets,
    ranges,
)

# Mask n selects the n low bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

ODD_MULTIPLIER = 0x9E3779B97F4A7C15

_LONG_WORD = 32
_ROW_BITS = (SLICE_ROWS - 1).bit_length()


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class Words:
    """A batch of texts split into words on ASCII whitespace. Null texts have no words.

    ``data`` holds the texts, each with a newline appended, at ``text_offsets``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, sizes = from_binary(terminated, np.uint8)
        self.text_offsets = lengths_to_offsets(sizes)
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        lengths = self.ends - self.starts
        blocks = sliding_uint64(self.data)
        seeds = lengths.astype(np.uint64) * ODD_MULTIPLIER
        hashes = mix64(
            seeds + (blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = lengths[pending] - offset
            chunk = (
                blocks[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-word n-gram within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.offsets[:-1], counts), counts


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        combined *= ODD_MULTIPLIER
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def tag_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Pack the text index into the high bits of each hash, so a single sort covers all texts."""
    return (text_indices.astype(np.uint64) << (64 - _ROW_BITS)) | (hashes >> _ROW_BITS)


def untag(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack keys from :func:`tag_by_text` into truncated hashes and text indices."""
    return keys & ((1 << (64 - _ROW_BITS)) - 1), (keys >> (64 - _ROW_BITS)).astype(
        np.int64
    )
