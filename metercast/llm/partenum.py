"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Two sets of similar size that meet the similarity threshold differ in at most k shingles. Shingles
are hash-partitioned into more than k / 2 parts, so at least one part has at most one difference.
Each part is split into cells, and the shingles in each leave-one-out subset of its cells are hashed
into a signature. Both sets then share the signature of the subset that excludes the difference.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metercast.llm.arrays import (
    mix64,
    lengths_to_offsets,
    owners,
    ranges,
    run_starts,
    run_sums,
)
from metercast.llm.words import Words, tag_by_text, untag, window_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``threshold``.

    ``cells`` (per part) and ``surplus`` (the fraction of extra parts above the minimum) trade
    signature count against false-positive candidates. Neither affects which texts match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    cells: int = 3
    surplus: float = 0.1

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.shingle_words < 1 or self.cells < 2 or self.surplus < 0:
            raise ValueError(
                "shingles need a word, parts two cells, and the surplus to be >= 0"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Return whether two sets match, given their intersection size and sum of sizes."""
        numerator, denominator = self.ratio
        return denominator * intersection_size >= numerator * (
            total_size - intersection_size
        )

    def largest_partner(self, size):
        """Return the size of the largest set that can match a set of the given size."""
        numerator, denominator = self.ratio
        return size * denominator // numerator

    def max_differences(self, total_size):
        """Return the maximum Hamming distance between matching sets, given their sum of sizes."""
        numerator, denominator = self.ratio
        return total_size * (denominator - numerator) // (denominator + numerator)

    def band_tops(self, size: int) -> np.ndarray:
        """Return the inclusive upper bound of each size band, up to one band past ``size``.

        Matching sets are always in the same band or in adjacent bands.
        """
        upper_bounds = [0, self.largest_partner(1)]
        while upper_bounds[-2] < size:
            upper_bounds.append(self.largest_partner(upper_bounds[-1] + 1))
        return np.array(upper_bounds)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the shingle count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle, and
    a text with no words produces none.
    """
    words = Words(pc.ascii_lower(texts))
    pad_positions = np.repeat(words.offsets[1:], np.maximum(width - words.counts, 0))
    lengths = np.maximum(words.counts, width)
    n_shingles = (lengths - width + 1) * (words.counts > 0)
    hashes = window_hashes(np.insert(words.hashes(), pad_positions, 0), width)
    hashes = hashes[ranges(lengths_to_offsets(lengths)[:-1], n_shingles)]
    tagged = np.sort(tag_by_text(hashes, owners(n_shingles)))
    shingles, text_idx = untag(tagged[run_starts(tagged)])
    return shingles, np.bincount(text_idx, minlength=len(texts))


def compute_signatures(
    shingles: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
    next_band: bool,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Compute each set's signatures for its own size band or the next one.

    Returns the set index of each signature and the signature columns.

    A pair is found in the band of its larger set. In that band, matching sets share more than
    ``spare`` signatures, so prefix filtering can drop that many if all sets use the same ordering.
    Signatures of empty cells are dropped first, and kept only if needed to avoid missing a match.
    """
    upper_bounds = similarity.band_tops(sizes.max())
    band = upper_bounds[np.searchsorted(upper_bounds, sizes) + next_band]
    min_parts = (similarity.max_differences(2 * band) + 1) / 2
    n_parts = np.ceil(min_parts * (1 + similarity.surplus)).astype(np.int64) + 2
    part_offsets = lengths_to_offsets(n_parts)
    part_to_set = owners(n_parts)
    n_cells = similarity.cells

    low_bits = (shingles & 0xFFFFFFFF).view(np.int64)
    cell_idx = low_bits * np.repeat(n_parts * n_cells, sizes) >> 32
    cell_hashes = np.zeros(part_offsets[-1] * n_cells, np.uint64)
    np.add.at(
        cell_hashes,
        cell_idx + np.repeat(part_offsets[:-1] * n_cells, sizes),
        shingles + 1,
    )
    cell_hashes = cell_hashes.reshape(-1, n_cells)
    subset_hashes = sum(cell_hashes.T)[:, None] - cell_hashes
    part_keys = (band[part_to_set] << 32) + ranges(0, n_parts) * n_cells
    signatures = subset_hashes + mix64(
        (part_keys[:, None] + np.arange(n_cells)).view(np.uint64)
    )

    # Changing all of a part's signatures takes one difference if it has a single non-empty cell,
    # and two if it has more.
    min_diffs_to_miss = run_sums(np.minimum(sum(cell_hashes.T > 0), 2), part_offsets)
    max_match_size = np.minimum(similarity.largest_partner(sizes), band)
    max_diffs = similarity.max_differences(sizes + max_match_size)
    slack = min_diffs_to_miss - max_diffs - 1
    keep_mask = ((subset_hashes > 0) | (slack < 0)[part_to_set, None]) & (
        max_diffs > 0
    )[part_to_set, None]
    set_idx = np.repeat(part_to_set, n_cells)[keep_mask.ravel()]
    return set_idx, {
        "band": band.astype(np.int32)[set_idx],
        "spare": np.maximum(slack, 0).astype(np.int32)[set_idx],
        "signature": signatures[keep_mask].view(np.int64),
    }
