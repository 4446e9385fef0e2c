"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

A shingle of weight *w* covers the interval from 0 to *w*. Random points ("darts" in the paper) are
sampled over all intervals by a Poisson process and ranked by arrival time. Sampling is hash-based,
so every text sees the same darts. Each dart maps to one signature position, and each position keeps
the lowest-ranked dart within the text's intervals. Two signatures match at a position with
probability equal to the texts' weighted Jaccard similarity.

Darts are generated only for regions that the text overlaps, so a signature of length *k* for *n*
shingles costs about *n + k log k* hashes rather than *n k*.
"""

from dataclasses import dataclass
from functools import cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from duebook.llm.support.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    get_run_bounds,
    mark_run_starts,
)
from duebook.llm.support.texts import Words

EMPTY_HASH = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Regions:
    """Shingle weight intervals for a batch of texts, split into one region per shingle occurrence.

    A region has the same key and height in every text that contains it, so the weighted
    intersection of two texts is the total height of their shared regions.
    """

    keys: np.ndarray
    heights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, shingle_size: int, weight_exponent: float
    ) -> "Regions":
        """Shingle the lower-cased texts into weighted regions.

        A text with at least one word but fewer than ``shingle_size`` yields a single shingle. A
        shingle's weight is its occurrence count raised to ``weight_exponent`` (between 0 and 1).
        """
        words = Words.of(pc.utf8_lower(texts))
        vocab = words.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )

        # Zero-pad each text so that short texts still form a full shingle.
        starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
        padded = np.zeros(len(words.ids) + shingle_size * (len(texts) + 1), np.uint64)
        padded[concat_ranges(starts, words.counts)] = word_hashes[words.ids]
        shingles = np.zeros(len(padded) - shingle_size, np.uint64)
        for offset in range(shingle_size):
            shingles = shingles * GOLDEN_GAMMA + padded[offset:][: len(shingles)]
        shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        shingles = shingles[concat_ranges(starts, shingle_counts)]
        bounds = lengths_to_bounds(shingle_counts)

        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        occurrence_indices = concat_ranges(
            0,
            np.diff(
                get_run_bounds(
                    mark_run_starts(shingles, lengths_to_parent_indices(shingle_counts))
                )
            ),
        )
        weights = np.arange(1, occurrence_indices.max(initial=0) + 2) ** float(
            weight_exponent
        )
        keys = mix64(shingles + occurrence_indices.view(np.uint64))
        return cls(keys, np.diff(weights, prepend=0)[occurrence_indices], bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each region belongs to."""
        return lengths_to_parent_indices(np.diff(self.bounds))


@cache
def _compute_poisson_cdf(mean: int) -> np.ndarray:
    """Return the Poisson CDF for the given mean, scaled to 53-bit integers."""
    counts = np.arange(1, mean + 10 * int(mean**0.5) + 20)
    pmf = np.exp(np.append(0, np.cumsum(np.log(mean / counts))) - mean)
    return (np.cumsum(pmf) / pmf.sum() * 2**53).astype(np.uint64)


def compute_signatures(regions: Regions, num_hashes: int, seed: int = 0) -> np.ndarray:
    """Return one row of dart fingerprints per text, all ``EMPTY_HASH`` if the text has no words.

    Darts are generated in rounds over rank intervals of doubling length, until every position in
    the text's signature is filled. A fingerprint stores the round in its high bits and the rank
    within that round in its low bits, so the minimum fingerprint is the lowest-ranked dart.
    """
    signatures = np.full((len(regions.bounds) - 1, num_hashes), EMPTY_HASH, np.uint64)
    keys = regions.keys
    heights = regions.heights
    text_indices = regions.owners
    for round_index in count():
        if not len(keys):
            return signatures
        region_hashes = mix64(
            keys ^ np.uint64(xxhash.xxh3_64_intdigest(bytes([round_index]), seed))
        )
        dart_counts = np.searchsorted(
            _compute_poisson_cdf(1 << max(round_index - 1, 0)),
            region_hashes >> 11,
            "right",
        )
        region_indices = lengths_to_parent_indices(dart_counts)
        darts = mix64(
            region_hashes[region_indices]
            + concat_ranges(1, dart_counts).view(np.uint64) * GOLDEN_GAMMA
        )
        if (heights < 1).any():
            in_region = (darts >> 24 & 0xFFFF) < heights[region_indices] * 0x10000
            darts = darts[in_region]
            region_indices = region_indices[in_region]
        positions = ((darts & 0xFFFFFF) * num_hashes >> 24).view(np.int64)
        flat_indices = text_indices[region_indices] * num_hashes + positions
        np.minimum.at(
            signatures.ravel(), flat_indices, darts >> 6 | np.uint64(round_index << 58)
        )

        is_incomplete = (signatures == EMPTY_HASH).any(axis=1)[text_indices]
        keys = keys[is_incomplete]
        heights = heights[is_incomplete]
        text_indices = text_indices[is_incomplete]
