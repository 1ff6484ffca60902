"""Word shingles and their HyperMinHash sketches (Yu and Weber 2020).

Each shingle is hashed to one of 256 buckets. A bucket's register stores its minimum hash as a 16-bit float:
the number of leading zeros and the ten bits after the first set bit. The register of an empty bucket is 0.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from filmstrata.llm.arrays import (
    combine_hashes,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from filmstrata.llm.words import Fingerprints, Words

_BUCKET_BITS = 8
BUCKETS = 1 << _BUCKET_BITS
_MANTISSA_BITS = 10
_VALUE_BITS = 52
# Number of standard errors an estimate may fall below the threshold and still go on to verification.
_ERROR_TOLERANCE = 6.0


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII case-folded shingles of ``width`` words. Shorter texts yield one shingle, empty texts none."""
        words = Words.of(texts, fold_case=True)
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        starts = concat_ranges(words.offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        text_idx = offsets_to_row_indices(offsets)
        hashes = Fingerprints(words.hashes()).between(
            starts, np.minimum(starts + width, words.offsets[1:][text_idx])
        )
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_idx = run_offsets(hashes, text_idx)[:-1]
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def registers(self) -> np.ndarray:
        sentinel = 1 << _VALUE_BITS
        min_hashes = np.full(len(self.sizes) * BUCKETS, sentinel, np.int64)
        slots = offsets_to_row_indices(self.offsets) * BUCKETS + (
            self.hashes >> 64 - _BUCKET_BITS
        ).view(np.int64)
        np.minimum.at(
            min_hashes, slots, (self.hashes & sentinel - 1 | 1).view(np.int64)
        )
        fractions, exponents = np.frexp(min_hashes)
        mantissas = ((2 * fractions - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
        return (
            ((_VALUE_BITS + 1 - exponents) << _MANTISSA_BITS | mantissas)
            .astype(np.uint16)
            .reshape(-1, BUCKETS)
        )


def band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
    miss_rates = {
        width: (1 - similarity**width) ** (BUCKETS // width)
        for width in range(1, BUCKETS + 1)
    }
    return max(
        (
            width
            for width, miss_rate in miss_rates.items()
            if miss_rate <= max_miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers.

    Short texts would all collide on their empty buckets, so sketches are densified first: each empty bucket
    copies the register of a non-empty one, found using its own probe sequence (Shrivastava 2017).
    """
    probe_order = (
        mix64(np.arange(BUCKETS**2, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe in probe_order:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = registers[rows, probe[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    num_bands = BUCKETS // width
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for offset in range(width):
        keys = combine_hashes(keys, dense[:, offset : num_bands * width : width])
    return keys.view(np.int64)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes."""
    rate = sizes[:, None] / BUCKETS
    other_rate = other_sizes[:, None] / BUCKETS
    scales = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    tail_probs = np.exp(-(rate + other_rate) * scales)
    densities = rate * other_rate / (rate + other_rate) * (tail_probs - tail_probs**2)
    return BUCKETS * (densities * scales).sum(axis=1) / (1 << _MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of occupied buckets for each sketch pair."""
    num_occupied = np.count_nonzero(registers | other_registers, axis=1)
    num_matching = num_occupied - np.count_nonzero(registers != other_registers, axis=1)
    return (
        num_matching - expected_collisions(sizes, other_sizes)
    ) / num_occupied, num_occupied


def may_reach_threshold(
    estimates: np.ndarray, num_occupied: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether each estimate reaches the similarity ``threshold``, allowing for estimation error."""
    return (
        estimates
        >= threshold
        - _ERROR_TOLERANCE * np.sqrt(threshold * (1 - threshold) / num_occupied)
        - 1 / num_occupied
    )
