"""Split batches of text into words and fingerprint word sequences.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmstrata.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_binary,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``j`` starts at byte ``bounds[j]`` and word ``offsets[j]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, fold_case: bool = False) -> "Words":
        """Split texts into words, treating nulls as empty. ``fold_case`` lowercases ASCII letters."""
        data, bounds = flatten_binary(pc.ascii_lower(texts) if fold_case else texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        byte_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_separators = to_binary_array(self.data, byte_offsets)
        return words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])

        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTES[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_word_indices] += row_sums(
            combine_hashes(mix64(chunks), chunk_offsets),
            lengths_to_offsets(extra_chunk_counts),
        )
        return combine_hashes(hashes, lengths)


class Fingerprints:
    """Constant-time Karp-Rabin fingerprints for any range of a hash sequence. ``base`` must be odd."""

    def __init__(self, hashes: np.ndarray, base: int = GOLDEN_GAMMA):
        powers = np.cumprod(np.full(len(hashes), base, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(hashes) + 1, pow(base, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return combine_hashes(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts],
            ends - starts,
        )
