"""Select an anchor for every sliding window of words using recompression (Jeż 2016).

Each phase replaces runs of the same symbol, and then adjacent left-right pairs, with new symbols.
A symbol is identified by a hash of its parts, and one bit of that hash marks it as left or right, so all tasks
hash and pair consistently without a shared dictionary. Identical passages parse the same except near their boundaries.

To bound that effect, each symbol tracks its context: the range of words that determined it. A symbol whose context
lies inside a window appears in every duplicate of that window, so all duplicates select the same anchor.
"""

from dataclasses import dataclass

import numpy as np

from filmstrata.llm.arrays import combine_hashes, run_offsets
from filmstrata.llm.words import Fingerprints

_INDEX_BITS = 32
_TIE_BITS = 16
_MAX_RANK = 255
_WINDOWS_PER_SECTION = 1 << 17


@dataclass(frozen=True)
class Symbols:
    """Symbol ``i`` has hash ``names[i]``, spans words ``starts[i]:ends[i]``, and has context ``lows[i]:highs[i]``."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field.take(indices) for field in vars(self).values()))


def compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Collapse each run into one symbol. Return the resulting sequence and the indices of the new symbols."""
    runs = run_offsets(symbols.names)
    run_starts, lengths = runs[:-1], np.diff(runs)
    merged = symbols.take(run_starts)
    new_idx = np.flatnonzero(lengths > 1)
    merged.names[new_idx] = combine_hashes(merged.names[new_idx], lengths[new_idx])
    merged.ends[new_idx] = symbols.ends[runs[new_idx + 1] - 1]
    np.minimum(
        np.minimum.reduceat(symbols.lows, run_starts),
        merged.starts - 1,
        out=merged.lows,
    )
    np.maximum(
        np.maximum.reduceat(symbols.highs, run_starts),
        merged.ends + 1,
        out=merged.highs,
    )

    # The adjacent word usually determines a run boundary. If it is ambiguous, include the adjacent symbol's context.
    for outer_idx, inner_idx, neighbour_idx in (
        (merged.starts - 1, merged.ends - 1, run_starts - 1),
        (merged.ends, merged.starts, runs[1:]),
    ):
        ambiguous_idx = np.flatnonzero(
            words.take(outer_idx, mode="clip") == words.take(inner_idx)
        )
        neighbours = symbols.take(neighbour_idx[ambiguous_idx].clip(0, runs[-1] - 1))
        merged.lows[ambiguous_idx] = np.minimum(
            merged.lows[ambiguous_idx], neighbours.lows
        )
        merged.highs[ambiguous_idx] = np.maximum(
            merged.highs[ambiguous_idx], neighbours.highs
        )
    return merged, new_idx


def compress_pairs(symbols: Symbols, phase: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair. Return the resulting sequence and the indices of the new symbols."""
    is_left = symbols.names & 1 << phase % 64 > 0
    is_second = np.append(False, is_left[:-1] & ~is_left[1:])
    first_idx = np.flatnonzero(~is_second)
    merged = symbols.take(first_idx)
    neighbour_idx = (first_idx + 2 * is_left[first_idx] - 1).clip(0, len(is_left) - 1)
    np.minimum(merged.lows, symbols.lows.take(neighbour_idx), out=merged.lows)
    np.maximum(merged.highs, symbols.highs.take(neighbour_idx), out=merged.highs)
    second_idx = np.flatnonzero(is_second)
    new_idx = second_idx - np.arange(1, len(second_idx) + 1)
    merged.names[new_idx] = combine_hashes(
        merged.names[new_idx], symbols.names[second_idx]
    )
    merged.ends[new_idx] = symbols.ends[second_idx]
    return merged, new_idx


def interior_symbols(words: np.ndarray, window: int) -> Symbols:
    """Return symbols from all phases whose context fits in a window. Contexts only grow, so stop once none fits."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    new_symbols = []
    while not new_symbols or (symbols.highs - symbols.lows <= window).any():
        runs, new_idx = compress_runs(symbols, words)
        new_symbols.append(runs.take(new_idx))
        symbols, new_idx = compress_pairs(runs, len(new_symbols) // 2)
        new_symbols.append(symbols.take(new_idx))
    all_symbols = Symbols(
        *map(np.concatenate, zip(*(vars(part).values() for part in new_symbols)))
    )
    fits_window = (
        (all_symbols.highs - all_symbols.lows <= window)
        & (all_symbols.lows >= 0)
        & (all_symbols.highs <= len(words))
    )
    return all_symbols.take(np.flatnonzero(fits_window))


def _max_over_covering_ranges(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value of the ranges covering each index, treating each range as two power-of-two blocks."""
    maxima = np.zeros(size, np.uint64)
    levels = np.frexp(lengths)[1] - 1
    for level in range(levels.max(initial=0), -1, -1):
        width = 1 << level
        indices = np.flatnonzero(levels == level)
        maxima[width:] = np.maximum(maxima[width:], maxima[:-width])
        np.maximum.at(maxima, starts[indices], values[indices])
        np.maximum.at(
            maxima, starts[indices] + lengths[indices] - width, values[indices]
        )
    return maxima


def _section_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    window_count = len(words) - window + 1
    fingerprints = Fingerprints(words)
    symbols = interior_symbols(words, window)
    hashes = combine_hashes(
        symbols.names, fingerprints.between(symbols.lows, symbols.highs)
    )
    capped_lengths = np.minimum(
        symbols.ends - symbols.starts, min(window // 5 + 1, _MAX_RANK)
    )
    coverage = np.minimum(window + 1 - (symbols.highs - symbols.lows), _MAX_RANK)
    rank = (capped_lengths * (_MAX_RANK + 1) + coverage).astype(
        np.uint64
    ) << _TIE_BITS | hashes >> 64 - _TIE_BITS
    priorities = rank << _INDEX_BITS | np.arange(1, len(hashes) + 1, dtype=np.uint64)

    first_windows = np.maximum(symbols.highs - window, 0)
    last_windows = np.minimum(symbols.lows, window_count - 1)
    anchor_idx = (
        _max_over_covering_ranges(
            first_windows, last_windows - first_windows + 1, priorities, window_count
        )
        % (1 << _INDEX_BITS)
    ).astype(np.int64)
    anchors = np.append(np.uint64(0), hashes)[anchor_idx]
    fallback_idx = np.flatnonzero(anchor_idx == 0)
    anchors[fallback_idx], anchor_idx[fallback_idx] = (
        fingerprints.between(fallback_idx, fallback_idx + window),
        -1 - fallback_idx,
    )
    return anchors, np.append(True, anchor_idx[1:] != anchor_idx[:-1])


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each sliding window's anchor hash and a run id that increments when the anchor symbol changes.

    The anchor is the window's longest interior symbol. Length is capped at about a fifth of the window, which is
    selective enough, and ties go to the smallest context because the most windows can share it. The hash includes
    that context. A window with no interior symbol, e.g. inside a long run, falls back to its own fingerprint.

    An anchor depends only on its window, so long texts are parsed in overlapping sections.
    """
    section_starts = range(0, len(words) - window + 1, _WINDOWS_PER_SECTION)
    if not section_starts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sections = (
        words[start : start + _WINDOWS_PER_SECTION + window - 1]
        for start in section_starts
    )
    anchors, is_run_start = map(
        np.concatenate,
        zip(*(_section_anchors(section, window) for section in sections)),
    )
    return anchors, np.cumsum(is_run_start)
