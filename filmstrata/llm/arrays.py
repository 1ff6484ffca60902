"""NumPy helpers for the work that tasks do on Arrow batches.

Ragged data is kept as Arrow keeps it: one flat array, and ``offsets`` at which each row starts and the last ends.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair. ``first`` holds hashes; ``second`` holds hashes or counts."""
    return mix64(first * GOLDEN_GAMMA + second.astype(np.uint64, copy=False))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's elements; zero for an empty row."""
    filled = np.flatnonzero(np.diff(offsets))
    totals = np.add.reduceat(values, offsets[filled], axis=0)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), totals.dtype)
    sums[filled] = totals
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs within which all ``keys`` stay the same."""
    opens = np.zeros(len(keys[0]) + 1, bool)
    opens[[0, -1]] = True
    for key in keys:
        opens[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(opens)


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, and the offsets of its rows. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A column in which each row holds the bytes of its elements."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a column of lists of numbers, and the offsets of its rows. Null counts as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def iter_row_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows with about ``size`` bytes or elements, which bounds the memory of a task. No row is cut."""
    length = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    weights = np.asarray(pc.fill_null(length(column), 0), np.int64) + _BYTES_PER_ROW
    starts = lengths_to_offsets(weights)
    cuts = run_offsets(
        starts[:-1] * round(starts[-1] / size) // max(starts[-1], 1)
    ).tolist()
    return map(slice, cuts, cuts[1:])


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in iter_row_slices(batch["text"]))


def batch_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], size: int
) -> Iterator[list[Item]]:
    """Consecutive ``items`` in lists that each end as soon as they reach ``size``."""
    waiting, total = [], 0
    for item in items:
        waiting.append(item)
        total += size_of(item)
        if total >= size:
            yield waiting
            waiting, total = [], 0
    if waiting:
        yield waiting
