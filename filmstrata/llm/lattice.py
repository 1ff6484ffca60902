"""Vectorized forward filtering and backward sampling over a lattice of subword pieces.

A text is split between any two adjacent bytes that never occur together in a piece. No lattice edge crosses
such a boundary, so the resulting units are sampled independently, and identical units share one forward pass.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from filmstrata.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_binary,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from filmstrata.llm.vocabulary import Vocabulary

# Makes fallback bytes unlikely enough that they are sampled only where no regular piece matches.
_BYTE_FALLBACK_PENALTY = 40.0
_UNITS_PER_LATTICE = 1 << 17


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattice with one state per position in a unit, numbered by position so start states come first.

    ``offsets`` indexes each state's incoming edges, longest piece first. ``chances`` holds the probability
    of each edge, given that the path passes through its target state.
    """

    last_states: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray
    chances: np.ndarray

    def draw_edges(self, states: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        edges = self.offsets[states]
        residual = (random_bits >> 11).view(np.int64) * 2.0**-53 - self.chances[edges]
        pending = np.flatnonzero(residual >= 0)
        residual = residual[pending]
        while len(pending):
            next_edges = edges[pending] + 1
            edges[pending] = next_edges
            residual -= self.chances[next_edges]
            still_pending = np.flatnonzero(residual >= 0)
            pending = pending[still_pending]
            residual = residual[still_pending]
        return edges

    def sample(
        self, units: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path backwards through each unit. Return the piece ids in text order and the count per unit."""
        active = np.arange(len(units))
        states = self.last_states[units]
        counts, steps = np.zeros(len(units), np.int64), []
        while len(active):
            seeds = seeds + GOLDEN_GAMMA
            edges = self.draw_edges(states, mix64(seeds))
            steps.append((active, self.pieces[edges]))
            counts[active] = len(steps)
            states = self.sources[edges]
            still_active = np.flatnonzero(states >= len(self.last_states))
            active = active[still_active]
            states = states[still_active]
            seeds = seeds[still_active]
        offsets = lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], np.int32)
        for step, (active, pieces) in enumerate(steps, 1):
            ids[offsets[1:][active] - step] = pieces
        return ids, counts


class Segmenter:
    """Samples segmentations in proportion to the product of their piece probabilities, to the power ``alpha``."""

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        regular_ids = np.flatnonzero(np.isfinite(vocabulary.scores))
        weights = alpha * vocabulary.scores[regular_ids]
        self._weights = np.full(
            len(vocabulary.pieces), weights.min() - _BYTE_FALLBACK_PENALTY
        )
        self._weights[regular_ids] = weights

        # Build a trie of the reversed pieces. Node 0 means no match, and nodes 1 to 256 are the single bytes.
        nodes = {b"": 0} | {bytes([byte]): byte + 1 for byte in range(256)}
        ids = {
            vocabulary.pieces[piece]: piece
            for piece in [*vocabulary.byte_ids.tolist(), *regular_ids.tolist()]
        }
        for text in ids:
            for start in range(len(text) - 1):
                nodes.setdefault(text[start:], len(nodes))
        trie_edges = [
            (nodes[text[1:]], text[0], text[1], node)
            for text, node in nodes.items()
            if len(text) > 1
        ]
        parents, first_bytes, second_bytes, children = (
            np.array(trie_edges, np.int64).reshape(-1, 4).T
        )
        has_children = np.bincount(parents, minlength=len(nodes)) > 0
        self._rows = 256 * np.cumsum(has_children) * has_children
        self._children = np.zeros(
            self._rows.max() + 256, np.min_scalar_type(len(nodes))
        )
        self._children[self._rows[parents] + first_bytes] = children
        self._piece_at = np.array([ids.get(text, -1) for text in nodes], np.int32)
        self._separable = np.ones(1 << 16, bool)
        self._separable[first_bytes << 8 | second_bytes] = False

    def _matches(
        self, data: np.ndarray, ends: np.ndarray, positions: np.ndarray
    ) -> list[tuple]:
        """Find pieces ending at ``ends``. Return (indices into ``ends``, start offsets, piece ids) per piece length."""
        active = np.arange(len(ends))
        starts = ends
        matches = []
        nodes = data[ends].astype(np.intp) + 1
        while len(active):
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            matches.append((active[matched], starts[matched], pieces[matched]))
            nodes = self._children[self._rows[nodes] + data[starts - 1]]
            still_active = np.flatnonzero((nodes > 0) & (positions[starts] > 1))
            active = active[still_active]
            starts = starts[still_active] - 1
            nodes = nodes[still_active].astype(np.intp)
        return matches

    def _filter(self, data: np.ndarray, bounds: np.ndarray) -> _Lattice:
        """Run the forward pass over the units ``data[bounds[i]:bounds[i + 1]]``, one position at a time."""
        unit_count = len(bounds) - 1
        positions = concat_ranges(1, np.diff(bounds))
        positions = positions.astype(np.min_scalar_type(positions.max()))
        position_order = np.argsort(positions, kind="stable")
        state_after = np.empty(len(data), np.int32)
        state_after[position_order] = unit_count + np.arange(len(data))
        state_before = np.roll(state_after, 1)
        state_before[bounds[:-1]] = np.arange(unit_count)

        matches = self._matches(data, position_order, positions)
        in_degrees = np.zeros(unit_count + len(data), np.int64)
        for states, _, _ in matches:
            in_degrees[unit_count:][states] += 1
        offsets = lengths_to_offsets(in_degrees)
        sources, pieces, edge_probs = (
            np.empty(offsets[-1], dtype) for dtype in (np.int32, np.int32, np.float64)
        )
        next_slots = offsets[unit_count:-1].copy()
        while matches:
            states, starts, ids = matches.pop()
            slots = next_slots[states]
            sources[slots], pieces[slots], next_slots[states] = (
                state_before[starts],
                ids,
                slots + 1,
            )

        forward = np.zeros(len(in_degrees))
        state_bounds = (unit_count + np.cumsum(np.bincount(positions))).tolist()
        for first, last in zip(state_bounds, state_bounds[1:]):
            edges = slice(offsets[first], offsets[last])
            starts = offsets[first:last] - offsets[first]
            terms = forward.take(sources[edges]) + self._weights.take(pieces[edges])
            max_terms = np.maximum.reduceat(terms, starts)
            state_idx = offsets_to_row_indices(offsets[first : last + 1])
            terms = np.exp(terms - max_terms[state_idx])
            totals = np.bincount(state_idx, terms)
            forward[first:last], edge_probs[edges] = (
                max_terms + np.log(totals),
                terms / totals[state_idx],
            )
        edge_probs[offsets[unit_count + 1 :] - 1] = (
            1  # Each state's last edge absorbs any rounding error.
        )
        return _Lattice(
            state_after[bounds[1:] - 1], offsets, sources, pieces, edge_probs
        )

    def _sample_units(
        self, units: pa.Array, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = units.dictionary_encode()
        return self._filter(*flatten_binary(encoded.dictionary)).sample(
            np.asarray(encoded.indices), seeds
        )

    def sample(
        self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sampled piece ids and offsets for the texts in ``data``. A text's sample is determined by its seed."""
        if not len(data):
            return np.empty(0, np.int32), bounds
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        unit_bounds = np.flatnonzero(is_boundary)
        units = to_binary_array(data, unit_bounds)
        first_units = np.searchsorted(unit_bounds, bounds)
        counts = np.diff(first_units)
        unit_seeds = combine_hashes(np.repeat(seeds, counts), concat_ranges(0, counts))
        chunks = [
            slice(first, first + _UNITS_PER_LATTICE)
            for first in range(0, len(units), _UNITS_PER_LATTICE)
        ]
        ids, lengths = map(
            np.concatenate,
            zip(
                *(
                    self._sample_units(units[chunk], unit_seeds[chunk])
                    for chunk in chunks
                )
            ),
        )
        return ids, lengths_to_offsets(lengths)[first_units]
