"""Batched Viterbi decoding with a constant penalty for each state change.

Sequences are split into short segments that are processed in parallel, and a segment is recomputed
whenever its incoming scores change (Maleki et al. 2014). Scores are integers, so this converges to exactly
the result of a sequential pass, usually in two iterations.
"""

import numpy as np

_SEGMENT = 128


def _forward(scores: np.ndarray, score_floors: np.ndarray) -> np.ndarray:
    """Return the best path score for each state and position, relative to the best score at that position."""
    length, num_states = scores.shape
    padding = -length % _SEGMENT
    scores = (
        np.pad(scores, [(0, padding), (0, 0)])
        .reshape(-1, _SEGMENT, num_states)
        .transpose(1, 2, 0)
        .copy()
    )
    score_floors = np.pad(score_floors, (0, padding)).reshape(-1, _SEGMENT).T.copy()
    relative_scores = np.empty_like(scores)
    incoming_scores = np.zeros_like(scores[0])
    stale_segments = np.arange(scores.shape[2])
    while len(stale_segments):
        segment_scores = scores.take(stale_segments, axis=2)
        segment_floors = score_floors.take(stale_segments, axis=1)
        previous_scores = incoming_scores.take(stale_segments, axis=1)
        for step_scores, floor in zip(segment_scores, segment_floors):
            step_scores += np.maximum(previous_scores, floor)
            step_scores -= step_scores.max(axis=0)
            previous_scores = step_scores
        relative_scores[:, :, stale_segments] = segment_scores
        outgoing_scores = relative_scores[-1, :, :-1]
        stale_segments = 1 + np.flatnonzero(
            (outgoing_scores != incoming_scores[:, 1:]).any(axis=0)
        )
        incoming_scores[:, 1:] = outgoing_scores
    return relative_scores.transpose(1, 2, 0).reshape(num_states, -1)[:, :length]


def decode_best_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span offsets and states of the best path through each sequence in ``scores[position, state]``."""
    length = len(scores)
    if not length:
        return np.zeros(1, np.int64), np.zeros(0, np.int64)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    sequence_starts = offsets[nonempty_indices]
    last_positions = offsets[nonempty_indices + 1] - 1
    score_floors = np.full(length, -penalty, scores.dtype)
    score_floors[sequence_starts] = 0
    relative_scores = _forward(scores, score_floors)

    is_span_start = np.roll(relative_scores < -penalty, 1, axis=1)
    is_span_start[:, sequence_starts] = True
    candidate_starts = np.flatnonzero(is_span_start)
    starts = []
    states = []
    while len(last_positions):
        state = relative_scores[:, last_positions].argmax(axis=0)
        start = (
            candidate_starts[
                np.searchsorted(
                    candidate_starts, state * length + last_positions, "right"
                )
                - 1
            ]
            - state * length
        )
        starts.append(start)
        states.append(state)
        sequence_starts, last_positions = (
            sequence_starts[start > sequence_starts],
            start[start > sequence_starts] - 1,
        )
    starts = np.concatenate(starts)
    states = np.concatenate(states)
    order = np.argsort(starts)
    return np.append(starts[order], length), states[order]
