"""Viterbi decoding of long sequences with a penalty for each label transition.

The Viterbi recurrence is sequential, but becomes independent of its initial state after a few steps. The sequence is
therefore split into vectorized lanes that run in parallel from a guessed initial state, and a lane is recomputed when
its predecessor's final state differs from that guess (Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic
programming through rank convergence", 2014). Scores are integers, so results exactly match the sequential algorithm.
"""

from collections.abc import Callable

import numpy as np

_STEPS_PER_LANE = 64


def viterbi_decode(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the labels maximizing the sum of `scores[label, i]`, minus `penalties[i]` for a label change at `i + 1`.

    A penalty of 0 marks the end of a sequence, so later positions do not affect it. Ties go to the lowest label.
    """
    n_labels, length = scores.shape
    n_lanes = length // _STEPS_PER_LANE + 1
    padding = n_lanes * _STEPS_PER_LANE - length
    emissions = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(n_labels, n_lanes, -1)
        .transpose(2, 0, 1)
        .copy()
    )
    transition_scores = -np.pad(penalties, (0, padding)).reshape(n_lanes, -1).T.copy()

    # Score of the best path ending in each label, relative to the best path overall.
    relative_scores = np.empty_like(emissions)

    def run_forward(state: np.ndarray, lanes: np.ndarray | slice) -> np.ndarray:
        for step in range(_STEPS_PER_LANE):
            state = state + emissions[step][:, lanes]
            state -= state.max(axis=0)
            relative_scores[step][:, lanes] = state
            state = np.maximum(state, transition_scores[step, lanes])
        return state

    _run_until_converged(
        run_forward, np.zeros((n_labels, n_lanes), emissions.dtype), direction=1
    )
    best_labels = relative_scores.argmax(axis=1)
    path = np.empty((_STEPS_PER_LANE, n_lanes), np.intp)

    def backtrack(label: np.ndarray, lanes: np.ndarray | slice) -> np.ndarray:
        lane_idx = np.arange(n_lanes)[lanes]
        for step in reversed(range(_STEPS_PER_LANE)):
            label = np.where(
                relative_scores[step, label, lane_idx] > transition_scores[step, lanes],
                label,
                best_labels[step, lanes],
            )
            path[step, lanes] = label
        return label

    _run_until_converged(backtrack, np.zeros(n_lanes, np.intp), direction=-1)
    return path.T.ravel()[:length]


def _run_until_converged(
    run_lanes: Callable[[np.ndarray, np.ndarray | slice], np.ndarray],
    initial_states: np.ndarray,
    direction: int,
) -> None:
    """Rerun lanes until each lane's initial state matches its neighbor's final state. Lanes are on the last axis."""
    final_states = run_lanes(initial_states, slice(None))
    while True:
        neighbor_states = np.roll(final_states, direction, axis=-1)
        stale_lanes = np.flatnonzero(
            np.atleast_2d(neighbor_states != initial_states).any(axis=0)
        )
        if not len(stale_lanes):
            return
        initial_states = neighbor_states
        final_states[..., stale_lanes] = run_lanes(
            initial_states[..., stale_lanes], stale_lanes
        )
