"""Batched Viterbi decoding with a uniform penalty for switching state.

Processing a long sequence one step at a time vectorizes poorly in NumPy. Instead, the steps are
split into short lanes that advance in parallel, each from estimated initial scores. A lane is
recomputed if its estimate differs from the previous lane's final scores. The recurrence quickly
becomes independent of its initial scores, so it usually converges in two passes. With integer
scores the result is identical to that of the sequential algorithm.
"""

import numpy as np

_LANE_STEPS = 128


def viterbi_decode(scores: np.ndarray, bounds: np.ndarray, penalty: int) -> np.ndarray:
    """Return the start, end and state of each run on the best paths, sorted by start.

    ``scores`` has one row of integers per state, and ``bounds`` splits its columns into sequences.
    Ties prefer staying in the same state over switching, then the lowest state index.
    """
    num_steps = scores.shape[1]
    is_boundary = np.zeros(num_steps + 1, bool)
    is_boundary[bounds] = True
    margins = _compute_margins(
        scores, np.where(is_boundary[:-1], 0, -penalty).astype(scores.dtype)
    )
    is_run_start = is_boundary[:-1] | (np.roll(margins, 1, axis=1) < -penalty)
    run_starts = np.maximum.accumulate(
        is_run_start * np.arange(num_steps, dtype=np.int32), axis=1
    )

    runs = [np.zeros((3, 0), np.int64)]
    ends = bounds[1:][np.diff(bounds) > 0]
    while len(ends):
        states = margins[:, ends - 1].argmax(axis=0)
        starts = run_starts[states, ends - 1]
        runs.append(np.stack([starts, ends, states]))
        ends = starts[~is_boundary[starts]]
    runs = np.hstack(runs)
    return runs[:, np.argsort(runs[0])]


def _compute_margins(scores: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Return each state's best path score minus the overall best score, after each step.

    ``floors`` holds each step's lower bound, which any state can reach by switching from the best.
    """
    num_states, num_steps = scores.shape
    padding = -num_steps % _LANE_STEPS
    num_lanes = (num_steps + padding) // _LANE_STEPS
    scores = np.pad(scores, [(0, 0), (0, padding)]).reshape(
        num_states, num_lanes, _LANE_STEPS
    )
    floors = np.pad(floors, (0, padding)).reshape(num_lanes, _LANE_STEPS)
    margins = np.empty_like(scores)
    initial_margins = np.zeros((num_states, num_lanes), scores.dtype)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        lane_scores = scores[:, stale_lanes].transpose(2, 0, 1).copy()
        prev_scores = initial_margins[:, stale_lanes]
        for step_scores, floor in zip(lane_scores, floors[stale_lanes].T.copy()):
            step_scores += np.maximum(prev_scores, floor)
            step_scores -= step_scores.max(axis=0)
            prev_scores = step_scores
        margins[:, stale_lanes] = lane_scores.transpose(1, 2, 0)
        final_margins = margins[:, :-1, -1]
        stale_lanes = 1 + np.flatnonzero(
            (final_margins != initial_margins[:, 1:]).any(axis=0)
        )
        initial_margins[:, 1:] = final_margins
    return margins.reshape(num_states, num_lanes * _LANE_STEPS)[:, :num_steps]
