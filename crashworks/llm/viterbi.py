"""Batched Viterbi decoding with a constant penalty for every state change."""

import numpy as np

_BLOCK_STEPS = 32


def viterbi_decode(scores: np.ndarray, bounds: np.ndarray, penalty: int) -> np.ndarray:
    """Return the state at each step of the path that maximises the total score minus ``penalty`` per state change.

    ``scores`` is an integer array of shape (states, steps). Sequence ``i`` spans steps ``bounds[i] .. bounds[i + 1]``.
    """
    num_steps = scores.shape[1]
    is_start = np.zeros(num_steps + 1, bool)
    is_start[bounds] = True
    is_entry, best_state = _forward_pass(scores, is_start[:-1], penalty)
    entry_step = np.maximum.accumulate(
        np.where(is_entry, np.arange(num_steps, dtype=np.int32), 0), axis=1
    )

    # Backtrack one segment at a time: each ends in the best state and starts where that state was entered.
    segment_state = np.full(num_steps, -1)
    ends = np.flatnonzero(is_start[1:])
    while len(ends):
        starts = entry_step[best_state[ends], ends]
        segment_state[starts] = best_state[ends]
        ends = starts[~is_start[starts]] - 1
    starts = np.flatnonzero(segment_state >= 0)
    return np.repeat(segment_state[starts], np.diff(starts, append=num_steps))


def _forward_pass(
    scores: np.ndarray, is_start: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether the best path to each state and step enters the state at that step, and the best state per step.

    A state's score gap to the best state is capped at the penalty, so early steps soon stop affecting later ones.
    Short blocks of steps are therefore vectorised, and each is recomputed until its initial gaps equal the previous
    block's final gaps. The result is exact, and one very long sequence takes no more calls than many short ones.
    """
    num_states, num_steps = scores.shape
    num_blocks = -(-num_steps // _BLOCK_STEPS)
    padding = (0, -num_steps % _BLOCK_STEPS)
    emissions = (
        np.pad(scores, ((0, 0), padding))
        .reshape(num_states, num_blocks, _BLOCK_STEPS)
        .transpose(2, 0, 1)
    )
    is_start = np.pad(is_start, padding).reshape(num_blocks, _BLOCK_STEPS).T
    gaps = np.zeros((_BLOCK_STEPS + 1, num_states, num_blocks), scores.dtype)

    stale = np.arange(num_blocks)
    while len(stale):
        block_gaps = gaps[:, :, stale].copy()
        block_emissions = emissions[:, :, stale].copy()
        is_continuation = ~is_start[:, stale]
        for step in range(_BLOCK_STEPS):
            path_scores = (
                block_emissions[step]
                - np.minimum(block_gaps[step], penalty) * is_continuation[step]
            )
            block_gaps[step + 1] = path_scores.max(axis=0) - path_scores
        gaps[:, :, stale] = block_gaps
        next_blocks = stale[stale < num_blocks - 1] + 1
        stale = next_blocks[
            (gaps[0][:, next_blocks] != gaps[-1][:, next_blocks - 1]).any(axis=0)
        ]
        gaps[0][:, stale] = gaps[-1][:, stale - 1]

    is_entry = (
        ((gaps[:-1] >= penalty) | is_start[:, None])
        .transpose(1, 2, 0)
        .reshape(num_states, -1)
    )
    return is_entry[:, :num_steps], gaps[1:].argmin(axis=1).T.ravel()[:num_steps]
