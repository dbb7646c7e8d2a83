"""Batched Viterbi decoding with a uniform penalty for label changes."""

import numpy as np

_CHUNK_SIZE = 64


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-scoring labelling as run offsets and one label per run.

    Args:
        scores: integer scores of shape (steps, labels), with at least one step.
        offsets: the start of each sequence, then the end of the last. Runs never cross these.
        penalty: the cost of each label change within a sequence. Must be positive.
    """
    penalties = np.full(len(scores) + 1, penalty, np.int32)
    penalties[offsets] = 0
    relative_scores = _forward_pass(scores, penalties[:-1])

    keeps_label = np.roll(relative_scores, 1, axis=0) > -penalties[:-1, None]
    steps = np.arange(len(scores), dtype=np.int32)[:, None]
    run_starts = np.maximum.accumulate(np.where(keeps_label, 0, steps), axis=0)
    label_at_start = np.full(len(scores), -1)
    last_steps = offsets[1:][np.diff(offsets) > 0] - 1
    while len(last_steps):
        labels = relative_scores[last_steps].argmax(axis=1)
        first_steps = run_starts[last_steps, labels]
        label_at_start[first_steps] = labels
        last_steps = first_steps[penalties[first_steps] > 0] - 1
    starts = np.flatnonzero(label_at_start >= 0)
    return np.append(starts, len(scores)), label_at_start[starts]


def _forward_pass(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the best path score per step and end label, relative to that step's maximum.

    Chunks of steps are computed together from a guessed initial state, then recomputed whenever
    the preceding chunk ends in a different state. The effect of the initial state decays quickly,
    so few chunks need a third pass.
    """
    num_steps, num_labels = scores.shape
    padding = -num_steps % _CHUNK_SIZE
    scores = np.pad(scores, ((0, padding), (0, 0))).reshape(-1, _CHUNK_SIZE, num_labels)
    floors = -np.pad(penalties, (0, padding)).reshape(-1, _CHUNK_SIZE)
    relative_scores = np.empty_like(scores)
    initial_states = np.zeros((len(scores), num_labels), scores.dtype)

    stale = np.arange(len(scores))
    while len(stale):
        states = scores[stale].transpose(1, 2, 0).copy()
        stale_floors = floors[stale].T.copy()
        previous_state = initial_states[stale].T
        for state, floor in zip(states, stale_floors):
            state += np.maximum(previous_state, floor)
            state -= state.max(axis=0)
            previous_state = state
        relative_scores[stale] = states.transpose(2, 0, 1)
        stale = stale[stale + 1 < len(scores)] + 1
        stale = stale[
            (relative_scores[stale - 1, -1] != initial_states[stale]).any(axis=1)
        ]
        initial_states[stale] = relative_scores[stale - 1, -1]
    return relative_scores.reshape(-1, num_labels)[:num_steps]
