"""A gated recurrent layer in numpy, with its gradients.

Sequences are laid out as (step, feature, sequence), so that every operation runs along the long,
contiguous last axis. After Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder
for Statistical Machine Translation" (2014).
"""

from __future__ import annotations

import numpy as np

# Per step: the previous state, both gates, the candidate, and the state's share in the candidate.
Tape = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def run(
    drive: np.ndarray, recurrent: np.ndarray, tape: Tape | None = None
) -> np.ndarray:
    """The states after each step.

    ``drive`` is what the inputs add to the reset gate, the update gate and the candidate, in this
    order, and ``recurrent`` maps the state to the same three. A ``tape`` is filled for
    :func:`gradients`.
    """
    size = recurrent.shape[1]
    states = np.empty((len(drive), size, drive.shape[2]), drive.dtype)
    state = np.zeros(states.shape[1:], drive.dtype)
    for step, pushed in enumerate(drive):
        recalled = recurrent @ state
        gates = sigmoid(pushed[: 2 * size] + recalled[: 2 * size])
        candidate = np.tanh(pushed[2 * size :] + gates[:size] * recalled[2 * size :])
        if tape is not None:
            tape.append((state, gates, candidate, recalled[2 * size :]))
        state = np.add(candidate, gates[size:] * (state - candidate), out=states[step])
    return states


def gradients(
    by_states: np.ndarray, recurrent: np.ndarray, tape: Tape
) -> tuple[np.ndarray, np.ndarray]:
    """From a loss's gradient by the states, its gradients by ``drive`` and ``recurrent``."""
    steps, size, sequences = by_states.shape
    by_drive = np.empty((steps, 3 * size, sequences), by_states.dtype)
    by_recurrent = np.zeros_like(recurrent)
    carried = 0
    for step in reversed(range(steps)):
        previous, gates, candidate, recalled = tape[step]
        by_state = by_states[step] + carried
        by_candidate = by_state * (1 - gates[size:]) * (1 - candidate * candidate)
        by_gates = np.concatenate(
            [by_candidate * recalled, by_state * (previous - candidate)]
        )
        by_gates *= gates * (1 - gates)
        np.concatenate([by_gates, by_candidate], out=by_drive[step])
        by_recalled = np.concatenate([by_gates, by_candidate * gates[:size]])
        by_recurrent += by_recalled @ previous.T
        carried = by_state * gates[size:] + recurrent.T @ by_recalled
    return by_drive, by_recurrent
