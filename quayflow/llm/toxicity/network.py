"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays have shape (position, direction, feature, window), so a single matrix product computes one
time step in both directions for a whole batch of windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """Per-window logits and the intermediate activations needed by ``compute_gradients``."""

    logits: np.ndarray
    inputs: np.ndarray
    is_word: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. The untrained network outputs a logit of 0 for every window."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> ForwardPass:
    """Run a forward pass on ``inputs`` (position, feature, window); ``mask`` is false at padding."""
    seq_len, _, num_windows = inputs.shape
    bidirectional_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    is_word = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    states = np.zeros(
        (seq_len + 1, 2, weights["recurrent"].shape[2], num_windows), inputs.dtype
    )
    for step in range(seq_len):
        update, _, _, candidate = _compute_gates(
            weights, bidirectional_inputs[step], states[step]
        )
        states[step + 1] = (candidate + update * (states[step] - candidate)) * is_word[
            step
        ]

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    energy = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("pw,pfw->fw", attention, outputs)
    logits = weights["output"] @ pooled + weights["output_bias"]
    return ForwardPass(
        logits, bidirectional_inputs, is_word, states, outputs, attention, pooled
    )


def _compute_gates(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one step's update gate, reset gate, pre-reset recurrent term and candidate state."""
    hidden_size = state.shape[1]
    input_proj = weights["input"] @ inputs + weights["bias"]
    hidden_proj = weights["recurrent"] @ state
    gates = sigmoid(
        input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
    )
    update = gates[:, :hidden_size]
    reset = gates[:, hidden_size:]
    recurrent_term = hidden_proj[:, 2 * hidden_size :]
    return (
        update,
        reset,
        recurrent_term,
        np.tanh(input_proj[:, 2 * hidden_size :] + reset * recurrent_term),
    )


def compute_gradients(
    weights: Weights, activations: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` to get loss gradients with respect to the weights and inputs."""
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["output"] += activations.pooled @ d_logits
    grads["output_bias"] += d_logits.sum()
    d_pooled = np.outer(weights["output"], d_logits)
    d_energy = activations.attention * np.einsum(
        "pfw,fw->pw", activations.outputs - activations.pooled, d_pooled
    )
    grads["attention"] += np.einsum("pfw,pw->f", activations.outputs, d_energy)
    d_outputs = activations.attention[:, None] * d_pooled
    d_outputs += d_energy[:, None] * weights["attention"][:, None]

    d_forward, d_backward = np.split(d_outputs, 2, axis=1)
    d_states = np.stack([d_forward, d_backward[::-1]], axis=1)
    d_inputs = np.empty_like(activations.inputs)
    d_state = np.zeros_like(activations.states[0])
    for step in reversed(range(len(activations.inputs))):
        inputs = activations.inputs[step]
        state = activations.states[step]
        update, reset, recurrent_term, candidate = _compute_gates(
            weights, inputs, state
        )
        d_state = (d_state + d_states[step]) * activations.is_word[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (state - candidate) * update * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        grads["input"] += d_input_proj @ inputs.mT
        grads["recurrent"] += d_hidden_proj @ state.mT
        grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_inputs[step] = weights["input"].mT @ d_input_proj
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
    return grads, d_inputs[:, 0] + d_inputs[::-1, 1]
