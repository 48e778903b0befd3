"""A bidirectional LSTM with a linear-chain CRF layer, in NumPy (Huang, Xu and Yu, 2015).

Equal-length sequences are processed as a batch. Arrays are time-major with the batch axis last, so
each time step takes only a few operations on contiguous memory. The activations are hard sigmoid
and hard tanh, because the smooth versions would cost more than all other operations combined.
"""

from __future__ import annotations

import numpy as np

from tagloom.llm.adam import Weights
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def init_weights(
    n_features: int, n_tags: int, embedding_size: int, hidden_size: int
) -> Weights:
    """Initialize random weights. Gate order per direction is input, forget, output, candidate."""
    rng = np.random.default_rng(0)
    n_inputs = embedding_size + hidden_size + 1
    gates = rng.normal(0, n_inputs**-0.5, (2, 4, hidden_size, n_inputs))
    gates[:, :, :, -1] = np.array([0, 1, 0, 0])[:, None]
    weights = {
        "embedding": rng.normal(0, 0.7, (n_features, embedding_size)),
        "gates": gates.reshape(2, 4 * hidden_size, n_inputs),
        "emission": rng.normal(0, 0.3, (2, n_tags, hidden_size + 1)),
        "transition": 2 * np.eye(n_tags) - 2,
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def compute_emissions(
    weights: Weights,
    features: np.ndarray,
    symbols: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Compute emission scores per time step and tag. ``features`` has one row per possible symbol.

    If ``tape`` is given, each step's activations are appended to it for backpropagation.
    """
    embedding = features @ weights["embedding"]
    (n_steps, batch_size), embedding_size = symbols.shape, embedding.shape[1]
    # Each step's input is the symbol embedding, the previous hidden state, and a 1 for the bias.
    inputs = np.zeros((2, weights["gates"].shape[2], batch_size), embedding.dtype)
    inputs[:, -1] = 1
    cell = np.zeros_like(inputs[:, embedding_size:-1])
    scores = np.zeros(
        (n_steps, len(weights["transition"]), batch_size), embedding.dtype
    )
    # Fold the hard sigmoid's (x + 1) / 2 into the weights, leaving only a clip after the matmul.
    fused_weights = weights["gates"].copy()
    n_sigmoids = 3 * cell.shape[1]
    fused_weights[:, :n_sigmoids, -1] += 1
    fused_weights[:, :n_sigmoids] /= 2
    for step in range(n_steps):
        inputs[:, :embedding_size] = embedding.take(symbols[[step, ~step]], axis=0).mT
        gates = (fused_weights @ inputs).reshape(2, 4, -1, batch_size)
        gates[:, :3].clip(0, 1, out=gates[:, :3])
        gates[:, 3].clip(-1, 1, out=gates[:, 3])
        prev_cell = cell
        cell = gates[:, 1] * cell + gates[:, 0] * gates[:, 3]
        cell_tanh = cell.clip(-1, 1)
        if tape is not None:
            tape.append((inputs.copy(), gates, prev_cell, cell_tanh))
        np.multiply(gates[:, 2], cell_tanh, out=inputs[:, embedding_size:-1])
        forward, backward = weights["emission"] @ inputs[:, embedding_size:]
        scores[step] += forward
        scores[~step] += backward
    return scores


def viterbi_decode(scores: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag path for each sequence using the Viterbi algorithm."""
    trellis = scores.copy()
    for step in range(1, len(trellis)):
        trellis[step] += (trellis[step - 1][:, None] + transition[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(trellis), trellis.shape[2]), np.int8)
    tags[-1] = trellis[-1].argmax(axis=0)
    for step in reversed(range(len(trellis) - 1)):
        tags[step] = (
            transition.T.take(tags[step + 1], axis=0) + trellis[step].T
        ).argmax(axis=1)
    return tags


def loss_and_gradients(
    weights: Weights, features: np.ndarray, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean negative log-likelihood of the true ``tags`` and its gradients."""
    tape = []
    scores = compute_emissions(weights, features, symbols, tape)
    loss, score_grads, transition_grads = _crf_loss_and_gradients(
        scores, weights["transition"], tags
    )

    embedding_size = weights["embedding"].shape[1]
    inputs, gates, prev_cell, cell_tanh = map(np.stack, zip(*tape))
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    emission_grads = np.stack([score_grads, score_grads[::-1]], axis=1).astype(
        scores.dtype
    )
    upstream_grads = weights["emission"][:, :, :-1].mT @ emission_grads
    dh_dc = output_gate * (abs(cell_tanh) < 1)
    # Derivative of the cell state (hidden state for the output gate) w.r.t. each pre-activation.
    local_grads = ((gates > 0) & (gates < 1)).astype(gates.dtype) / 2
    local_grads[:, :, 3] = abs(candidate) < 1
    local_grads *= np.stack([candidate, prev_cell, cell_tanh, input_gate], axis=2)
    gate_grads = local_grads.reshape(*inputs.shape[:2], -1, inputs.shape[3])

    recurrent_weights = weights["gates"][:, :, embedding_size:-1].mT
    hidden_grad = cell_grad = 0
    for step in reversed(range(len(tape))):
        hidden_grad = hidden_grad + upstream_grads[step]
        cell_grad = cell_grad + hidden_grad * dh_dc[step]
        local_grads[step] *= np.stack(
            [cell_grad, cell_grad, hidden_grad, cell_grad], axis=1
        )
        hidden_grad = recurrent_weights @ gate_grads[step]
        cell_grad = cell_grad * forget_gate[step]

    input_grads = weights["gates"][:, :, :embedding_size].mT @ gate_grads
    input_grads = np.moveaxis(input_grads[:, 0] + input_grads[::-1, 1], 1, 0)
    symbol_grads = [
        np.bincount(symbols.ravel(), g.ravel(), len(features)) for g in input_grads
    ]
    outputs = np.concatenate([output_gate * cell_tanh, inputs[:, :, -1:]], axis=2)
    return loss, {
        "embedding": features.T @ np.column_stack(symbol_grads),
        "gates": (gate_grads @ inputs.mT).sum(axis=0),
        "emission": (emission_grads @ outputs.mT).sum(axis=0),
        "transition": transition_grads,
    }


def tag_marginals(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of the given tag at each time step."""
    forward, backward, *_ = _forward_backward(scores, transition)
    return np.take_along_axis(forward * backward, tags[:, None], axis=1)[:, 0]


def _forward_backward(
    scores: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the scaled forward-backward algorithm.

    Return the forward and backward variables, the scaled emission potentials, the transition
    potentials and the scaling factors.
    """
    n_steps, _, batch_size = scores.shape
    exp_scores = np.exp(scores, dtype=float)
    exp_transition = np.exp(transition, dtype=float)
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty((n_steps, 1, batch_size))
    for step in range(n_steps):
        unnormalized = exp_scores[step] * (
            exp_transition.T @ forward[step - 1] if step else 1
        )
        scales[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / scales[step]
    exp_scores /= scales
    for step in reversed(range(1, n_steps)):
        backward[step - 1] = exp_transition @ (exp_scores[step] * backward[step])
    return forward, backward, exp_scores, exp_transition, scales


def _crf_loss_and_gradients(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using scaled forward-backward."""
    _, n_tags, batch_size = scores.shape
    forward, backward, exp_scores, exp_transition, scales = _forward_backward(
        scores, transition
    )
    one_hot = (tags[:, None] == np.arange(n_tags)[:, None]).astype(float)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transition * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot).sum()
        - (transition * observed_counts).sum()
    )
    loss_and_grads = (
        loss,
        forward * backward - one_hot,
        expected_counts - observed_counts,
    )
    return tuple(value / batch_size for value in loss_and_grads)
