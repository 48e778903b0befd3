"""A small network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. A two-level
hierarchical softmax, first over token classes and then within the target's class, gives exact
normalization at a cost of twice the square root of the vocabulary size.

The logits are by far the largest arrays. Biases and normalization are therefore applied through the
narrow hidden layer, so the logits only go through matrix products and one exponential.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np

from tagloom.llm.adam import Weights
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Exponentiated logits between this and its reciprocal do not overflow or underflow in float32.
_SAFE_ODDS = 1e15
# BLAS multiplies blocks with this many rows without copying them first.
_BLOCK_ROWS = 128
_LN_2 = math.log(2)


def init_weights(
    counts: np.ndarray, context_size: int, embedding_size: int, hidden_size: int
) -> Weights:
    """Initialize weights to predict the token frequencies in ``counts`` (one row per class).

    Token ``t`` is at flat index ``t`` of that matrix. An extra embedding pads text boundaries. The
    last row of each softmax matrix is its bias.
    """
    rng = np.random.default_rng(0)
    n_classes, class_size = counts.shape
    n_inputs = context_size * embedding_size
    weights = {
        "embedding": rng.normal(0, 0.1, (counts.size + 1, embedding_size)),
        "hidden": rng.normal(0, n_inputs**-0.5, (hidden_size, n_inputs)),
        "hidden_bias": np.zeros(hidden_size),
        "class": np.zeros((hidden_size + 1, n_classes)),
        "member": np.zeros((n_classes, hidden_size + 1, class_size)),
    }
    weights["class"][-1] = np.log(counts.sum(axis=1) / counts.sum())
    weights["member"][:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return {name: value.astype(np.float32) for name, value in weights.items()}


class ForwardPass:
    """One forward pass. ``context_ids`` has a row of token IDs for each of the ``targets``."""

    def __init__(self, weights: Weights, context_ids: np.ndarray, targets: np.ndarray):
        n_classes, n_features, class_size = weights["member"].shape
        # Sort examples by class so that each class needs only one matrix product.
        classes = (targets // class_size).astype(np.int16)
        self._order = order = classes.argsort(kind="stable")
        self._weights = weights
        self._neighbours = context_ids.take(order, axis=0)
        classes = classes.take(order).astype(np.intp)
        spans = pairwise(classes.searchsorted(np.arange(n_classes + 1)).tolist())
        self._rows = [
            (class_id, slice(*span))
            for class_id, span in enumerate(spans)
            if span[0] < span[1]
        ]

        hidden = _blocked_matmul(self._inputs(), weights["hidden"].T)
        hidden += weights["hidden_bias"]
        self._hidden = np.tanh(hidden, out=hidden)
        # Scale the features to produce base-2 logits, since exp2 is cheaper than exp.
        self._features = np.empty((len(order), n_features), hidden.dtype)
        self._features[:, :-1], self._features[:, -1] = hidden, 1
        self._features *= 1 / _LN_2
        self._class = _Softmax(self._class_logits, classes)
        self._member = _Softmax(
            self._member_logits, targets.take(order) - classes * class_size
        )

    @property
    def log_probabilities(self) -> np.ndarray:
        """Each target's natural log-probability."""
        log_probs = np.empty(len(self._order))
        log_probs[self._order] = (
            np.add(self._class.bits(), self._member.bits(), dtype=float) * _LN_2
        )
        return log_probs

    def gradients(self, scale: float = 1.0) -> Weights:
        """Return the gradients of the mean negative log-likelihood, multiplied by ``scale``."""
        weights = self._weights
        example_weight = scale / len(self._order)
        errors, row_scales = self._member.errors(example_weight)
        features = self._features * (row_scales * _LN_2)
        grad_member = np.empty_like(weights["member"])
        grad_hidden = np.empty_like(self._hidden)
        grad_member[sorted(set(range(len(grad_member))) - dict(self._rows).keys())] = 0
        member_transposed = weights["member"][:, :-1].mT
        for class_id, rows in reversed(self._rows):
            error = errors[rows]
            features[rows].T.dot(error, grad_member[class_id])
            error.dot(member_transposed[class_id], grad_hidden[rows])
        grad_hidden *= row_scales

        errors, row_scales = self._class.errors(example_weight)
        np.multiply(self._features, row_scales * _LN_2, out=features)
        grad_class = _blocked_transpose_matmul(features, errors)
        grad_from_class = _blocked_matmul(errors, weights["class"][:-1].T)
        grad_hidden += np.multiply(grad_from_class, row_scales, out=grad_from_class)
        tanh_derivative = np.square(self._hidden, out=grad_from_class)
        grad_hidden *= np.subtract(1, tanh_derivative, out=tanh_derivative)

        grad_embedding = np.zeros_like(weights["embedding"])
        tokens = self._neighbours.ravel().astype(np.intp)
        _scatter_add(
            grad_embedding, tokens, _blocked_matmul(grad_hidden, weights["hidden"])
        )
        return {
            "embedding": grad_embedding,
            "hidden": _blocked_transpose_matmul(grad_hidden, self._inputs()),
            "hidden_bias": np.ones(len(grad_hidden), grad_hidden.dtype) @ grad_hidden,
            "class": grad_class,
            "member": grad_member,
        }

    def _inputs(self) -> np.ndarray:
        embedded = self._weights["embedding"].take(self._neighbours, axis=0)
        return embedded.reshape(len(embedded), -1)

    def _class_logits(self) -> np.ndarray:
        return _blocked_matmul(self._features, self._weights["class"])

    def _member_logits(self) -> np.ndarray:
        features = self._features
        member_weights = self._weights["member"]
        if len(self._rows) == 1:
            return _blocked_matmul(features, member_weights[self._rows[0][0]])
        logits = np.empty((len(features), member_weights.shape[2]), features.dtype)
        for class_id, rows in self._rows:
            features[rows].dot(member_weights[class_id], logits[rows])
        return logits


class _Softmax:
    """Softmax over base-2 logits from ``logits_fn``, evaluated at each row's target column."""

    def __init__(self, logits_fn: Callable[[], np.ndarray], targets: np.ndarray):
        self._exponentiate(logits_fn(), targets)
        if not 1 / _SAFE_ODDS < self._totals.min() <= self._totals.max() < _SAFE_ODDS:
            logits = logits_fn()
            self._exponentiate(logits - logits.max(axis=1, keepdims=True), targets)

    def bits(self) -> np.ndarray:
        """Return the base-2 log-probability of each target."""
        return self._picked - np.log2(self._totals)

    def errors(self, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Return unnormalized errors and row scales with product ``share * (probs - one_hot)``."""
        self._odds.reshape(-1)[self._cells] = np.exp2(self._picked) - self._totals
        return self._odds, (share / self._totals)[:, None]

    def _exponentiate(self, logits: np.ndarray, targets: np.ndarray) -> None:
        self._cells = np.arange(0, logits.size, logits.shape[1]) + targets
        self._picked = logits.take(self._cells)
        with np.errstate(over="ignore", invalid="ignore"):
            self._odds = np.exp2(logits, out=logits)
            self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)


def _split_into_blocks(rows: np.ndarray) -> np.ndarray:
    block_size = len(rows) if len(rows) % _BLOCK_ROWS else _BLOCK_ROWS
    return rows.reshape(-1, block_size, rows.shape[1])


def _blocked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` in row blocks."""
    return (_split_into_blocks(rows) @ np.ascontiguousarray(matrix)).reshape(
        len(rows), -1
    )


def _blocked_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in row blocks."""
    return (_split_into_blocks(left).mT @ _split_into_blocks(right)).sum(axis=0)


def _scatter_add(table: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Add ``updates`` in place to the rows of ``table`` at ``indices``, which may repeat."""
    if table.shape[1] % 2 == 0:
        # View float pairs as complex numbers to add two elements per operation.
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        updates = updates.view(complex_dtype)
    for column, column_updates in zip(table.T, updates.reshape(len(indices), -1).T):
        np.add.at(column, indices, column_updates)
