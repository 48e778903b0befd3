"""The Adam optimizer (Kingma and Ba, 2015) for a dictionary of NumPy arrays."""

import numpy as np

from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

Weights = dict[str, np.ndarray]

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8
_BLOCK_CELLS = 32_768
_STEPS_PER_OFFSET = 32


class Adam:
    """Adam optimizer that updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one optimization step with learning rate ``lr``."""
        self._steps += 1
        lr *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (1 - _MEAN_DECAY**self._steps)
        for name, gradient in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            # A small offset stops the moments of unused weights from decaying to slow subnormals.
            gradient = gradient + 1e-15
            exp_avg += (1 - _MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (gradient * gradient - exp_avg_sq)
            self._weights[name] -= lr * exp_avg / (np.sqrt(exp_avg_sq) + _EPSILON)


class BlockedAdam:
    """Cache-blocked Adam optimizer for contiguous weights that do not fit in the CPU cache.

    Equivalent to ``Adam`` up to rounding. Updates one block at a time without allocating, and
    tracks decayed sums instead of means, folding their constant factors into the learning rate.
    """

    def __init__(self, weights: Weights):
        self._blocks, self._steps = [], 0
        for name, param in weights.items():
            if not param.flags.c_contiguous:
                raise ValueError(f"the weights {name!r} are not contiguous")
            buffer = _aligned_zeros(_BLOCK_CELLS, param.dtype)
            for start in range(0, param.size, _BLOCK_CELLS):
                span = slice(start, start + _BLOCK_CELLS)
                block = param.reshape(-1)[span]
                grad_sum, grad_sq_sum = (
                    _aligned_zeros(len(block), param.dtype) for _ in range(2)
                )
                self._blocks.append(
                    (name, span, block, grad_sum, grad_sq_sum, buffer[: len(block)])
                )

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one optimization step with learning rate ``lr``."""
        self._steps += 1
        rms_scale = (1 - _SQUARE_DECAY) ** 0.5
        lr *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (1 - _MEAN_DECAY**self._steps)
        lr *= (1 - _MEAN_DECAY) / rms_scale
        for name, span, block, grad_sum, grad_sq_sum, update in self._blocks:
            gradient = gradients[name].reshape(-1)[span]
            if self._steps % _STEPS_PER_OFFSET == 0:
                # Small offsets stop the moments of unused weights from decaying to slow subnormals.
                grad_sum += 1e-14
                grad_sq_sum += 1e-28
            grad_sum *= _MEAN_DECAY
            grad_sum += gradient
            grad_sq_sum *= _SQUARE_DECAY
            grad_sq_sum += np.square(gradient, out=update)
            np.sqrt(grad_sq_sum, out=update)
            update += _EPSILON / rms_scale
            np.divide(grad_sum, update, out=update)
            update *= lr
            block -= update


def _aligned_zeros(size: int, dtype: np.dtype) -> np.ndarray:
    """Return a zero array aligned to a cache line, where SIMD instructions are fastest."""
    padded = np.zeros(size + 64, dtype)
    return padded[-padded.ctypes.data % 64 // padded.itemsize :][:size]
