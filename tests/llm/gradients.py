"""Compare analytic gradients with finite differences."""

import numpy as np
import pytest


def perturb_weights(weights):
    """Return float64 weights with Gaussian noise added to avoid special initial values."""
    rng = np.random.default_rng(0)
    return {
        name: value + rng.normal(0, 0.3, value.shape) for name, value in weights.items()
    }


def assert_gradients(weights, gradients, loss_fn, step=1e-6):
    rng = np.random.default_rng(0)
    for name, value in weights.items():
        direction = rng.normal(size=value.shape)
        value += step * direction
        loss_plus = loss_fn()
        value -= 2 * step * direction
        loss_minus = loss_fn()
        value += step * direction
        analytic_derivative = (gradients[name] * direction).sum()
        assert analytic_derivative == pytest.approx(
            (loss_plus - loss_minus) / (2 * step), rel=1e-4
        ), name
