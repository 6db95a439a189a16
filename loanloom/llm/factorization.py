"""A second-order factorization machine for binary classification (Rendle, 2010).

    logit(x) = bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

Each pairwise interaction weight is the dot product of two low-dimensional factor vectors, so the
model generalizes to feature pairs that rarely co-occur.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.05
_INITIAL_SPREAD = 0.03
# Start from the prior that the positive class is rare.
_INITIAL_BIAS = -2.0
# Adam's decay rates for the first and second moment estimates (beta1, beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


class Machine(NamedTuple):
    """Model parameters: a global bias, plus a linear weight and a factor vector per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of `features`."""
        all_interactions = ((features @ self.factors) ** 2).sum(axis=1)
        self_interactions = features**2 @ (self.factors**2).sum(axis=1)
        logits = (
            self.bias
            + features @ self.weights
            + (all_interactions - self_interactions) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> "Machine":
        """Return the gradient of the mean log loss with respect to each parameter."""
        errors = (self.probabilities(features) - labels) / len(labels)
        factor_gradients = features.T @ (errors[:, None] * (features @ self.factors))
        factor_gradients -= (errors @ features**2)[:, None] * self.factors
        return Machine(errors.sum(keepdims=True), errors @ features, factor_gradients)


def fit_factorization_machine(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    rank: int,
    penalties: Machine,
) -> Machine:
    """Train on (features, labels) batches for `steps` Adam steps with linear learning rate decay.

    `penalties` holds the L2 regularization strength of each parameter. With `rank` 0 the model
    reduces to logistic regression.
    """
    num_features = len(penalties.weights)
    factors = np.random.default_rng(0).normal(0, _INITIAL_SPREAD, (num_features, rank))
    model = Machine(
        *[
            np.float32(param)
            for param in ([_INITIAL_BIAS], np.zeros(num_features), factors)
        ]
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step, (features, labels) in zip(range(1, steps + 1), batches):
        gradients = model.gradients(features, labels)
        bias_correction = (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = _LEARNING_RATE * bias_correction * (1 - step / (steps + 1))
        for param, gradient, penalty, first_moment, second_moment in zip(
            model, gradients, penalties, first_moments, second_moments
        ):
            gradient += penalty * param
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
