"""The Adam optimiser (Kingma and Ba, 2015) for training small networks in NumPy."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates named weights in place, with a learning rate that decays linearly to zero over ``total_steps``."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], learning_rate: float, total_steps: int
    ):
        self._weights = weights
        self._rate = learning_rate
        self._steps = total_steps
        self._done = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - _SQUARE_DECAY**self._done) ** 0.5 / (
            1 - _MEAN_DECAY**self._done
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            self._weights[name][...] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
