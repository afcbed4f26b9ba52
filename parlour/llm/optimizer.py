"""The gradient step that the trained text models share."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adaptive moment steps over named arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray], scale: float = 1.0) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9 ** self.steps)
            square = self.square[k] / (1 - 0.99 ** self.steps)
            self.weights[k] -= self.rate * scale * mean / (np.sqrt(square) + 1e-8)
