"""FTRL-proximal logistic regression (McMahan et al., 2013)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL hyperparameters. Training accumulates gradients in z and squared gradients in n.

    The per-feature learning rate is ``alpha / (beta + sqrt(n))``, so rare features learn faster. A
    feature's weight stays zero until ``abs(z)`` exceeds ``l1``.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    passes: int = 4

    def fit(
        self, examples: Sequence[np.ndarray], labels: Sequence[int], values: np.ndarray
    ) -> np.ndarray:
        """Fit one weight per feature. Each example holds distinct indices into ``values``."""
        z, n = np.zeros((2, len(values)))
        for _ in range(self.passes):
            for features, label in zip(examples, labels):
                active_z = z[features]
                active_n = n[features]
                inputs = values[features]
                weights = self._weights(active_z, active_n)
                gradients = ((1 + math.tanh(weights @ inputs / 2)) / 2 - label) * inputs
                updated_n = active_n + gradients**2
                sigma = (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha
                z[features], n[features] = (
                    active_z + gradients - sigma * weights,
                    updated_n,
                )
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
