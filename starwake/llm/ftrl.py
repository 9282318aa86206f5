"""FTRL-proximal logistic regression (McMahan et al., "Ad click prediction", 2013)."""

from __future__ import annotations

from dataclasses import dataclass
from math import log, tanh

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """Online learner with per-coordinate learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``.

    A weight is exactly zero until its accumulated gradient exceeds ``l1``, keeping models sparse.
    Positive examples are weighted by ``positive_weight``, which helps their rarer features exceed
    ``l1``. The odds are scaled by the same factor during training, so the weights stay calibrated.
    """

    alpha: float = 6.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    positive_weight: float = 4.0
    epochs: int = 8
    seed: int = 0

    def fit(
        self,
        features: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        prior: float = 0.0,
    ) -> np.ndarray:
        """Fit on sparse examples and return the weight for each feature index.

        Features must be unique within an example. ``prior`` is a fixed log-odds offset added to
        every prediction.
        """
        z, n = np.zeros((2, features.max(initial=-1) + 1))
        prior += log(self.positive_weight)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(labels)).tolist():
                row_slice = slice(offsets[i], offsets[i + 1])
                active, x = features[row_slice], values[row_slice]
                old_z, old_n = z[active], n[active]
                weights = self._weights(old_z, old_n)
                prob = 0.5 + 0.5 * tanh((prior + weights @ x) / 2)
                gradient = (
                    (prob - 1) * self.positive_weight if labels[i] else prob
                ) * x
                n[active] = new_n = old_n + gradient**2
                z[active] = (
                    old_z + gradient - (new_n**0.5 - old_n**0.5) / self.alpha * weights
                )
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + n**0.5) / self.alpha + self.l2
        )
