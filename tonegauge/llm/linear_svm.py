"""Linear SVM training on an in-memory sample, and sigmoid calibration of its margins."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A row's feature indices (a slice for a dense row) and feature values.
FeatureRow = tuple[np.ndarray | slice, np.ndarray]


def fit_linear_svm(
    rows: Sequence[FeatureRow],
    labels: np.ndarray,
    costs: np.ndarray,
    n_features: int,
    tolerance: float = 0.02,
    max_passes: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise |w|^2 / 2 + sum(cost * hinge loss); ``labels`` are +-1.

    Uses dual coordinate descent with shrinking (Hsieh et al., "A dual coordinate descent method for
    large-scale linear SVM", 2008). The bias is the weight of a constant feature.
    """
    weights, bias = np.zeros(n_features), 0.0
    duals = [0.0] * len(rows)
    labels = labels.tolist()
    costs = costs.tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    active = list(range(len(rows)))
    for _ in range(max_passes):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            indices, values = rows[i]
            gradient = labels[i] * (float(weights[indices] @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), costs[i])
            if dual != duals[i]:
                step, duals[i] = (dual - duals[i]) * labels[i], dual
                weights[indices] += step * values
                bias += step
                max_violation = max(max_violation, abs(gradient))
            if dual > 0 or gradient < 10 * tolerance:
                next_active.append(i)
        if max_violation <= tolerance and len(active) == len(rows):
            break
        active = next_active if max_violation > tolerance else list(range(len(rows)))
    return weights, bias


@dataclass(frozen=True)
class Sigmoid:
    """Logistic function that maps margins to probabilities and equals 0.5 at ``centre``."""

    slope: float
    centre: float = 0.0

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * self.slope * (margins - self.centre))
