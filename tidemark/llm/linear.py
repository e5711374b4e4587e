"""Training and calibration of a linear classifier on an in-memory sample."""

from collections.abc import Sequence

import numpy as np

# An (indices, values) pair. Indices must be unique.
SparseVector = tuple[np.ndarray, np.ndarray]

_MAX_PASSES = 200
_NEWTON_STEPS = 50


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_hinge(
    vectors: Sequence[SparseVector],
    positive: np.ndarray,
    width: int,
    cost: float,
    seed: int,
    tolerance: float = 0.02,
) -> tuple[np.ndarray, float]:
    """Fit the SVM coefficients w and intercept b that minimise (|w|^2 + b^2) / 2 + cost * the sum of hinge losses.

    Dual coordinate descent solves for one example's multiplier at a time (Hsieh et al., "A Dual Coordinate Descent
    Method for Large-scale Linear SVM", 2008). Examples that stay at a bound are skipped until the active set converges
    (shrinking). Training stops when no example's projected gradient exceeds ``tolerance``.
    """
    rng = np.random.default_rng(seed)
    signs = np.where(positive, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    coefficients = np.zeros(width, np.float32)
    intercept = 0.0
    alphas = [0.0] * len(vectors)
    active_set = all_examples = range(len(vectors))
    for _ in range(_MAX_PASSES):
        updated_examples, max_gradient = [], 0.0
        for i in rng.permutation(active_set).tolist():
            (indices, values), sign, old_alpha = vectors[i], signs[i], alphas[i]
            gradient = (
                sign * (float(coefficients.take(indices) @ values) + intercept) - 1
            )
            new_alpha = min(max(old_alpha - gradient / hessian_diag[i], 0.0), cost)
            if new_alpha != old_alpha:
                coefficients[indices] += (new_alpha - old_alpha) * sign * values
                intercept += (new_alpha - old_alpha) * sign
                alphas[i] = new_alpha
                updated_examples.append(i)
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance and active_set is all_examples:
            break
        active_set = updated_examples if max_gradient > tolerance else all_examples
    return coefficients, intercept


def fit_platt_scaling(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map margins to log-odds.

    Labels are smoothed following Platt ("Probabilistic Outputs for Support Vector Machines", 1999), which keeps the
    slope finite when the classes are perfectly separable.
    """
    targets = np.where(
        positive, 1 - 1 / (positive.sum() + 2), 1 / ((~positive).sum() + 2)
    )
    design = np.column_stack((margins, np.ones(len(margins))))

    def log_loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))

    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = logistic(design @ params)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probabilities - targets))
        params = min(
            (params - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(params[0]), float(params[1])
