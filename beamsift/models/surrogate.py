"""Trial selection for Bayesian optimization, using a Gaussian process surrogate."""

import math

import numpy as np

_LENGTH_SCALE = 0.5
_NOISE = 0.01


def sample_latin_hypercube(
    n_points: int, n_dims: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a Latin hypercube sample: points in the unit cube, stratified along every axis."""
    strata = np.column_stack([rng.permutation(n_points) for _ in range(n_dims)])
    return (strata + rng.random((n_points, n_dims))) / n_points


def _rbf_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = np.square(left[:, None] - right[None]).sum(axis=2)
    return np.exp(-squared_distances / (2 * _LENGTH_SCALE**2))


def _posterior(x_obs: np.ndarray, y_obs: np.ndarray, candidates: np.ndarray):
    """Return the Gaussian process posterior mean and standard deviation at the candidates."""
    cross_cov = _rbf_kernel(x_obs, candidates)
    weights = np.linalg.solve(
        _rbf_kernel(x_obs, x_obs) + _NOISE * np.eye(len(x_obs)), cross_cov
    )
    variance = 1 - (cross_cov * weights).sum(axis=0)
    return weights.T @ y_obs, np.sqrt(np.maximum(variance, 1e-12))


def select_by_expected_improvement(
    x_obs: np.ndarray, y_obs: np.ndarray, candidates: np.ndarray, n_points: int
) -> np.ndarray:
    """Select ``n_points`` candidates with the highest expected improvement (Jones et al., 1998).

    Each selected point's predicted mean is added as an observation before the next is chosen (the
    Kriging believer heuristic), which keeps the trials in a wave from clustering.
    """
    y_obs = (y_obs - y_obs.mean()) / (y_obs.std() or 1.0)
    for _ in range(n_points):
        mean, std = _posterior(x_obs, y_obs, candidates)
        z = (mean - y_obs.max()) / std
        cdf = np.vectorize(math.erfc)(-z / math.sqrt(2)) / 2
        pdf = np.exp(-np.square(z) / 2) / math.sqrt(2 * math.pi)
        best_idx = np.argmax(std * (z * cdf + pdf))
        x_obs = np.vstack([x_obs, candidates[best_idx]])
        y_obs = np.append(y_obs, mean[best_idx])
        candidates = np.delete(candidates, best_idx, axis=0)
    return x_obs[-n_points:]
