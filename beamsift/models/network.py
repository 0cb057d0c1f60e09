"""Multilayer perceptron training on large tables: full-batch L-BFGS, one Spark job per gradient."""

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from beamsift.models import kernels
from beamsift.models.blocks import in_blocks, inputs, total

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# MLlib's settings: step and loss history sizes, max line search iterations, and Wolfe constants.
_STEPS, _LOSSES, _TRIES = 10, 20, 20
_DECREASE, _CURVATURE = 1e-4, 0.9


def fit_network(
    estimator: MultilayerPerceptronClassifier, rows: DataFrame, n_rows: int
) -> Model:
    """Fit the network on all rows, starting from MLlib's initial weights."""
    # With maxIter=0, MLlib skips training and returns a model holding its initial weights.
    init_estimator = estimator.copy({estimator.maxIter: 0})
    sample_df = rows.limit(1)
    initial_weights = init_estimator.fit(sample_df).weights.toArray()
    blocks = in_blocks(inputs(estimator, rows), n_rows)
    layer_sizes = estimator.getLayers()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = total(
            blocks, kernels.network_gradient, weights=weights, sizes=layer_sizes
        )
        return loss / n_rows, gradient / n_rows

    try:
        weights = _minimize(
            objective, initial_weights, estimator.getMaxIter(), estimator.getTol()
        )
    finally:
        blocks.unpersist()
    model = init_estimator.setInitialWeights(Vectors.dense(weights)).fit(sample_df)
    model.set(model.maxIter, estimator.getMaxIter())
    model.clear(model.initialWeights)
    return model


def _minimize(
    objective: Objective, weights: np.ndarray, max_iter: int, tol: float
) -> np.ndarray:
    """Minimize with L-BFGS (Nocedal and Wright, 2006). A failed line search resets the history."""
    loss, gradient = objective(weights)
    history = deque(maxlen=_STEPS)
    losses = deque([math.inf], _LOSSES)
    initial_loss = loss
    for _ in range(max_iter):
        grad_norm = np.linalg.norm(gradient)
        if (
            grad_norm <= max(tol * loss, 1e-8)
            or max(losses) - loss <= tol * initial_loss
        ):
            break
        direction = _search_direction(gradient, history)
        start = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        step = _line_search(
            objective, weights, direction, start, 1.0 if history else 1 / grad_norm
        )
        if step is None:
            if not history:
                break
            history.clear()
            continue
        history.append((step.length * direction, step.gradient - gradient))
        weights = weights + history[-1][0]
        loss = step.loss
        gradient = step.gradient
        losses.append(loss)
    return weights


def _search_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the quasi-Newton direction from recent weight deltas (s) and gradient deltas (y)."""
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction = direction - alphas[-1] * y
    if history:
        s, y = history[-1]
        direction = direction * (s @ y / (y @ y))
    for (s, y), alpha in zip(history, reversed(alphas)):
        direction = direction + (alpha - y @ direction / (s @ y)) * s
    return direction


class _LineSearchPoint(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step_size: float,
) -> _LineSearchPoint | None:
    """Return a point along ``direction`` that meets the strong Wolfe conditions, or None."""
    low, high = start, None
    for _ in range(_TRIES):
        loss, gradient = objective(weights + step_size * direction)
        point = _LineSearchPoint(step_size, loss, gradient @ direction, gradient)
        if not (
            loss <= start.loss + _DECREASE * step_size * start.slope and loss < low.loss
        ):
            high = point
        elif abs(point.slope) <= _CURVATURE * abs(start.slope):
            return point
        else:
            if point.slope * (1 if high is None else high.length - low.length) >= 0:
                high = low
            low = point
        step_size = 1.5 * step_size if high is None else _cubic_interpolate(low, high)
    return None


def _cubic_interpolate(*endpoints: _LineSearchPoint) -> float:
    """Return the minimizer of the cubic through two points, clipped to their range's middle 80%."""
    lower, upper = sorted(endpoints, key=lambda point: point.length)
    width = upper.length - lower.length
    with np.errstate(all="ignore"):
        d1 = lower.slope + upper.slope - 3 * (upper.loss - lower.loss) / width
        d2 = np.sqrt(d1**2 - lower.slope * upper.slope)
        fraction = (upper.slope + d2 - d1) / (upper.slope - lower.slope + 2 * d2)
    return upper.length - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
