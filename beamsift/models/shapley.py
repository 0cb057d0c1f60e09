"""Vectorized TreeSHAP: exact Shapley values for additive tree ensembles (Lundberg et al., 2020).

When a feature is excluded, a row follows both branches, weighted by their fractions of the training
rows. Each leaf then defines a cooperative game over the features on its path, whose value depends
only on which of their split conditions a row satisfies. The values for every such bitmask are
precomputed once per leaf, so explaining a row takes one lookup per leaf.

This module imports nothing else from the package and is pickled by value with each task.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Node(NamedTuple):
    """A tree node with its training row count. Rows go ``left`` if ``feature`` <= ``threshold``."""

    n_rows: float
    value: float
    feature: int | None = None
    threshold: float | None = None
    left: "Node | None" = None
    right: "Node | None" = None


class LeafTable(NamedTuple):
    """A leaf's feature bounds, and its Shapley values indexed by bitmask of satisfied bounds."""

    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    values: np.ndarray


def leaf_tables(
    node: Node, weight: float, path: dict | None = None
) -> Iterator[LeafTable]:
    """Yield a lookup table per leaf. ``path`` maps features to bounds and training row fraction."""
    path = path or {}
    if node.feature is None:
        if path:
            lower, upper, fractions = map(np.array, zip(*path.values()))
            yield LeafTable(
                np.array([*path]),
                lower,
                upper,
                weight * node.value * _unit_leaf_shapley_values(fractions),
            )
        return
    lower, upper, fraction = path.get(node.feature, (-math.inf, math.inf, 1.0))
    child_bounds = (lower, min(upper, node.threshold)), (
        max(lower, node.threshold),
        upper,
    )
    for child, bounds in zip((node.left, node.right), child_bounds):
        path_entry = (*bounds, fraction * child.n_rows / node.n_rows)
        yield from leaf_tables(child, weight, path | {node.feature: path_entry})


def _unit_leaf_shapley_values(fractions: np.ndarray) -> np.ndarray:
    """Compute Shapley values for a leaf of value 1 using the multilinear extension integral."""
    n_features = len(fractions)
    satisfied = np.arange(2**n_features)[:, None] >> np.arange(n_features) & 1
    points, weights = np.polynomial.legendre.leggauss(n_features)
    factors = fractions + (points[:, None, None] + 1) / 2 * (satisfied - fractions)
    leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
    return (satisfied - fractions) * np.tensordot(
        weights / 2, leave_one_out_products, 1
    )


def contributions(tables: Sequence[LeafTable], rows: np.ndarray) -> np.ndarray:
    """Compute each feature's Shapley value for each row."""
    columns = np.ascontiguousarray(rows.T)
    shap_values = np.zeros_like(columns)
    for leaf in tables:
        path_columns = columns[leaf.features]
        in_bounds = (path_columns > leaf.above[:, None]) & (
            path_columns <= leaf.up_to[:, None]
        )
        bitmask = (1 << np.arange(len(leaf.features))) @ in_bounds
        shap_values[leaf.features] += leaf.values.T.take(bitmask, axis=1)
    return shap_values.T
