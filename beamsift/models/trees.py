"""Level-wise decision tree construction from histograms of row weights and targets."""

from collections.abc import Sequence

import numpy as np

from beamsift.models.kernels import Routes

# Schema of a node in a saved MLlib tree.
NODE_SCHEMA = (
    "struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: long, gain: double, leftChild: int, rightChild: int, split: struct<"
    "featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

MAX_BINS = 256

# Gains, and fractions of the root's weight, below these tolerances are rounding error.
_GAIN_EPSILON = 1e-16
_WEIGHT_EPSILON = 1e-13

# Gains this close to the best count as ties, as identical features are summed in different orders.
_TIE_FACTOR = 1 - 1e-10

_NODE_STATE_DTYPE = [
    ("sums", complex),
    ("gain", float),
    ("feature", int),
    ("last_bin", "u1"),
    ("left", int),
]


class Tree:
    """A partially built tree whose ``open`` nodes may still split. Siblings have adjacent IDs.

    Each node considers ``n_candidates`` random features, or all features by default. Sums use the
    same encoding as ``kernels.histograms``.
    """

    def __init__(
        self, seed: int, tree_index: int, width: int, n_candidates: int | None = None
    ):
        self.seed = (seed % 2**64, tree_index)
        self._width = width
        self._candidates = n_candidates or width
        self._rng = np.random.default_rng(self.seed).spawn(1)[0]
        self._nodes = np.zeros(0, _NODE_STATE_DTYPE)
        self._depth = 0
        self._features = self._parents = self._lighter = None
        self.open = self._add_leaves(np.zeros(1))

    def _add_leaves(self, sums: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(sums), _NODE_STATE_DTYPE)
        node_ids = len(self._nodes) + np.arange(len(sums))
        leaves["sums"], leaves["last_bin"], leaves["left"] = (
            sums,
            MAX_BINS - 1,
            node_ids,
        )
        self._nodes = np.concatenate([self._nodes, leaves])
        return node_ids

    def grows_within(self, max_depth: int) -> bool:
        """Return whether the tree can add another level without exceeding ``max_depth``."""
        return len(self.open) > 0 and self._depth < max_depth

    def routes(self) -> Routes:
        """Return the depth and split arrays that a task needs to route rows to leaves."""
        return self._depth, *(
            self._nodes[name].copy() for name in ("feature", "last_bin", "left")
        )

    def means(self) -> np.ndarray:
        """Return each node's mean target."""
        return self._per_weight(self._nodes["sums"].imag)

    def _per_weight(self, sums: np.ndarray) -> np.ndarray:
        weight = self._nodes["sums"].real
        return sums / np.where(weight > 0, weight, 1.0)

    def request(self) -> tuple:
        """Build the histogram request for the next ``split``.

        If all features are considered, only the lower-weight sibling is aggregated. The other
        sibling's histogram is derived by subtraction from the parent's.
        """
        features = np.tile(np.arange(self._width), (len(self.open), 1))
        if self._candidates < self._width:
            self._features = self._rng.permuted(features, axis=1)[:, : self._candidates]
            return self.seed, self.routes(), self.open, self._features
        self._features, node_ids = features, self.open
        if self._depth:
            weights = self._nodes["sums"].real[node_ids].reshape(-1, 2)
            self._lighter = 2 * np.arange(len(weights)) + weights.argmin(axis=1)
            node_ids = node_ids[self._lighter]
        return self.seed, self.routes(), node_ids, self._width

    def split(self, histogram: np.ndarray) -> None:
        """Split each open node to maximize variance reduction; ties go to the first candidate."""
        node_hists = aggregated_hists = histogram.transpose(1, 0, 2)
        if not self._depth:
            self._nodes["sums"][0] = aggregated_hists[0, 0].sum()
        if self._lighter is not None:
            sibling_hists = self._parents - aggregated_hists
            sibling_hists[
                sibling_hists.real < _WEIGHT_EPSILON * self._nodes["sums"][0].real
            ] = 0
            node_hists = np.repeat(sibling_hists, 2, axis=0)
            node_hists[self._lighter] = aggregated_hists

        left = node_hists.cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = left.imag / left.real - right.imag / right.real
            gains = left.real * right.real * (mean_diff / total.real) ** 2
        gains = np.where((left.real > 0) & (right.real > 0), gains, 0).reshape(
            len(node_hists), -1
        )

        max_gain = gains.max(axis=1, keepdims=True)
        splittable = np.flatnonzero(max_gain > _GAIN_EPSILON)
        column, last_bin = np.divmod(
            (gains >= _TIE_FACTOR * max_gain)[splittable].argmax(axis=1),
            node_hists.shape[2],
        )
        best_splits = (splittable, column, last_bin)
        parent_ids = self.open[splittable]
        self.open = self._add_leaves(
            np.column_stack([left[best_splits], right[best_splits]]).ravel()
        )
        self._nodes["gain"][parent_ids] = gains[splittable].max(axis=1)
        self._nodes["feature"][parent_ids] = self._features[splittable, column]
        self._nodes["last_bin"][parent_ids] = last_bin
        self._nodes["left"][parent_ids] = self.open[::2]
        self._parents = (
            node_hists[splittable] if self._candidates == self._width else None
        )
        self._depth += 1

    def close(self) -> None:
        """Stop growing the tree and release the cached histograms."""
        self.open, self._features, self._parents = self.open[:0], None, None

    def regression_nodes(
        self, bin_edges: Sequence[np.ndarray], leaf_sum_squares: np.ndarray
    ) -> list:
        """Export the tree as ``NODE_SCHEMA`` records that predict the mean target."""
        sums = self._nodes["sums"]
        sum_squares = leaf_sum_squares.copy()
        means = self.means()
        for node_id, left in reversed([*enumerate(self._nodes["left"])]):
            if left != node_id:
                sum_squares[node_id] = sum_squares[left] + sum_squares[left + 1]
        variance = np.maximum(self._per_weight(sum_squares) - means**2, 0)
        return self._listed(
            bin_edges, means, variance, (sums.real, sums.imag, sum_squares), 1.0
        )

    def classification_nodes(self, bin_edges: Sequence[np.ndarray]) -> list:
        """Export ``NODE_SCHEMA`` records with Gini impurity, half the variance of -1/+1 targets."""
        sums, means = self._nodes["sums"], self.means()
        class_counts = [
            np.maximum(sums.real + sign * sums.imag, 0) / 2 for sign in (-1, 1)
        ]
        return self._listed(
            bin_edges, (means > 0) * 1.0, (1 - means**2) / 2, class_counts, 0.5
        )

    def _listed(
        self,
        bin_edges: Sequence[np.ndarray],
        predictions: np.ndarray,
        impurities: np.ndarray,
        impurity_stats: Sequence[np.ndarray],
        gain_scale: float,
    ) -> list[tuple]:
        """Return node records in preorder, after merging sibling leaves with equal predictions."""
        nodes = self._nodes.tolist()
        values = predictions.tolist()
        records = []
        is_leaf = [left == node_id for node_id, (*_, left) in enumerate(nodes)]
        for node_id, (*_, left) in reversed([*enumerate(nodes)]):
            if not is_leaf[node_id] and is_leaf[left] and is_leaf[left + 1]:
                is_leaf[node_id] = values[left] == values[left + 1]
        summaries = [
            *zip(values, impurities.tolist(), np.column_stack(impurity_stats).tolist())
        ]

        def visit(node_id: int) -> int:
            sums, gain, feature, last_bin, left = nodes[node_id]
            record_id = len(records)
            split_fields = (-1.0, -1, -1, (-1, [], -1))
            records.append(None)
            if not is_leaf[node_id]:
                split = (feature, [float(bin_edges[feature][last_bin])], -1)
                split_fields = (gain * gain_scale, visit(left), visit(left + 1), split)
            records[record_id] = (
                record_id,
                *summaries[node_id],
                round(sums.real),
                *split_fields,
            )
            return record_id

        visit(0)
        return records
