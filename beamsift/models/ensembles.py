"""Histogram-based training of gradient-boosted trees and random forests on large tables.

Features are cached as one-byte bin indices. Binning, gains, leaf values and pruning follow MLlib,
and the results are MLlib models. Each tree level is one Spark job over all rows, whose tasks return
only sums per node and bin. Boosting on very few features needs just one job, since every tree can
be built from their joint histogram.
"""

import json
import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from beamsift.models import kernels
from beamsift.models.blocks import (
    cached,
    in_blocks,
    input_columns,
    inputs,
    map_blocks,
    shared,
    total,
)
from beamsift.models.trees import NODE_SCHEMA, Tree
from beamsift.sources import files
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.workspace import scratch_location, get_checkpoint_dir

# Approximate sample size for computing bin edges, as in MLlib. Histograms still use all rows.
_EDGE_ROWS = 10_000

# Maximum histogram cells per task, which limits how many forest trees are trained in one pass.
_MAX_CELLS = 2**18

# Boosting rounds between checkpoints, which truncate the lineage of the margins RDD.
_CHECKPOINT_ROUNDS = 16

# Size of the lookup table from which each row's per-tree sample count is drawn uniformly.
_OUTCOMES = 2**16


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return midpoints between distinct values that form bins of roughly equal weight."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    target = stride = cum_weights[-1] / n_bins
    edge_indices = []
    for index in range(len(midpoints)):
        if abs(cum_weights[index] - target) < abs(cum_weights[index + 1] - target):
            edge_indices.append(index)
            target += stride
    return midpoints[edge_indices[: n_bins - 1]]


def _binned(
    estimator: Estimator, rows: DataFrame, n_rows: int
) -> tuple[RDD, list[np.ndarray]]:
    """Return all rows as cached blocks of bin indices, along with each feature's bin edges."""
    n_bins = estimator.getMaxBins()
    fraction = min(max(n_bins**2, _EDGE_ROWS) / n_rows, 1.0)
    sample = inputs(
        estimator, rows.sample(fraction=fraction, seed=estimator.getSeed())
    ).toArrow()
    x = sample["x"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    edges = [
        _compute_bin_edges(values, sample["weight"].to_numpy(), n_bins)
        for values in x.T
    ]
    return in_blocks(inputs(estimator, rows), n_rows, edges), edges


def binning(estimator: Estimator) -> tuple:
    """Return the parameters that determine how an estimator bins its input."""
    return input_columns(estimator), estimator.getMaxBins(), estimator.getSeed()


def _shared_bins(
    estimator: Estimator, rows: DataFrame, n_rows: int
) -> AbstractContextManager:
    """Share one ``_binned`` result among concurrent fits with the same DataFrame and binning."""
    return shared(
        (id(rows), binning(estimator)), partial(_binned, estimator, rows, n_rows)
    )


def _copies(rate: float, replace: bool) -> np.ndarray | None:
    """Return evenly spaced quantiles of a row's sample count, or None if it is always 1."""
    levels = (np.arange(_OUTCOMES) + 0.5) / _OUTCOMES
    if replace:
        poisson_cdf = np.cumsum(
            [math.exp(-rate) * rate**k / math.factorial(k) for k in range(16)]
        )
        return np.searchsorted(poisson_cdf, levels).astype(np.uint8)
    return (levels < rate).astype(np.uint8) if rate < 1 else None


def _grow_trees(
    estimator: Estimator, blocks: RDD, trees: Sequence[Tree], copies: np.ndarray | None
) -> None:
    """Grow a batch of trees, one level per pass over the data."""
    aggregate = partial(
        total, blocks, kernels.histograms, n_bins=estimator.getMaxBins(), copies=copies
    )
    while active_trees := [
        tree for tree in trees if tree.grows_within(estimator.getMaxDepth())
    ]:
        *histograms, _ = aggregate(requests=[tree.request() for tree in active_trees])
        for tree, histogram in zip(active_trees, histograms, strict=True):
            tree.split(histogram)
    for tree in trees:
        tree.close()


class _Boosting:
    """Training state of a GBT model: trees, tree weights and per-leaf sums of squared targets."""

    def __init__(self, estimator: GBTClassifier, width: int):
        self.estimator, self.squares = estimator, []
        self.copies = _copies(estimator.getSubsamplingRate(), replace=False)
        self.weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
        self.trees = [
            Tree(estimator.getSeed(), n, width) for n in range(len(self.weights))
        ]

    def grows(self, tree_id: int) -> bool:
        """Return whether the given tree can grow another level."""
        return self.trees[tree_id].grows_within(self.estimator.getMaxDepth())

    def end_round(self, tree_id: int) -> tuple:
        """Finalize a tree; return its update and the next root for ``kernels.next_margins``."""
        tree, *next_trees = self.trees[tree_id : tree_id + 2]
        tree.close()
        tree_update = tree.seed, tree.routes(), self.weights[tree_id] * tree.means()
        return tree_update, [root.request() for root in next_trees], self.copies

    def model(
        self, spark: SparkSession, edges: Sequence[np.ndarray]
    ) -> GBTClassificationModel:
        """Build the MLlib model from the fitted trees."""
        tree_stats = zip(self.trees, self.squares, strict=True)
        nodes = [tree.regression_nodes(edges, squares) for tree, squares in tree_stats]
        model_types = GBTClassificationModel, "regression.DecisionTreeRegressionModel"
        return _to_mllib_model(
            spark, *model_types, self.estimator, len(edges), nodes, self.weights
        )


def _boost(fits: Sequence[_Boosting], bins: RDD, n_bins: int) -> None:
    """Run the boosting rounds of all fits in lockstep, so they share each pass over the data.

    Margins are cached separately from the bins, so the bins are never copied. The pass that
    adds a tree to the margins also computes the next tree's root histogram.
    """
    n_rounds = max(len(fit.trees) for fit in fits)
    pairs = bins.map(kernels.without_margins)
    cached_margins = []
    try:
        for tree_id, next_tree_id in pairwise(range(n_rounds + 1)):
            active = {
                key: fit for key, fit in enumerate(fits) if tree_id < len(fit.trees)
            }
            while trees := {
                k: fit.trees[tree_id] for k, fit in active.items() if fit.grows(tree_id)
            }:
                requests = {
                    key: (tree.request(), fits[key].copies)
                    for key, tree in trees.items()
                }
                histograms = total(
                    pairs, kernels.boosting_histograms, asked=requests, n_bins=n_bins
                )
                for tree, histogram in zip(trees.values(), histograms, strict=True):
                    tree.split(histogram)

            rounds = {key: fit.end_round(tree_id) for key, fit in active.items()}
            margins = map_blocks(
                pairs, kernels.next_margins, rounds=rounds, n_bins=n_bins
            )
            if next_tree_id < n_rounds:
                cached_margins.append(cached(margins))
                if next_tree_id % _CHECKPOINT_ROUNDS == 0:
                    margins.checkpoint()
                pairs = bins.zip(margins)
            sums = iter(total(margins, kernels.stored_sums))
            for fit in active.values():
                if next_tree_id < len(fit.trees):
                    fit.trees[next_tree_id].split(next(sums))
                fit.squares.append(next(sums))
            if len(cached_margins) > 1:
                cached_margins.pop(0).unpersist()
    finally:
        for margins in cached_margins:
            margins.unpersist()


def _boost_jointly(fit: _Boosting, joint_histogram: np.ndarray, n_bins: int) -> None:
    """Run boosting locally on the ``kernels.joint_weights`` histogram, without subsampling.

    Rows with the same label and bins always have the same margin, so they act as one weighted row.
    """
    label, *bins = nonzero_indices = np.nonzero(joint_histogram)
    x = np.array(bins, np.uint8)
    label = label.astype(np.uint8)
    block = {"x": x, "label": label, "weight": joint_histogram[nonzero_indices]}
    for tree_id, tree in enumerate(fit.trees):
        while fit.grows(tree_id):
            tree.split(
                next(kernels.histograms([block], [tree.request()], n_bins, None))[0]
            )
        tree_update, *_ = fit.end_round(tree_id)
        block = kernels.add_tree(block, *tree_update, None)
        fit.squares.append(block["squares"])


def fit_boosted_together(
    estimators: Sequence[GBTClassifier], rows: DataFrame, n_rows: int
) -> list[GBTClassificationModel]:
    """Fit several GBT estimators in shared passes. All must have the same ``binning``."""
    spark = rows.sparkSession
    n_bins = estimators[0].getMaxBins()
    get_checkpoint_dir(spark)
    with _shared_bins(estimators[0], rows, n_rows) as (bins, edges):
        fits = [_Boosting(estimator, len(edges)) for estimator in estimators]
        shape = [2] + [n_bins] * len(edges)
        if all(fit.copies is None for fit in fits) and math.prod(shape) <= _MAX_CELLS:
            (joint_histogram,) = total(bins, kernels.joint_weights, shape=shape)
            for fit in fits:
                _boost_jointly(fit, joint_histogram, n_bins)
        else:
            _boost(fits, bins, n_bins)
    return [fit.model(spark, edges) for fit in fits]


def fit_boosted(
    estimator: GBTClassifier, rows: DataFrame, n_rows: int
) -> GBTClassificationModel:
    """Fit boosted trees with logistic loss."""
    return fit_boosted_together([estimator], rows, n_rows)[0]


def fit_forest(
    estimator: RandomForestClassifier, rows: DataFrame, n_rows: int
) -> RandomForestClassificationModel:
    """Fit a binary random forest. With two classes, variance and Gini select the same splits."""
    copies = _copies(estimator.getSubsamplingRate(), estimator.getBootstrap())
    n_trees = estimator.getNumTrees()
    strategy = estimator.getFeatureSubsetStrategy()
    use_all_features = strategy == "all" or (strategy == "auto" and n_trees == 1)
    with _shared_bins(estimator, rows, n_rows) as (blocks, edges):
        n_features = len(edges)
        n_candidates = (
            n_features if use_all_features else math.ceil(math.sqrt(n_features))
        )
        trees = [
            Tree(estimator.getSeed(), i, n_features, n_candidates)
            for i in range(n_trees)
        ]
        cells_per_tree = (
            2 ** (estimator.getMaxDepth() - 1) * n_candidates * estimator.getMaxBins()
        )
        batch_size = max(_MAX_CELLS // cells_per_tree, 1)
        for start in range(0, n_trees, batch_size):
            _grow_trees(estimator, blocks, trees[start : start + batch_size], copies)
    nodes = [tree.classification_nodes(edges) for tree in trees]
    model_types = (
        RandomForestClassificationModel,
        "classification.DecisionTreeClassificationModel",
    )
    return _to_mllib_model(
        rows.sparkSession, *model_types, estimator, n_features, nodes, [1.0] * n_trees
    )


def _to_mllib_model(
    spark: SparkSession,
    kind: type,
    member: str,
    estimator: Estimator,
    width: int,
    trees: Sequence[list[tuple]],
    weights: Sequence[float],
) -> Model:
    """Save the trees in MLlib's format and load them, as the model has no public constructor."""

    def build_metadata(class_name: str, uid: str, params: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps(
            header | dict(timestamp=0, paramMap=params, defaultParamMap={}) | sizes
        )

    tree_metadata = [
        (tree_id, build_metadata(member, f"{estimator.uid}_{tree_id}", {}), weight)
        for tree_id, weight in enumerate(weights)
    ]
    nodes = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    tables = {
        "treesMetadata": create_small_dataframe(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        ),
        "data": create_small_dataframe(
            spark, nodes, f"treeID int, nodeData {NODE_SCHEMA}"
        ),
    }
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    sizes = {"numFeatures": width, "numClasses": 2, "numTrees": len(trees)}
    metadata = build_metadata(
        f"classification.{kind.__name__}", estimator.uid, params, **sizes
    )

    location = scratch_location(spark, "ensemble")
    files.write_text(spark, files.join(location, "metadata", "part-00000"), metadata)
    files.remove_at_exit(spark, location)
    for name, table in tables.items():
        table.coalesce(1).write.parquet(files.join(location, name))
    return kind.read().session(spark).load(location)
