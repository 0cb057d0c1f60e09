"""The standard classifiers, as unfitted estimators on ``scaled_features`` and ``label``.

Keyword arguments override a preset and use MLlib's parameter names.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.sql import Column

from beamsift.functions.scores import SIGNAL_WEIGHT
from beamsift.models.estimators import SignalWeightedClassifier, StackingClassifier
from beamsift.schema import FEATURES, SCALED_VECTOR, SEED

# Hyperparameters for the standard models and the stacking ensemble's base and meta estimators.
BASELINE_GBT_PARAMS = {
    "maxIter": 30,
    "maxDepth": 5,
    "stepSize": 0.1,
    "subsamplingRate": 1.0,
}
WEIGHTED_GBT_PARAMS = {
    "maxIter": 60,
    "maxDepth": 6,
    "stepSize": 0.08,
    "subsamplingRate": 0.9,
}
TUNED_GBT_PARAMS = {
    "maxIter": 50,
    "maxDepth": 8,
    "stepSize": 0.1,
    "subsamplingRate": 0.8,
}
FOREST_PARAMS = {"numTrees": 100, "maxDepth": 8}
LOGISTIC_PARAMS = {"maxIter": 100, "regParam": 0.01}
NETWORK_PARAMS = {"maxIter": 100}
HIDDEN_LAYERS = (64, 32)
STACK_FOREST_PARAMS = {"numTrees": 50, "maxDepth": 6}
STACK_GBT_PARAMS = {"maxIter": 25, "maxDepth": 4, "stepSize": 0.15}
STACK_META_GBT_PARAMS = {"maxIter": 40, "maxDepth": 6, "stepSize": 0.1}

_INPUT_PARAMS = {"featuresCol": SCALED_VECTOR}
_SEEDED_PARAMS = _INPUT_PARAMS | {"seed": SEED}


def boosted_trees(**overrides) -> GBTClassifier:
    """Create the baseline classifier: gradient-boosted trees (GBT) with logistic loss."""
    return GBTClassifier(**_SEEDED_PARAMS | BASELINE_GBT_PARAMS | overrides)


def weighted_trees(
    signal_weight: float = SIGNAL_WEIGHT, **overrides
) -> SignalWeightedClassifier:
    """Create a class-weighted GBT that penalizes false negatives more than false positives."""
    return SignalWeightedClassifier(
        boosted_trees(**WEIGHTED_GBT_PARAMS | overrides), signal_weight
    )


def tuned_trees(**overrides) -> GBTClassifier:
    """Create a deeper GBT with hand-picked settings; see ``tuning`` for hyperparameter search."""
    return boosted_trees(**TUNED_GBT_PARAMS | overrides)


def forest(**overrides) -> RandomForestClassifier:
    """Create a random forest with bootstrap sampling and Gini impurity."""
    return RandomForestClassifier(**_SEEDED_PARAMS | FOREST_PARAMS | overrides)


def logistic(**overrides) -> LogisticRegression:
    """Create an L2-regularised logistic regression with an intercept."""
    return LogisticRegression(**_INPUT_PARAMS | LOGISTIC_PARAMS | overrides)


def network(
    n_features: int = len(FEATURES), hidden: Sequence[int] = HIDDEN_LAYERS, **overrides
) -> MultilayerPerceptronClassifier:
    """Create an MLP with sigmoid hidden layers, a softmax output and the L-BFGS solver."""
    layers = [n_features, *hidden, 2]
    return MultilayerPerceptronClassifier(
        layers=layers, **_SEEDED_PARAMS | NETWORK_PARAMS | overrides
    )


def stack(fold: Column | None = None, folds: int = 3) -> StackingClassifier:
    """Stack a random forest, a GBT and a logistic regression under a GBT meta estimator."""
    base_estimators = {
        "rf_prob": forest(**STACK_FOREST_PARAMS),
        "gbt_prob": boosted_trees(**STACK_GBT_PARAMS),
        "lr_prob": logistic(),
    }
    return StackingClassifier(
        base_estimators, boosted_trees(**STACK_META_GBT_PARAMS), fold, folds
    )


STANDARD_MODELS: dict[str, Callable[[], Estimator]] = {
    "gbt_baseline": boosted_trees,
    "random_forest": forest,
    "stacking_ensemble": stack,
    "neural_network": network,
    "gbt_weighted": weighted_trees,
    "gbt_tuned": tuned_trees,
}


def standard_estimators(*names: str) -> dict[str, Estimator]:
    """Create new estimators for the named standard models, or for all six by default."""
    return {name: STANDARD_MODELS[name]() for name in names or STANDARD_MODELS}
