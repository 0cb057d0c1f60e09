"""Choose between MLlib's built-in training and block-based training by dataset size.

MLlib's trees cache several objects per row, on the order of a hundred bytes, and slow down sharply
once those exceed memory. A binned block uses at most one byte per value. Both paths use the same
algorithm and parameters, but the trees sample with different random number generators, and the
block-based network multiplies in single precision.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from beamsift.models.ensembles import binning, fit_boosted, fit_forest
from beamsift.models.network import fit_network
from beamsift.models.trees import MAX_BINS

# Spark config key for the row count above which block-based training is used. On fewer rows, job
# startup dominates the runtime, and MLlib's jobs need no Python worker.
LARGE_FIT_SETTING = "spark.beamsift.largeFitRows"
DEFAULT_LARGE_FIT_ROWS = 100_000

_SUPPORTED_TREE_PARAMS = {
    "maxDepth": range(1, 11),
    "maxBins": range(2, MAX_BINS + 1),
    "minInfoGain": [0],
    "minInstancesPerNode": [1],
    "minWeightFractionPerNode": [0],
}
_SUPPORTED_GBT_PARAMS = _SUPPORTED_TREE_PARAMS | {
    "featureSubsetStrategy": ["all"],
    "validationIndicatorCol": [],
}
_SUPPORTED_FOREST_PARAMS = _SUPPORTED_TREE_PARAMS | {
    "featureSubsetStrategy": ["auto", "sqrt", "all"],
    "impurity": ["gini"],
}

# Maps each estimator class to its block-based fit function and supported parameter values.
_BLOCK_FITS = {
    GBTClassifier: (fit_boosted, _SUPPORTED_GBT_PARAMS),
    RandomForestClassifier: (fit_forest, _SUPPORTED_FOREST_PARAMS),
    MultilayerPerceptronClassifier: (fit_network, {"solver": ["l-bfgs"]}),
}


def _get_block_fit(estimator: Estimator, df: DataFrame) -> Callable | None:
    """Return the estimator's block-based fit function, or None if it does not apply.

    Block-based training requires supported parameters, numeric features and label metadata that
    declares two classes.
    """
    if type(estimator) not in _BLOCK_FITS:
        return None
    fit_fn, supported = _BLOCK_FITS[type(estimator)]
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    if any(params[name] not in supported[name] for name in supported.keys() & params):
        return None
    label_metadata, feature_metadata = (
        df.schema[params[name]].metadata.get("ml_attr", {})
        for name in ("labelCol", "featuresCol")
    )
    all_numeric = feature_metadata.get("attrs", {}).keys() <= {"numeric"}
    return fit_fn if all_numeric and label_metadata.get("num_vals") == 2 else None


def _is_large(df: DataFrame, n_rows: int) -> bool:
    return n_rows > int(
        df.sparkSession.conf.get(LARGE_FIT_SETTING, str(DEFAULT_LARGE_FIT_ROWS))
    )


def can_boost_together(
    estimators: Sequence[Estimator], df: DataFrame, n_rows: int
) -> bool:
    """Return whether all estimators would be boosted on the same blocks and can share passes."""
    if not _is_large(df, n_rows):
        return False
    all_boosted = all(
        _get_block_fit(estimator, df) is fit_boosted for estimator in estimators
    )
    return all_boosted and len({*map(binning, estimators)}) == 1


def fit_by_size(
    estimator: Estimator, df: DataFrame, n_rows: int | None = None
) -> Model:
    """Fit an MLlib estimator on all rows, using blocks for large inputs where supported."""
    if fit_fn := _get_block_fit(estimator, df):
        n_rows = df.count() if n_rows is None else n_rows
        if _is_large(df, n_rows):
            return fit_fn(estimator, df, n_rows)
    return estimator.fit(df)
