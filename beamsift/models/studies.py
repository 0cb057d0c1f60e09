"""Experiments that refit a classifier under varied conditions.

A study's variants are filters on one materialized ``build_examples`` table and are fitted
concurrently. Only a few metrics per variant are collected to the driver. ``make_estimator`` returns
a new, unfitted estimator.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from beamsift.functions.scores import is_background, is_signal
from beamsift.functions.splits import TRAIN_SHARE, hash_fold, hash_limit
from beamsift.models.concurrency import map_concurrently, fit_throttled
from beamsift.models.datasets import SPLIT_HASH, Split, train_vectors, in_hash_fraction
from beamsift.models.presets import boosted_trees, weighted_trees
from beamsift.models.scoring import compute_auc, auc_on, predict, with_score
from beamsift.operators import sampling
from beamsift.operators.cleaning import (
    POLICIES,
    drop_incomplete,
    apply_cleaning_policy,
    usable_events,
)
from beamsift.operators.features import with_feature_vector
from beamsift.operators.roc import roc_auc
from beamsift.schema import (
    EVENT_ID,
    FEATURES,
    LABEL,
    LOW_LEVEL,
    MASSES,
    MEASUREMENTS,
    SCALED_VECTOR,
    SCORE,
    VECTOR,
)
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.workspace import materialize

Learner = Callable[[], Estimator]

FEATURE_GROUPS = {
    "low_level": LOW_LEVEL,
    "high_level": MASSES,
    "measured": MEASUREMENTS,
    "all": FEATURES,
}

# These split hash limits select 1/16, 1/8, 1/4 and 1/2 of the events, then the full training set.
LEARNING_CURVE_LIMITS = ("1", "2", "4", "8", hash_limit(TRAIN_SHARE))

_FOLD = "_fold"
_IN_TEST = "_in_test"
_RESULT_SCHEMA = "train_rows long, test_rows long, auc double"


def _fit_and_evaluate(
    split: Split, estimator: Estimator
) -> tuple[int, int, float | None]:
    """Fit once and return the train count, test count and test AUC (None without training rows)."""
    n_train = split.train.count()
    auc = auc_on(split.test, fit_throttled(estimator, split.train)) if n_train else None
    return n_train, split.test.count(), auc


def cross_validate(
    df: DataFrame,
    make_estimator: Learner = boosted_trees,
    n_folds: int = 5,
    key: str = EVENT_ID,
    fold_column: str | None = None,
) -> DataFrame:
    """Compute the AUC on each fold, fitting the scaler and model on the other folds.

    Every pass of every fit filters by fold, so the rows are first materialized with their
    ``hash_fold``. If a column already holds it, pass that as ``fold_column`` to avoid the copy.
    """
    if fold_column is None:
        df, fold_column = (
            materialize(df.withColumn(_FOLD, hash_fold(key, n_folds))),
            _FOLD,
        )

    def evaluate(fold: int) -> tuple:
        return fold, *_fit_and_evaluate(
            Split.of(df, col(fold_column) != fold), make_estimator()
        )

    spark = df.sparkSession
    return create_small_dataframe(
        spark,
        map_concurrently(spark, evaluate, range(n_folds)),
        f"fold long, {_RESULT_SCHEMA}",
    )


def compute_learning_curve(
    df: DataFrame,
    make_estimator: Learner = boosted_trees,
    limits: Sequence[str] = LEARNING_CURVE_LIMITS,
) -> DataFrame:
    """Compute train and test AUC for nested training subsets, using the same test set for all.

    One scan counts all subsets, and one scan per model scores both its training and test rows.
    """
    if max(limits) > hash_limit(TRAIN_SHARE):
        raise ValueError(f"the hash limit {max(limits)!r} would train on test rows")
    in_test = ~in_hash_fraction()
    train_filters = {limit: col(SPLIT_HASH) < limit for limit in limits}
    n_test, *subset_counts = df.agg(
        *map(count_if, [in_test, *train_filters.values()])
    ).first()
    train_counts = dict(zip(train_filters, subset_counts, strict=True))

    def evaluate(limit: str) -> tuple:
        if not train_counts[limit]:
            return limit, 0, n_test, None, None
        eval_df = df.filter(train_filters[limit] | in_test).withColumn(
            _IN_TEST, in_test
        )
        split = Split.scaled(df.filter(train_filters[limit]), eval_df)
        model = fit_throttled(make_estimator(), split.train, train_counts[limit])
        scored_df = materialize(
            with_score(split.test, model).select(_IN_TEST, LABEL, SCORE)
        )
        aucs = dict(roc_auc(scored_df, by=[_IN_TEST]).select(_IN_TEST, "auc").collect())
        return limit, train_counts[limit], n_test, aucs.get(False), aucs.get(True)

    spark = df.sparkSession
    schema = "hash_limit string, train_rows long, test_rows long, train_auc double, test_auc double"
    return create_small_dataframe(
        spark, map_concurrently(spark, evaluate, limits), schema
    )


def compare_feature_groups(
    split: Split,
    make_estimator: Learner = boosted_trees,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
) -> DataFrame:
    """Fit a model on each feature group alone and report its test AUC."""

    def evaluate(group: str) -> tuple:
        indices = [FEATURES.index(name) for name in groups[group]]
        slicer = VectorSlicer(
            inputCol="all_features", outputCol=SCALED_VECTOR, indices=indices
        )
        train_df, test_df = (
            slicer.transform(df.withColumnRenamed(SCALED_VECTOR, "all_features"))
            for df in (split.train, split.test)
        )
        return (
            group,
            len(indices),
            *_fit_and_evaluate(
                Split(train_df, test_df, split.scaler), make_estimator()
            ),
        )

    spark = split.train.sparkSession
    schema = f"feature_group string, n_features long, {_RESULT_SCHEMA}"
    return create_small_dataframe(
        spark, map_concurrently(spark, evaluate, groups), schema
    )


def sweep_signal_weight(
    split: Split,
    make_estimator: Callable[[int], Estimator] = weighted_trees,
    weights: Sequence[int] = (1, 2, 4),
) -> DataFrame:
    """Fit with each signal weight; report unweighted test AUC, and TPR and FPR at threshold 0.5."""

    def evaluate(weight: int) -> tuple:
        model = fit_throttled(make_estimator(weight), split.train)
        scored_df = materialize(predict(split.test, model, LABEL))
        prediction = col("prediction")
        metrics_df = scored_df.agg(
            count("*"),
            avg(when(is_signal(), prediction)),
            avg(when(is_background(), prediction)),
        )
        n_test, tpr, fpr = metrics_df.first()
        return weight, n_test, compute_auc(scored_df), tpr, fpr

    spark = split.train.sparkSession
    schema = "signal_weight long, test_rows long, auc double, tpr double, fpr double"
    return create_small_dataframe(
        spark, map_concurrently(spark, evaluate, weights), schema
    )


def compare_cleaning_policies(
    events_df: DataFrame, make_estimator: Learner = boosted_trees, key: str = EVENT_ID
) -> DataFrame:
    """Train once after the standard cleaning and once after mean imputation of raw events.

    Both models are tested on the same events: the usable test events with no missing values, which
    neither policy alters.
    """
    _, test_df = sampling.split(events_df, key)
    complete_df = with_feature_vector(usable_events(drop_incomplete(test_df)))
    common_test_df = materialize(complete_df.select(LABEL, VECTOR))

    def evaluate(policy: str) -> tuple:
        split = Split.scaled(
            train_vectors(apply_cleaning_policy(events_df, policy, key), key),
            common_test_df,
        )
        return policy, *_fit_and_evaluate(split, make_estimator())

    spark = events_df.sparkSession
    return create_small_dataframe(
        spark,
        map_concurrently(spark, evaluate, POLICIES),
        f"policy string, {_RESULT_SCHEMA}",
    )
