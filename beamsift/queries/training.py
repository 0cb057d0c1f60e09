"""Queries that fit the standard models on the archive's training set and inspect them."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from beamsift.models import explanation, inspection, meta_features, presets, systematics
from beamsift.models.datasets import Split, standard_split
from beamsift.models.scoring import fit_model, fit_models, predict, predict_all
from beamsift.operators import sampling
from beamsift.operators.cleaning import usable_events
from beamsift.operators.roc import roc_auc
from beamsift.plans.scoring import train_model
from beamsift.schema import EVENT_COLUMNS, EVENT_ID, LABEL, MODEL_NAME, SCORE
from beamsift.sources.tables import read_table
from beamsift.sources.workspace import materialize_as_parquet

STACK_FOLDS = 3


def _read_split(spark: SparkSession, data_dir: str) -> Split:
    return standard_split(read_table(spark, data_dir, "collisions"))


def _score_test_set(
    spark: SparkSession, data_dir: str, estimator: Estimator
) -> DataFrame:
    split = _read_split(spark, data_dir)
    return predict(split.test, fit_model(split.train, estimator), EVENT_ID, LABEL)


def gbt_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the baseline gradient-boosted trees (GBT) model."""
    return _score_test_set(spark, data_dir, presets.boosted_trees())


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the random forest."""
    return _score_test_set(spark, data_dir, presets.forest())


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with regularised logistic regression."""
    return _score_test_set(spark, data_dir, presets.logistic())


def neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the multilayer perceptron."""
    return _score_test_set(spark, data_dir, presets.network())


def gbt_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a GBT model trained with a signal class weight of 2."""
    return _score_test_set(spark, data_dir, presets.weighted_trees())


def gbt_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the deeper, hand-tuned GBT model."""
    return _score_test_set(spark, data_dir, presets.tuned_trees())


def stacking_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a GBT meta-learner trained on three base learners' probabilities."""
    return _score_test_set(spark, data_dir, presets.stack())


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with all six standard models and return the scores in long format."""
    split = _read_split(spark, data_dir)
    models = fit_models(split.train, presets.standard_estimators())
    scores = predict_all(split.test, models, EVENT_ID, LABEL)
    return scores.select(EVENT_ID, MODEL_NAME, LABEL, SCORE, "prediction")


def stack_meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stacking base learner's signal probability for every usable event."""
    return meta_features.base_probabilities(
        _read_split(spark, data_dir), presets.stack()
    )


def stack_base_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each base learner's train and test AUC to assess overfitting."""
    probabilities = materialize_as_parquet(
        stack_meta_features(spark, data_dir).drop(EVENT_ID)
    )
    scores = probabilities.unpivot(["split_name", LABEL], None, "base_learner", SCORE)
    return roc_auc(scores, ["base_learner", "split_name"])


def stacking_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the meta-learner on out-of-fold probabilities; return base and meta-learner scores."""
    stack = presets.stack(pmod(EVENT_ID, lit(STACK_FOLDS)), STACK_FOLDS)
    return meta_features.out_of_fold_table(_read_split(spark, data_dir), stack)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline GBT model's top 15 features by importance."""
    model = fit_model(_read_split(spark, data_dir).train, presets.boosted_trees())
    return inspection.top_features(spark, model)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to convergence and return each standardised feature's odds ratio."""
    estimator = presets.logistic(maxIter=1000, tol=1e-10)
    return inspection.odds_ratios(
        spark, fit_model(_read_split(spark, data_dir).train, estimator)
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report baseline train and test metrics per boosting iteration to show where they plateau."""
    split = _read_split(spark, data_dir)
    return inspection.boosting_progress(
        split, fit_model(split.train, presets.boosted_trees())
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the neural network's test AUC when each feature is permuted."""
    split = _read_split(spark, data_dir)
    return inspection.permutation_drops(
        split.test, fit_model(split.train, presets.network())
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values for the baseline model's score on each event."""
    split = _read_split(spark, data_dir)
    return explanation.explain(split, fit_model(split.train, presets.boosted_trees()))


def detector_shift_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of a 5% momentum scale shift on the baseline's selection and AUC."""
    events = read_table(spark, data_dir, "collisions")
    test = usable_events(sampling.split(events)[1].select(*EVENT_COLUMNS))
    return systematics.shift_study(test, train_model(events, presets.boosted_trees()))
