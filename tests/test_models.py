"""Tests for presets, fitting, stacking and inspection, using small models on synthetic events."""

import threading

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql.functions import col

from beamsift.models import inspection, presets
from beamsift.models.concurrency import PARALLELISM_SETTING, map_concurrently
from beamsift.models.datasets import standard_split
from beamsift.models.scoring import auc_on, predict, with_score
from beamsift.models.store import load_model, save_model
from beamsift.queries import preparation, training
from beamsift.schema import FEATURES, SCALED_VECTOR
from beamsift.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    append_parquet_file,
    event,
    in_train,
    pairwise_auc,
    physical_plan,
)


@pytest.fixture(scope="module")
def split(spark, separable_tables):
    return standard_split(read_table(spark, separable_tables, "collisions"))


def get_param_values(estimator, *names: str) -> tuple:
    return tuple(estimator.getOrDefault(name) for name in names)


def test_preset_hyperparameters(spark):
    gbt_params = (
        "maxIter",
        "maxDepth",
        "stepSize",
        "subsamplingRate",
        "maxBins",
        "seed",
    )
    weighted = presets.weighted_trees()
    stack = presets.stack()
    assert get_param_values(presets.boosted_trees(), *gbt_params) == (
        30,
        5,
        0.1,
        1.0,
        32,
        42,
    )
    assert get_param_values(presets.tuned_trees(), *gbt_params) == (
        50,
        8,
        0.1,
        0.8,
        32,
        42,
    )
    assert get_param_values(weighted.classifier, *gbt_params) == (
        60,
        6,
        0.08,
        0.9,
        32,
        42,
    )
    assert weighted.signal_weight == 2
    assert get_param_values(presets.forest(), "numTrees", "maxDepth", "seed") == (
        100,
        8,
        42,
    )
    assert get_param_values(presets.network(), "layers", "maxIter", "seed") == (
        [32, 64, 32, 2],
        100,
        42,
    )
    assert get_param_values(stack.bases["rf_prob"], "numTrees", "maxDepth") == (50, 6)
    assert get_param_values(stack.bases["gbt_prob"], *gbt_params) == (
        25,
        4,
        0.15,
        1.0,
        32,
        42,
    )
    assert get_param_values(stack.bases["lr_prob"], "maxIter", "regParam") == (
        100,
        0.01,
    )
    assert get_param_values(stack.meta, *gbt_params) == (40, 6, 0.1, 1.0, 32, 42)
    assert presets.tuned_trees(maxDepth=3).getMaxDepth() == 3


@pytest.mark.parametrize("name", [*presets.STANDARD_MODELS, "logistic_regression"])
def test_each_model_scores_held_out_events(
    spark, name, separable_tables, archive_rows, small_models
):
    scores = getattr(training, name)(spark, separable_tables).toPandas()
    labels_by_id = {row["event_id"]: row["label"] for row in archive_rows}
    assert sorted(scores.event_id) == [
        event_id for event_id in labels_by_id if not in_train(event_id)
    ]
    assert scores.label.tolist() == [
        labels_by_id[event_id] for event_id in scores.event_id
    ]
    assert scores.score.between(0, 1).all()
    assert (scores.prediction == (scores.score > 0.5)).all()
    assert pairwise_auc(scores.label, scores.score) > 0.8


def test_all_models_handle_edge_case_events(spark, awkward_tables, small_models):
    scores = training.batch_score(spark, awkward_tables).toPandas()
    pivoted = scores.pivot(index="event_id", columns="model_name", values="score")
    assert set(pivoted.columns) == set(presets.STANDARD_MODELS)
    assert ((pivoted >= 0) & (pivoted <= 1)).all(axis=None)


def test_fit_is_independent_of_test_rows_and_file_layout(
    spark, separable_tables, archive_rows, small_models, tmp_path
):
    train_rows = [row for row in archive_rows if in_train(row["event_id"])]
    control_row, *other_test_rows = (
        row for row in archive_rows if not in_train(row["event_id"])
    )
    modified_rows = [
        row | {"label": 1 - row["label"], "f25": 1e6} for row in other_test_rows[::2]
    ]
    for rows in (
        train_rows[:300:-1],
        [control_row, *modified_rows],
        train_rows[300::-1],
    ):
        append_parquet_file(tmp_path, "collisions", rows)

    before, after = (
        training.batch_score(spark, input_dir)
        .where(col("event_id") == control_row["event_id"])
        .collect()
        for input_dir in (separable_tables, str(tmp_path))
    )
    assert len(before) == 6
    assert_rows_equal(after, before)


def test_permuted_labels_give_chance_level_auc(
    spark, archive_rows, small_models, tmp_path
):
    labels = np.random.default_rng(7).permutation(
        [row["label"] for row in archive_rows]
    )
    append_parquet_file(
        tmp_path,
        "collisions",
        [row | {"label": y} for row, y in zip(archive_rows, labels)],
    )
    scores = training.gbt_baseline(spark, str(tmp_path)).toPandas()
    assert pairwise_auc(scores.label, scores.score) == pytest.approx(0.5, abs=0.15)


def test_fit_accepts_single_class_data(spark, archive_rows, small_models, tmp_path):
    append_parquet_file(
        tmp_path, "collisions", [row | {"label": 0.0} for row in archive_rows[:60]]
    )
    scores = training.batch_score(spark, str(tmp_path)).toPandas()
    assert scores.score.between(0, 0.5).all()


def test_fit_raises_on_empty_input(spark, empty_tables):
    with pytest.raises(ValueError, match="no usable training rows"):
        training.gbt_baseline(spark, empty_tables)


def test_raw_scores_are_margins(split):
    model = presets.logistic(maxIter=5).fit(split.train)
    scores = with_score(with_score(split.test, model), model, "margin", raw=True)
    scores = scores.select("score", "margin").toPandas()
    assert scores.score.tolist() == pytest.approx(
        (1 / (1 + np.exp(-scores.margin))).tolist()
    )


def test_reloaded_stacking_model_gives_same_scores_on_unlabelled_events(
    spark, split, small_models, tmp_path
):
    model = split.with_scaling(presets.stack().fit(split.train))
    save_model(spark, model, str(tmp_path))
    unlabelled_df = split.test.select("event_id", "features")
    reloaded = load_model(spark, str(tmp_path))
    assert_rows_equal(
        predict(unlabelled_df, reloaded, "event_id"),
        predict(unlabelled_df, model, "event_id"),
    )


def test_meta_features_match_base_learner_probabilities(
    spark, split, separable_tables, small_models
):
    meta_features = training.stack_meta_features(spark, separable_tables).toArrow()
    examples_df = split.train.unionByName(split.test)
    for name, learner in presets.stack().bases.items():
        base_scores = predict(examples_df, learner.fit(split.train), "event_id").drop(
            "prediction"
        )
        assert_rows_equal(meta_features.select(["event_id", name]), base_scores)

    expected = [
        (name, split_name, pairwise_auc(group.label, group[name]))
        for split_name, group in meta_features.to_pandas().groupby("split_name")
        for name in presets.stack().bases
    ]
    auc_df = training.stack_base_models(spark, separable_tables)
    assert_rows_equal(auc_df.select("base_learner", "split_name", "auc"), expected)


def test_base_learner_auc_does_not_recompute_scores(
    spark, separable_tables, small_models
):
    assert "UDF" not in physical_plan(
        training.stack_base_models(spark, separable_tables)
    )


def test_out_of_fold_probabilities_have_no_label_leakage(
    spark, separable_tables, archive_rows, small_models, tmp_path
):
    flipped_rows = [
        row | {"label": 1 - row["label"]} if row["event_id"] % 3 == 0 else row
        for row in archive_rows
    ]
    append_parquet_file(tmp_path, "collisions", flipped_rows)
    before, after = (
        training.stacking_out_of_fold(spark, input_dir)
        .toPandas()
        .set_index("event_id")
        .sort_index()
        for input_dir in (separable_tables, str(tmp_path))
    )
    train = before[before.fold.notna()]
    test = before[before.fold.isna()]
    assert train.index.tolist() == [
        event_id for event_id in before.index if in_train(event_id)
    ]
    assert (train.fold == train.index % 3).all() and train.score.isna().all()
    assert pairwise_auc(test.label, test.score) > 0.8

    max_diff = (
        (before - after)[["rf_prob", "gbt_prob", "lr_prob"]]
        .abs()
        .groupby(before.fold)
        .max()
    )
    assert (max_diff.loc[0] < 1e-9).all() and (max_diff.loc[1] > 0.01).all()


def test_feature_importance_ranks_predictive_feature_first(
    spark, separable_tables, small_models
):
    ranking = training.feature_importance(spark, separable_tables).toPandas()
    assert ranking.importance_rank.tolist() == [*range(1, 16)]
    assert ranking.feature[0] == "f25" and ranking.feature.is_unique
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking[ranking.importance == 0].feature.is_monotonic_increasing


def test_permutation_importance_is_high_only_for_predictive_feature(
    spark, separable_tables, small_models
):
    importances = (
        training.permutation_importance(spark, separable_tables)
        .toPandas()
        .set_index("feature")
    )
    assert (
        sorted(importances.index) == sorted(FEATURES)
        and importances.base_auc.nunique() == 1
    )
    assert importances.auc_drop["f25"] > 0.25
    assert importances.auc_drop.drop("f25").abs().max() < 0.05


def test_permuted_column_preserves_values_and_is_uncorrelated(spark):
    permuted = inspection.with_permuted_column(
        spark.range(5000).toDF("event_id"), "event_id"
    ).toPandas()
    assert sorted(permuted.donor) == [*range(5000)]
    assert abs(permuted.donor.corr(permuted.event_id)) < 0.05


def test_odds_ratios_match_l2_regularised_solution(spark, split, separable_tables):
    train_pdf = split.train.select(
        "label", vector_to_array(col(SCALED_VECTOR)).alias("x")
    ).toPandas()
    x = np.column_stack([np.vstack(train_pdf.x), np.ones(len(train_pdf))])
    penalty = np.diag([0.01] * len(FEATURES) + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - train_pdf.label) / len(x) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + penalty, gradient)

    odds_ratios = dict(
        training.logistic_coefficients(spark, separable_tables).collect()
    )
    assert odds_ratios == pytest.approx(
        dict(zip([*FEATURES, "intercept"], np.exp(weights))), rel=1e-4
    )


def test_boosting_curve_matches_models_fitted_with_fewer_trees(
    spark, split, separable_tables, small_models
):
    def compute_log_loss(df, model) -> float:
        scores = predict(df, model, "label").toPandas()
        return -np.log(
            np.where(scores.label == 1, scores.score, 1 - scores.score)
        ).mean()

    expected = []
    for n_trees in (1, 2, 3):
        model = presets.boosted_trees(maxIter=n_trees).fit(split.train)
        losses = compute_log_loss(split.train, model), compute_log_loss(
            split.test, model
        )
        expected.append((n_trees, *losses, auc_on(split.test, model)))
    assert_rows_equal(training.boosting_curve(spark, separable_tables), expected)


def test_map_concurrently_runs_in_parallel_preserves_order_and_propagates_errors(spark):
    barrier = threading.Barrier(3, timeout=30)

    def wait_and_divide(divisor: int) -> int:
        barrier.wait()
        return 6 // divisor

    assert map_concurrently(spark, wait_and_divide, [1, 2, 3]) == [6, 3, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, wait_and_divide, [1, 0, 3])


def test_nested_fits_share_parallelism_limit(split, small_models, setting, monkeypatch):
    setting(PARALLELISM_SETTING, "2")
    original_fit = JavaEstimator._fit
    active_fits = []
    active_counts = []

    def tracked_fit(estimator, dataset):
        active_fits.append(estimator)
        active_counts.append(len(active_fits))
        try:
            return original_fit(estimator, dataset)
        finally:
            active_fits.remove(estimator)

    monkeypatch.setattr(JavaEstimator, "_fit", tracked_fit)
    presets.stack(col("event_id") % 2, folds=2).fit(split.train)
    assert len(active_counts) > 9 and max(active_counts) == 2


def test_extreme_outlier_does_not_corrupt_scaling_or_scores(
    spark, archive_rows, small_models, tmp_path
):
    outlier_id = next(event_id for event_id in range(5000, 6000) if in_train(event_id))
    append_parquet_file(
        tmp_path,
        "collisions",
        [*archive_rows, event(outlier_id, f0=1e200, f2=0.0, f3=1e200)],
    )
    prepared = preparation.prepare_training_set(spark, str(tmp_path)).toPandas()
    scaled = np.vstack(prepared.scaled_features)
    assert np.isfinite(scaled).all()
    assert scaled[prepared.split_name == "train"].std(axis=0, ddof=1) == pytest.approx(
        1
    )
    scores = training.logistic_regression(spark, str(tmp_path)).toPandas()
    assert pairwise_auc(scores.label, scores.score) > 0.8
