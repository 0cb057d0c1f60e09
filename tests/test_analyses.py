"""Check SHAP values, calibration, yields, shifts and weights against their definitions."""

from itertools import combinations
from math import comb, log, sqrt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from beamsift.models import explanation, presets
from beamsift.models.datasets import standard_split
from beamsift.models.scoring import predict
from beamsift.operators import isotonic
from beamsift.operators.features import with_feature_vector
from beamsift.plans.scoring import train_model
from beamsift.queries import evaluation, exploration, lifecycle, training
from beamsift.schema import MEASUREMENTS, SCALED_VECTOR
from beamsift.sources.tables import read_table, table_path
from tests.support import (
    assert_rows_equal,
    data_dir,
    append_parquet_file,
    event,
    make_dataframe,
    in_train,
    pairwise_auc,
)


def expected_output(node, row, known_features) -> float:
    """Return a tree's expected output over the training rows, given only ``known_features``."""
    if node.feature is None:
        return node.value
    if node.feature in known_features:
        next_node = node.left if row[node.feature] <= node.threshold else node.right
        return expected_output(next_node, row, known_features)
    children = (node.left, node.right)
    return (
        sum(
            child.n_rows * expected_output(child, row, known_features)
            for child in children
        )
        / node.n_rows
    )


def get_tree_features(node) -> set:
    if node.feature is None:
        return set()
    return {node.feature, *get_tree_features(node.left), *get_tree_features(node.right)}


def test_contributions_match_shapley_values(spark, separable_tables):
    split = standard_split(read_table(spark, separable_tables, "collisions"))
    model = presets.boosted_trees(maxIter=3, maxDepth=3).fit(split.train)
    explanations = explanation.explain(split, model).toPandas().set_index("event_id")
    log_odds = np.log(explanations.score / (1 - explanations.score))
    assert len(explanations) == 600
    assert (
        np.abs(
            explanations.base_value + explanations.contributions.map(sum) - log_odds
        ).max()
        < 1e-9
    )

    for event_id, row in split.test.select(
        "event_id", vector_to_array(col(SCALED_VECTOR))
    ).take(3):
        shap_values = np.zeros(32)
        for root, weight in zip(
            map(explanation.tree_nodes, model.trees), model.treeWeights
        ):
            features = get_tree_features(root)
            for feature in features:
                for size in range(len(features)):
                    for subset in combinations(features - {feature}, size):
                        gain = expected_output(root, row, {feature, *subset})
                        gain -= expected_output(root, row, subset)
                        shap_values[feature] += (
                            2
                            * weight
                            * gain
                            / len(features)
                            / comb(len(features) - 1, size)
                        )
        assert explanations.contributions[event_id] == pytest.approx(
            shap_values, abs=1e-12
        )


def test_explain_scores_handles_edge_case_events(spark, awkward_tables, small_models):
    explanations = training.explain_scores(spark, awkward_tables).toPandas()
    log_odds = explanations.base_value + explanations.contributions.map(sum)
    assert (1 / (1 + np.exp(-log_odds))).tolist() == pytest.approx(
        explanations.score.tolist()
    )
    assert (
        (explanations.split_name == "train") == explanations.event_id.map(in_train)
    ).all()


def reference_isotonic_fit(
    cum_signal: np.ndarray, cum_count: np.ndarray
) -> list[float]:
    """Fit isotonic regression with the max-min formula, from cumulative sums starting at 0."""

    def min_mean(start: int, end: int) -> float:
        return (
            (cum_signal[end:] - cum_signal[start])
            / (cum_count[end:] - cum_count[start])
        ).min()

    return [
        max(min_mean(start, end) for start in range(end))
        for end in range(1, len(cum_count))
    ]


def test_calibration_matches_reference_isotonic_fit(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(isotonic, "_FAN_IN", 3)
    rng = np.random.default_rng(4)
    scores = rng.random(400)
    labels = (rng.random(400) < scores).astype(float)
    models = {
        "fine": (scores, labels),
        "tied": (scores.round(1), labels),
        "blind": (scores, labels + 2),
    }
    rows = [
        {
            "event_id": event_id,
            "model_name": name,
            "label": label,
            "probability": [1 - score, score],
        }
        for name, columns in models.items()
        for event_id, (score, label) in enumerate(zip(*columns))
    ]
    append_parquet_file(tmp_path, "predictions", rows + rows[:50])
    result = (
        evaluation.recalibrate_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("event_id")
    )

    is_train = np.array([in_train(event_id) for event_id in range(400)])
    for name in ("fine", "tied"):
        counts = (
            pd.Series(labels[is_train])
            .groupby(models[name][0][is_train])
            .agg(["sum", "count"])
        )
        fitted = reference_isotonic_fit(*np.vstack([[0, 0], counts.cumsum()]).T)
        model_result = result[result.model_name == name]
        expected = np.interp(models[name][0], counts.index, fitted)
        assert model_result.calibrated_score.tolist() == pytest.approx(expected)
    assert result[result.model_name == "blind"].calibrated_score.isna().sum() == 400


def test_yields_maximise_the_likelihood(spark, tmp_path):
    # After add-one smoothing over 49 bins, half the signal is in bin 16 and half the background in bin 0.
    archive = [
        event(event_id, float(event_id % 2), f25=float(event_id % 2))
        for event_id in range(94)
    ]
    masses_by_run = {
        1: [1.0, 1.0, 1.0, 0.0],
        2: [1.0],
        None: [0.0, -5.0],
        4: [2.0],
        5: [-999.0, None],
    }
    pairs = [
        (run_id, mass) for run_id, masses in masses_by_run.items() for mass in masses
    ]
    append_parquet_file(tmp_path, "collisions", archive)
    feed = [
        event(event_id, run_id=run_id, f25=mass)
        for event_id, (run_id, mass) in enumerate(pairs)
    ]
    append_parquet_file(tmp_path, "collision_feed", feed * 2)

    def expected_fit(n_peak: int, n_low: int, n_flat: int) -> tuple:
        fraction = (48 * n_peak - n_low) / (47 * (n_peak + n_low))
        log_likelihood_ratio = n_peak * log(1 + 47 * fraction) + n_low * log(
            1 - 47 / 48 * fraction
        )
        return (
            n_peak + n_low + n_flat,
            fraction,
            fraction * (n_peak + n_low + n_flat),
            sqrt(2 * log_likelihood_ratio),
        )

    expected = [
        ("all", None, *expected_fit(4, 3, 1)),
        ("run", 1, *expected_fit(3, 1, 0)),
        ("run", 2, 1, 1, 1, sqrt(2 * log(48))),
        ("run", None, 2, 0, 0, 0),
        ("run", 4, 1, 0, 0, 0),
    ]
    assert_rows_equal(exploration.estimate_signal_yield(spark, str(tmp_path)), expected)


def test_shift_study_matches_scoring_shifted_events(
    spark, archive_rows, small_models, tmp_path
):
    events = [row | {"f5": row["f25"], "f25": 1.0} for row in archive_rows]
    append_parquet_file(tmp_path, "collisions", events)
    report = training.detector_shift_study(spark, str(tmp_path))
    by_variation = {row.variation: row for row in report.collect()}
    model = train_model(
        make_dataframe(spark, "collisions", events), presets.boosted_trees()
    )

    def score_with_jet_scale(factor: float) -> pd.DataFrame:
        test_rows = [row for row in events if not in_train(row["event_id"])]
        rows = [
            row | {pt: row[pt] * factor for pt in ("f5", "f9", "f13", "f17")}
            for row in test_rows
        ]
        vectors = with_feature_vector(make_dataframe(spark, "collisions", rows))
        return predict(vectors, model, "label").toPandas()

    nominal = score_with_jet_scale(1)
    jet_up = score_with_jet_scale(1.05)
    class_counts = jet_up.label.value_counts()
    n_selected = jet_up.groupby("label").prediction.sum()
    n_flipped = (jet_up.prediction != nominal.prediction).sum()
    expected = (
        class_counts[1],
        class_counts[0],
        n_selected[1],
        n_selected[0],
        n_flipped,
        jet_up.score.mean(),
    )
    assert by_variation["jet_up"][1:] == pytest.approx(
        (*expected, pairwise_auc(jet_up.label, jet_up.score))
    )
    assert len(by_variation) == 7 and n_flipped > 0 == by_variation["nominal"].n_flipped


def test_reweighted_archive_matches_feed_distribution(spark):
    tables_dir = data_dir("sf0.01")
    weights = lifecycle.reweight_archive_to_feed(spark, tables_dir).toPandas()
    archive, feed = (
        pd.read_parquet(
            table_path(tables_dir, name), columns=["event_id", *MEASUREMENTS]
        ).fillna(0)
        for name in ("collisions", "collision_feed")
    )
    archive = archive.merge(weights)
    feed = (
        feed[(feed != -999).all(axis=1)].query("f0 >= 0 and f3 >= 0").drop_duplicates()
    )
    assert weights.weight.mean() == pytest.approx(1) and weights.weight.min() > 0
    assert (weights.weight**2).mean() < 2
    for quantity in ("f3", "f5 + f9 + f13 + f17 + f21"):
        cdf_steps = pd.concat(
            [archive.weight / len(archive), pd.Series(-1 / len(feed), feed.index)]
        )
        values = np.concatenate([archive.eval(quantity), feed.eval(quantity)])
        assert cdf_steps.groupby(values).sum().cumsum().abs().max() < 0.03


@pytest.mark.parametrize(
    "query",
    [
        evaluation.recalibrate_scores,
        exploration.estimate_signal_yield,
        lifecycle.reweight_archive_to_feed,
    ],
)
def test_queries_handle_edge_case_and_empty_tables(
    spark, query, awkward_tables, empty_tables
):
    values = query(spark, awkward_tables).toArrow().columns[-1].drop_null().to_numpy()
    assert len(values) and np.isfinite(values).all()
    assert query(spark, empty_tables).count() == 0
