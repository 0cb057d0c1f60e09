"""Quality checks for the full-size standard models on held-out events from the sample tables."""

import pandas as pd
import pytest

from beamsift.queries import training, workflows
from beamsift.sources.tables import table_path
from tests.support import data_dir, pairwise_auc

pytestmark = pytest.mark.slow

MIN_AUC = {
    "gbt_baseline": 0.73,
    "random_forest": 0.73,
    "stacking_ensemble": 0.72,
    "neural_network": 0.67,
    "gbt_weighted": 0.73,
    "gbt_tuned": 0.70,
}

# Label noise limits the achievable AUC, so a higher value would indicate test set leakage.
MAX_EXPECTED_AUC = 0.88


@pytest.fixture(scope="module")
def scores(spark):
    return (
        training.batch_score(spark, data_dir("sf0.01")).toPandas().groupby("model_name")
    )


@pytest.mark.parametrize("name", MIN_AUC)
def test_held_out_auc(scores, name):
    model_scores = scores.get_group(name)
    assert (
        MIN_AUC[name]
        < pairwise_auc(model_scores.label, model_scores.score)
        < MAX_EXPECTED_AUC
    )


def test_signal_weighting_increases_mean_score(scores):
    weighted_scores = scores.get_group("gbt_weighted")
    assert weighted_scores.score.mean() > weighted_scores.label.mean() + 0.03


def test_logistic_regression_held_out_auc(spark):
    scores = training.logistic_regression(spark, data_dir("sf0.01")).toPandas()
    assert 0.66 < pairwise_auc(scores.label, scores.score) < 0.8


def test_feed_auc_against_late_arriving_labels(spark):
    input_dir = data_dir("sf0.01")
    updates = pd.read_parquet(table_path(input_dir, "label_updates")).query(
        "label in (0, 1)"
    )
    first_labels = updates.sort_values("issued_at").drop_duplicates("event_id")
    scores = (
        workflows.score_new_collisions(spark, input_dir)
        .dropna()
        .toPandas()
        .merge(first_labels)
    )
    assert pairwise_auc(scores.label, scores.score) > 0.7
