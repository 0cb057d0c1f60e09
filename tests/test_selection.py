"""Tests for tie handling in score cuts and candidate selection."""

import numpy as np
import pytest

from beamsift.operators import selection
from beamsift.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, event, make_dataframe

SCORED_SCHEMA = "label double, score double"


@pytest.mark.parametrize("k", [1, 5])
def test_top_candidates_returns_top_k_distinct_events(spark, k, as_on_a_cluster):
    random_scores = np.random.default_rng(11).random(300)
    scores_by_model = {
        "spread": random_scores,
        "tied": random_scores.round(),
        "short": random_scores[:3],
    }
    rows = [
        (name, event_id, score)
        for name, scores in scores_by_model.items()
        for event_id, score in enumerate(scores)
    ]
    duplicates = [("spread", int(random_scores.argmax()), random_scores.max())] * 200
    scored_df = create_small_dataframe(
        spark, rows + duplicates, "model_name string, event_id long, score double"
    )
    events = make_dataframe(
        spark,
        "collisions",
        [event(event_id, run_id=-event_id) for event_id in range(0, 300, 2)],
    )

    expected = [
        (name, rank, event_id, None if event_id % 2 else -event_id)
        for name, scores in scores_by_model.items()
        for rank, event_id in enumerate(np.argsort(-scores, kind="stable")[:k], start=1)
    ]
    candidates = selection.top_candidates(scored_df, events, k)
    assert_rows_equal(
        candidates.select("model_name", "candidate_rank", "event_id", "run_id"),
        expected,
    )


def test_most_significant_cut_breaks_ties_by_highest_threshold(spark):
    scored_df = create_small_dataframe(
        spark, [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.5), (0, 0.1)], SCORED_SCHEMA
    )
    assert_rows_equal(
        selection.most_significant_cut(scored_df, by=()), [(0.9, 1, 0, 1.0)]
    )


def test_working_points_do_not_split_tied_scores(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.6), (0, 0.6), (1, 0.6), (0, 0.2)]
    points = selection.working_points(
        create_small_dataframe(spark, rows, SCORED_SCHEMA), by=(), rejections=(2, 5)
    )
    assert_rows_equal(points, [(2, 0.7, 2, 1, 2 / 3, 0.25), (5, None, 0, 0, 0, 0)])
