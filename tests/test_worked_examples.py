"""Test queries on five synthetic events against hand-computed expected values."""

from math import inf, log, nan, sqrt

import numpy as np
import pytest

from beamsift.queries.catalog import QUERIES
from tests.support import (
    assert_rows_equal,
    append_parquet_file,
    event,
    timestamp_at_hour,
    in_train,
    pairwise_wins,
)

# A, B and C are training events and T is a test event. X contains the -999 sentinel value,
# and U is absent from the collisions table.
A, B, C, X, U = [event_id for event_id in range(1, 20) if in_train(event_id)][:5]
T = next(event_id for event_id in range(20, 99) if not in_train(event_id))

EVENTS = [
    event(A, 1.0, run_id=1, f1=1.0, f8=0.5, f25=0.5),
    event(B, 0.0, run_id=1, f1=2.0, f8=0.5, f25=0.53),
    event(C, None, run_id=2, f1=3.0, f25=nan),
    event(T, 1.0, run_id=None, f1=5.0, f25=99.0),
    event(X, 0.0, run_id=2, f1=-999.0, f25=inf),
]


def prediction(
    model_name: str, event_id: int, label, score, raw=None, hours: float = 0
) -> dict:
    return {
        "event_id": event_id,
        "model_name": model_name,
        "scored_at": timestamp_at_hour(hours),
        "label": label,
        "probability": [0.0, score],
        "raw_prediction": [0.0] if raw is None else [0.0, raw],
    }


PREDICTIONS = [
    *[prediction("boost_base", A, 1.0, 0.75, raw=1.0)] * 2,
    prediction("boost_base", B, 0.0, 0.5, raw=2.0),
    prediction("boost_base", C, 0.0, 0.25, raw=0.0, hours=24),
    prediction("boost_base", T, 1.0, 0.25, raw=nan, hours=24),
    prediction("forest_base", A, 1.0, 0.0),
    prediction("forest_base", B, 1.0, 1.0),
    prediction("forest_base", C, None, 0.5),
    prediction("forest_base", U, 0.0, 1.5),
    *(
        prediction("linear_base", event_id, label, 0.6)
        for event_id, label in [(A, 1.0), (B, 0.0), (C, 2.0)]
    ),
]

CSV_LINES = ["label,f0", "1, -2 ,NaN", " ", "0,1e3,nan"]

BOOST_BASE_FILTER = "model_name = 'boost_base'"
FOREST_BASE_FILTER = "model_name = 'forest_base'"

# Query name -> (filter condition, expected rows).
EXPECTED = {
    "infer_csv_types": (
        "column_name IN ('label', 'f0', 'f1', 'f2')",
        [
            ("label", 2, 0, 0, 0, "integer"),
            ("f0", 1, 1, 0, 0, "double"),
            ("f1", 0, 1, 0, 1, "string"),
            ("f2", 0, 0, 2, 0, "string"),
        ],
    ),
    "export_collision_files": (
        "f1 IN (3, -999)",
        [(None, 1, 3, *[1] * 23, nan, 1, 1), (0, 1, -999, *[1] * 23, inf, 1, 1)],
    ),
    "class_weights": ("true", [(A, 1, 2), (B, 0, 1), (C, 0, 1)]),
    "scaler_statistics": (
        "feature IN ('f1', 'ht')",
        [("f1", 1, 2, 1, 3, None), ("ht", 29, 5, 0, 0, None)],
    ),
    "scale_meta_features": (
        "true",
        [(A, "train", 1, 0, 3, 0), (B, "train", 0, 2, 2, 0), (C, "train", 0, 1, 1, 0)],
    ),
    "column_profile": (
        "column_name IN ('label', 'f1')",
        [
            ("label", 1, 0, 0, 0, 4, 0.5, sqrt(1 / 3), 0, 1),
            ("f1", 0, 0, 0, 1, 4, 2.75, sqrt(8.75 / 3), 1, 5),
        ],
    ),
    "run_quality_report": (
        "true",
        [
            (1, "spring", 2, 0, 0, 0, 0.5),
            (2, None, 2, 1, 1, 1, 0),
            (3, "idle", 0, 0, 0, 0, None),
            (None, None, 1, 0, 0, 0, 1),
        ],
    ),
    "feature_histograms": (
        "feature = 'f25'",
        [("f25", 4, 1, 1, 0.5, 1), ("f25", 80, 1, 0, 0.5, 0)],
    ),
    "feature_separation": (
        "feature IN ('f25', 'n_bjets')",
        [("f25", 49.75, 0.265, 0.75, 0.75), ("n_bjets", 3.5, 3.5, 0.5, 0.5)],
    ),
    "positive_score": (
        f"event_id IN ({B}, {U})",
        [
            (B, "boost_base", 0.5, 2, 0),
            (B, "forest_base", 1, None, 1),
            (B, "linear_base", 0.6, None, 1),
            (U, "forest_base", 1.5, None, 1),
        ],
    ),
    "auc_raw_vs_probability": ("true", [("boost_base", 4, 1, 0.5)]),
    "auc_by_run": (
        BOOST_BASE_FILTER,
        [
            ("boost_base", 1, 2, 1, 1),
            ("boost_base", 2, 0, 1, None),
            ("boost_base", None, 1, 0, None),
        ],
    ),
    "auc_by_bjet_count": (
        BOOST_BASE_FILTER,
        [("boost_base", 3, 2, 1, 1), ("boost_base", 4, 1, 1, 0.5)],
    ),
    "weighted_log_loss": (
        f"NOT {BOOST_BASE_FILTER}",
        [
            ("forest_base", 2, 7.5 * log(10), 7.5 * log(10)),
            ("linear_base", 2, -log(0.6 * 0.4) / 2, -log(0.6 * 0.6 * 0.4) / 3),
        ],
    ),
    "score_calibration": (
        f"{FOREST_BASE_FILTER} OR bin_no = 4",
        [
            ("boost_base", 4, 1, 1, 0.25, 0.5),
            ("forest_base", 0, 1, 0, 0, 1),
            ("forest_base", 15, 1, 0, 1, 1),
        ],
    ),
    "confusion_matrix": (
        BOOST_BASE_FILTER,
        [("boost_base", 2, 0, 1, 2, 0.8, 1, 2 / 3)],
    ),
    "selected_mass_spectrum": (
        BOOST_BASE_FILTER,
        [("boost_base", 8, 1, 1, 1, 0), ("boost_base", 48, 1, 0, 0, 0)],
    ),
    "leaderboard": (
        "true",
        [
            ("boost_base", 0.75, 1, 0),
            ("linear_base", 0.5, 2, -0.25),
            ("forest_base", None, 3, None),
        ],
    ),
    "model_agreement": (
        "true",
        [
            ("boost_base", "forest_base", 3, -0.5, 2 / 3),
            ("boost_base", "linear_base", 3, None, 2 / 3),
            ("forest_base", "linear_base", 3, None, 2 / 3),
        ],
    ),
    "prediction_audit": (
        "true",
        [
            ("boost_base", True, 5, 4, 0, 0, 0, 0),
            ("forest_base", False, 4, 4, 1, 1, 1, 1),
            ("linear_base", False, 3, 3, 0, 0, 0, 1),
            ("unused", True, 0, 0, 0, 0, 0, 4),
        ],
    ),
    "stream_label_join": ("true", [(1, U, 7, 1, 0), (2, U, 7, 0, 48 * 3600)]),
    "stream_daily_auc": (
        BOOST_BASE_FILTER,
        [
            ("boost_base", timestamp_at_hour(0).date(), 2, 1, 1),
            ("boost_base", timestamp_at_hour(24).date(), 1, 1, 0.5),
        ],
    ),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    feed_event = event(
        U,
        run_id=7,
        recorded_at=timestamp_at_hour(0),
        sent_at=timestamp_at_hour(1),
        f1=None,
        f8=0.5,
    )
    updates = [
        (1, U, 0, 1.0),
        (2, U, 48, 0.0),
        (3, U, 48.1, 1.0),
        (4, U, -1, 1.0),
        (5, U, 1, 2.0),
    ]
    rows_by_table = {
        "collisions": EVENTS,
        "predictions": PREDICTIONS,
        "collision_feed": [
            feed_event,
            feed_event,
            event(X, sent_at=timestamp_at_hour(1), f0=-1.0),
        ],
        "label_updates": [
            {
                "update_id": update_id,
                "event_id": event_id,
                "issued_at": timestamp_at_hour(hours),
                "label": label,
            }
            for update_id, event_id, hours, label in updates * 2
        ],
        "collision_lines": [{"line_text": text} for text in CSV_LINES],
        "production_runs": [
            {"run_id": 1, "campaign": "spring"},
            {"run_id": 3, "campaign": "idle"},
        ],
        "model_catalog": [{"model_name": "boost_base"}, {"model_name": "unused"}],
    }
    tables_dir = tmp_path_factory.mktemp("worked")
    for table, rows in rows_by_table.items():
        append_parquet_file(tables_dir, table, rows)
    return str(tables_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_values(spark, tables, name):
    condition, expected_rows = EXPECTED[name]
    assert_rows_equal(QUERIES[name](spark, tables).filter(condition), expected_rows)


def test_feed_event_is_scaled_with_training_set_statistics(spark, tables):
    ((event_id, scaled_features),) = QUERIES["stream_prepare_feed"](
        spark, tables
    ).collect()
    assert event_id == U
    assert [scaled_features[index] for index in (0, 1, 8, 31)] == pytest.approx(
        [0, -2, *[-sqrt(1 / 3)] * 2]
    )


def test_daily_auc_approximation_error_is_limited_to_near_tied_scores(spark, tmp_path):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 600).astype(float)
    scores = 0.5 + 0.01 * rng.normal(labels)
    rows = [
        prediction("crowded", event_id, *pair)
        for event_id, pair in enumerate(zip(labels, scores))
    ]
    append_parquet_file(tmp_path, "predictions", rows)

    wins = pairwise_wins(labels, scores)
    is_near_tie = np.abs(scores[labels == 1, None] - scores[labels == 0]) <= 0.001
    min_auc, max_auc = (
        np.where(is_near_tie, bound_fn(wins, 0.5), wins).mean()
        for bound_fn in (np.minimum, np.maximum)
    )
    assert (
        min_auc
        <= QUERIES["stream_daily_auc"](spark, str(tmp_path)).first().auc
        <= max_auc
        < min_auc + 0.03
    )
