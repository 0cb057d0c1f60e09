"""Tests for model comparison, resumable runs and scoring workflows, using small models."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator

from beamsift.models import presets
from beamsift.models.scoring import predict
from beamsift.operators.features import with_feature_vector
from beamsift.plans.resumable import ResumableComparison
from beamsift.plans.scoring import train_model
from beamsift.queries import workflows
from beamsift.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    csv_line,
    read_csv_lines,
    append_parquet_file,
    event,
    make_dataframe,
    in_train,
)

pytestmark = pytest.mark.usefixtures("small_models")


class FailingEstimator(Estimator):
    def _fit(self, dataset):
        raise InterruptedError("this estimator was asked to fit")


@pytest.fixture(scope="module")
def landed(tmp_path_factory, archive_rows) -> str:
    """Directory holding the synthetic archive as CSV lines, followed by three invalid lines."""
    csv_texts = [
        *map(csv_line, [*archive_rows, event(0, f1=-999.0), event(0, label=2.0)]),
        " ",
    ]
    landing_dir = tmp_path_factory.mktemp("landed")
    lines = [
        {"line_id": line_id, "line_text": text}
        for line_id, text in enumerate(csv_texts, start=1)
    ]
    append_parquet_file(landing_dir, "collision_lines", lines)
    return str(landing_dir)


def test_full_comparison_writes_consistent_outputs(
    spark, landed, archive_rows, tmp_path
):
    ranking = workflows.compare_all_models(spark, landed, str(tmp_path)).toPandas()
    n_train = sum(in_train(row["event_id"]) for row in archive_rows)
    assert ranking.auc_rank.tolist() == [1, 2, 3, 4, 5, 6]
    assert ranking.auc.is_monotonic_decreasing and ranking.auc.min() > 0.8
    assert {*zip(ranking.train_rows, ranking.test_rows)} == {(n_train, 600 - n_train)}
    ensembles = ranking.model_name[ranking.tag == "ensembles"]
    assert set(ensembles) == {"GBT_Baseline", "Random_Forest", "Stacking_Ensemble"}

    expected_lines = [
        f"{row.model_name},{row.auc},{row.tag}" for row in ranking.itertuples()
    ]
    assert read_csv_lines(tmp_path / "results") == ["Model,AUC,Tag", *expected_lines]

    curves = pd.read_parquet(tmp_path / "roc_points").sort_values(["fp", "tp"])
    aucs = [
        (name, np.trapezoid(curve.tpr, curve.fpr))
        for name, curve in curves.groupby("model_name")
    ]
    assert_rows_equal(aucs, zip(ranking.model_name, ranking.auc))

    importances = read_csv_lines(tmp_path / "feature_importances")
    assert len(importances) == 16 and importances[1].startswith("1,f25,")
    counts = [line.split(",") for line in read_csv_lines(tmp_path / "row_counts")[1:4]]
    assert [(stage, n_rows, n_columns) for stage, n_rows, _, n_columns in counts] == [
        ("loaded", "602", "29"),
        ("cleaned", "601", "29"),
        ("usable", "600", "33"),
    ]

    workflows.compare_advanced_models(spark, landed, str(tmp_path))
    assert pd.read_parquet(tmp_path / "roc_points").empty
    assert read_csv_lines(tmp_path / "feature_importances") == importances[:1]


def test_subset_comparison_overwrites_previous_results(spark, landed, tmp_path):
    suites = {
        workflows.compare_ensemble_models: {
            "GBT_Baseline",
            "Random_Forest",
            "Stacking_Ensemble",
        },
        workflows.compare_advanced_models: {
            "Neural_Network",
            "GBT_Physics_Informed_Loss",
            "GBT_Bayesian_Optimized",
        },
    }
    for compare, expected_names in suites.items():
        result = compare(spark, landed, str(tmp_path))
        assert result.columns == ["model_name", "train_rows", "test_rows", "auc"]
        header, *lines = read_csv_lines(tmp_path / "results")
        assert (
            header == "Model,AUC"
            and {line.split(",")[0] for line in lines} == expected_names
        )


def test_resume_fits_only_missing_models(spark, separable_tables, tmp_path):
    results = workflows.resume_model_comparison(
        spark, separable_tables, str(tmp_path)
    ).collect()
    attempts = {row.model_name: row.attempt for row in results}
    assert attempts == {"gbt_baseline": 1, "random_forest": 1, "stacking_ensemble": 2}
    assert all(row.auc > 0.8 for row in results)

    events = read_table(spark, separable_tables, "collisions")
    third_run = ResumableComparison(spark, str(tmp_path))
    assert_rows_equal(
        third_run.attempt(events, dict.fromkeys(attempts, FailingEstimator())), results
    )


def test_partial_output_is_treated_as_missing(spark, separable_tables, tmp_path):
    # Simulate the partial output left by a run that was killed mid-write.
    for output in ("prepared", "results", "models/second"):
        (tmp_path / output / "v000001").mkdir(parents=True)
        (tmp_path / output / "v000001" / "part-0.parquet").write_text("cut off")
    events = read_table(spark, separable_tables, "collisions")
    comparison = ResumableComparison(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        comparison.attempt(
            events, {"first": presets.logistic(), "second": FailingEstimator()}
        )
    (first,) = comparison.results().collect()

    estimators = {"first": FailingEstimator(), "second": presets.logistic()}
    results = comparison.attempt(events.limit(0), estimators)
    assert_rows_equal(
        results, [first, ("second", 2, first.train_rows, first.test_rows, first.auc)]
    )


def test_saved_model_is_not_refitted_when_result_is_missing(
    spark, separable_tables, tmp_path
):
    events = read_table(spark, separable_tables, "collisions")
    comparison = ResumableComparison(spark, str(tmp_path))
    results = comparison.attempt(events, {"linear": presets.logistic()}).collect()
    (tmp_path / "results" / "v000001" / "_COMPLETE").unlink()
    assert comparison.results().isEmpty()
    assert_rows_equal(
        comparison.attempt(events, {"linear": FailingEstimator()}), results
    )


def test_scoring_deduplicates_events_and_records_rejection_reasons(
    spark, archive_rows, tmp_path
):
    valid_rows = [event(1, f25=1.9), event(2, f25=0.1), event(3, f25=0.0)]
    invalid_rows = [event(4, f7=-999.0), event(5, f7=inf), event(6, f3=-1.0)]
    append_parquet_file(tmp_path, "collisions", archive_rows)
    append_parquet_file(
        tmp_path,
        "collision_feed",
        [*valid_rows[:2], event(3, f25=nan), *invalid_rows] * 2,
    )
    result = workflows.score_new_collisions(spark, str(tmp_path), str(tmp_path / "out"))

    model = train_model(
        read_table(spark, str(tmp_path), "collisions"), presets.boosted_trees()
    )
    scores = predict(
        with_feature_vector(make_dataframe(spark, "collision_feed", valid_rows)),
        model,
        "event_id",
    )
    scored_rows = [
        (event_id, "scored", *outputs) for event_id, *outputs in scores.collect()
    ]
    assert [row[-1] for row in scored_rows] == [1, 0, 0]
    assert_rows_equal(
        result,
        [*scored_rows, *((event_id, "rejected", None, None) for event_id in (4, 5, 6))],
    )

    rejected = pd.read_parquet(
        tmp_path / "out" / "scores" / "v000001" / "status=rejected"
    )
    reasons = rejected.sort_values("event_id").reason
    assert reasons.tolist() == ["sentinel", "infinite", "negative_magnitude"]
