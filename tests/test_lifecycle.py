"""Tests for validating stored models and promoting retrained ones, using small models."""

import pytest

from beamsift.models.datasets import labelled_vectors
from beamsift.models.scoring import auc_on, predict
from beamsift.plans import validation
from beamsift.plans.promotion import ModelRegistry
from beamsift.queries import lifecycle
from beamsift.sources.versions import VersionStore
from tests.support import (
    assert_rows_equal,
    read_csv_lines,
    append_parquet_file,
    make_dataframe,
    timestamp_at_hour,
    in_train,
    make_separable_events,
)

pytestmark = pytest.mark.usefixtures("small_models")

NEW_EVENTS = make_separable_events(500, seed=2, first_id=5000)


def write_tables(tables_dir, archive_rows: list[dict]) -> str:
    """Write the archive, a feed with a duplicate and an already archived event, and label updates."""
    feed_rows = [*NEW_EVENTS, NEW_EVENTS[0], archive_rows[0]]
    updates = [
        row | {"update_id": row["event_id"], "issued_at": timestamp_at_hour(0)}
        for row in feed_rows
    ]
    label_retraction = {
        "update_id": 0,
        "event_id": 5000,
        "issued_at": timestamp_at_hour(1),
        "label": None,
    }
    append_parquet_file(tables_dir, "collisions", archive_rows)
    append_parquet_file(tables_dir, "collision_feed", feed_rows)
    append_parquet_file(tables_dir, "label_updates", [*updates, label_retraction])
    return str(tables_dir)


def test_stored_models_are_ranked_on_test_set_and_new_events(
    spark, archive_rows, tmp_path
):
    tables_dir = write_tables(tmp_path, archive_rows)
    output = tmp_path / "out"
    report = lifecycle.validate_stored_models(spark, tables_dir, str(output)).toPandas()
    expected_sizes = {
        "test": sum(not in_train(row["event_id"]) for row in archive_rows),
        "feed": 499,
    }
    for name, size in expected_sizes.items():
        ranking = (
            report[report.set_name == name]
            .sort_values("auc_rank")
            .set_index("model_name")
        )
        assert (
            ranking.auc_rank.tolist() == [1, 2, 3, 4, 5, 6]
            and ranking.auc_raw.is_monotonic_decreasing
        )
        assert (
            set(ranking.n_signal + ranking.n_background) == {size}
            and ranking.auc_probability.min() > 0.8
        )
        assert ranking.gap_to_baseline.equals(
            ranking.auc_raw - ranking.auc_raw["gbt_baseline"]
        )
        assert (ranking.auc_raw - ranking.auc_probability).drop(
            "neural_network"
        ).abs().max() < 1e-4
        header, *lines = read_csv_lines(output / "rankings" / name)
        assert header == "Model,AUC,Gap" and [line.split(",")[0] for line in lines] == [
            *ranking.index
        ]

    models = validation.load_models(spark, str(output / "models"), ["neural_network"])
    new_examples = labelled_vectors(make_dataframe(spark, "collisions", NEW_EVENTS[1:]))
    assert ranking.auc_probability["neural_network"] == pytest.approx(
        auc_on(new_examples, *models.values())
    )


def test_better_challenger_is_promoted_once_and_can_be_rolled_back(
    spark, archive_rows, tmp_path
):
    tables_dir = write_tables(tmp_path, archive_rows[:12])
    output = str(tmp_path / "out")
    champion, challenger = report = lifecycle.retrain_and_promote(
        spark, tables_dir, output
    ).collect()
    merged_rows = [*archive_rows[:12], *NEW_EVENTS[1:]]
    test_labels = [row["label"] for row in merged_rows if not in_train(row["event_id"])]
    assert champion[1:4] == (
        sum(map(in_train, range(1, 13))),
        len(test_labels),
        sum(test_labels),
    )
    assert challenger[1:4] == (
        len(merged_rows) - len(test_labels),
        len(test_labels),
        sum(test_labels),
    )
    assert (
        challenger.auc > champion.auc
        and challenger.is_serving
        and not champion.is_serving
    )

    registry = ModelRegistry(spark, f"{output}/registry")
    assert_rows_equal(lifecycle.retrain_and_promote(spark, tables_dir, output), report)
    assert [metadata["auc"] for metadata in registry.notes().values()] == [
        champion.auc,
        challenger.auc,
    ]
    assert registry.serving() == VersionStore(spark, f"{output}/archive").latest() == 2

    events = labelled_vectors(make_dataframe(spark, "collisions", NEW_EVENTS[:20]))
    v1_predictions = predict(events, registry.load(1), "event_id").collect()
    registry.serve(1)
    with pytest.raises(FileNotFoundError):
        registry.serve(3)
    # Simulate the incomplete version directory left by a promotion killed mid-write.
    (tmp_path / "out" / "registry" / "serving" / "v000009").mkdir()
    assert_rows_equal(predict(events, registry.load(), "event_id"), v1_predictions)
