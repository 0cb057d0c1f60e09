"""End-to-end tests for each CLI command, from argument parsing to written output."""

import pandas as pd
import pytest

from beamsift import cli
from beamsift.plans.ingest import read_loaded_events
from beamsift.sources.tables import SCHEMAS, table_path
from tests.support import csv_line, read_csv_lines, event

pytestmark = pytest.mark.usefixtures("spark", "small_models")


@pytest.fixture
def run(tmp_path, awkward_tables, archive_rows, capsys):
    """Run a command with ``{out}``, ``{csv}`` and table placeholders expanded; return its stdout."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = map(csv_line, [*archive_rows, event(0, f9=-999.0)])
    (landing_dir / "events.csv").write_text("\n".join(lines))
    paths = {table: table_path(awkward_tables, table) for table in SCHEMAS}
    paths |= {"out": tmp_path, "csv": landing_dir, "tables": awkward_tables}

    def run_command(line: str) -> str:
        cli.main([arg.format(**paths) for arg in line.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("options", "stage"),
    [("--cleaning impute", "usable,601,"), ("--max-rows 200", "loaded,200,")],
)
def test_compare(run, tmp_path, options, stage):
    assert "Neural_Network" in run(
        "compare {csv} {out}/findings --suite advanced " + options
    )
    assert len(read_csv_lines(tmp_path / "findings" / "results")) == 4
    assert any(
        line.startswith(stage)
        for line in read_csv_lines(tmp_path / "findings" / "row_counts")
    )


def test_compare_ranks_by_raw_score_and_reports_gap_to_baseline(run, tmp_path):
    assert "gap_to_baseline" in run("compare {csv} {out}/findings --rank-by raw")
    thresholds = pd.read_parquet(tmp_path / "findings" / "roc_points").threshold
    assert thresholds.min() < 0 and thresholds.max() > 1


def test_batch_and_streaming_ingest_match(spark, run, tmp_path):
    assert "events.csv" in run("ingest {csv} {out}/batch --root {csv}")
    run("stream-ingest {csv} {out}/stream")
    loaded = read_loaded_events(spark, str(tmp_path / "batch")).toPandas()
    assert sorted(pd.read_parquet(tmp_path / "stream" / "table").line_id) == sorted(
        loaded.line_id
    )
    assert len(loaded) == 600


def test_archive_workflow_end_to_end(run):
    assert "inserted" in run(
        "merge-feed {collision_feed} {out}/archive --origin {collisions}"
    )
    assert "invalid_label" in run("apply-labels {label_updates} {out}/archive")
    assert "inserted" not in run("merge-feed {collision_feed} {out}/archive")
    assert "v000001" in run("retire {out}/archive --keep 1")
    assert "challenger" in run("retrain {collisions} {out}/archive {out}/registry")
    run("serve {out}/registry 1")
    assert "scored" in run("score {collision_feed} {out}/registry {out}/scores")


def test_batch_and_streaming_scores_match(run, tmp_path):
    run("train {collisions} {out}/model --kind random_forest")
    assert "rejected" in run("score {collision_feed} {out}/model {out}/batch")
    run("stream-score {collision_feed} {out}/model {out}/stream")
    batch = pd.read_parquet(tmp_path / "batch" / "v000001" / "status=scored")
    stream = pd.read_parquet(tmp_path / "stream" / "table")
    assert dict(zip(stream.event_id, stream.score)) == dict(
        zip(batch.event_id, batch.score)
    )


def test_resume_saves_models_usable_for_scoring(run):
    assert "gbt_tuned" not in run(
        "resume {collisions} {out}/trial --models gbt_baseline gbt_tuned --max-models 1"
    )
    assert "scored" in run(
        "score {collision_feed} {out}/trial/models/gbt_baseline {out}/scores"
    )
    tables = "{collisions} {collision_feed} {label_updates}"
    options = " {out}/ranks --rank-by probability"
    assert "auc_raw" in run("validate {out}/trial/models " + tables + options)


def test_stream_prepare_reuses_saved_scaler(run, tmp_path):
    assert "train" in run("prepare {collisions} {out}/prepared")
    run("stream-prepare {collision_feed} {out}/prepared {out}/stream")
    assert set(
        pd.read_parquet(tmp_path / "stream" / "table").scaled_features.map(len)
    ) == {32}


@pytest.mark.parametrize(
    ("line", "column"),
    [
        ("stream-labels {collision_feed} {label_updates} {out}/stream", "wait_seconds"),
        ("stream-quality {collision_feed} {out}/stream", "n_late"),
        ("stream-auc {predictions} {out}/stream", "auc"),
    ],
)
def test_monitoring_streams(run, tmp_path, line, column):
    run(line)
    assert pd.read_parquet(tmp_path / "stream" / "table")[column].max() > 0


def test_publish(run, tmp_path):
    assert "boost_base" in run("publish {predictions} {model_catalog} {out}/results")
    assert read_csv_lines(tmp_path / "results")[0] == "Model,AUC,Tag"


def test_query(run, tmp_path):
    assert "usable" in run("query row_counts {tables} --save {out}/counts")
    assert len(pd.read_parquet(tmp_path / "counts")) == 5


@pytest.mark.parametrize(
    "line", ["", "query nothing {tables}", "--conf bare ingest {csv} {out}"]
)
def test_invalid_arguments_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
