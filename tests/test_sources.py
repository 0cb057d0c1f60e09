"""Tests for event files, results files, versioned outputs and the checkpoint directory."""

import gzip
from math import nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from beamsift.schema import event_schema
from beamsift.sources import files
from beamsift.sources.event_files import parse_line, read_events, read_lines
from beamsift.sources.results import read_results, write_results
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.versions import VersionStore
from beamsift.sources.workspace import get_checkpoint_dir
from tests.support import assert_rows_equal, read_csv_lines

# Synthetic CSV lines, most of them deliberately malformed, mapped to their expected parsed rows.
EXPECTED_ROWS_BY_LINE = {
    "1.0e+00,2,3": (1, 2, 3),
    "1,x,3": (1, None, 3),
    "1,2": (1, 2, None),
    "1,2,3,4": (1, 2, 3),
    "a,b,c": (None, None, None),
    "0, -.5 ,NaN": (0, -0.5, nan),
    "0,nan,": (0, None, None),
    "-NaN,+NaN,\x012": (None, None, None),
}


def test_read_events_maps_columns_by_position(spark, tmp_path):
    (tmp_path / "events.csv").write_text("\n\n".join(EXPECTED_ROWS_BY_LINE))
    assert_rows_equal(
        read_events(spark, str(tmp_path), event_schema(2)),
        EXPECTED_ROWS_BY_LINE.values(),
    )


def test_read_events_can_skip_header(spark, tmp_path):
    (tmp_path / "events.csv").write_text("label,f0,f1\n1,2,3\n")
    assert_rows_equal(
        read_events(spark, str(tmp_path), event_schema(2), header=True), [(1, 2, 3)]
    )


def test_parse_line_matches_file_reader(spark):
    lines_df = create_small_dataframe(
        spark, [(text,) for text in EXPECTED_ROWS_BY_LINE], "text string"
    )
    parsed_df = lines_df.select(parse_line(col("text"), event_schema(2)).alias("event"))
    assert_rows_equal(parsed_df.select("event.*"), EXPECTED_ROWS_BY_LINE.values())


def test_line_numbers_and_ids_are_independent_of_partitioning(spark, tmp_path, setting):
    lines = [
        f"{number},{'7' * (number % 40)}" if number % 9 else ""
        for number in range(1, 401)
    ]
    content = "".join(f"{text}\n" for text in lines).encode()
    file_names = ["plain.csv", "a+b (1) 5%.csv", "packed.csv.gz"]
    for name in file_names:
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )

    baseline = read_lines(spark, str(tmp_path), root=str(tmp_path)).toArrow()
    expected = [
        (name, *line) for name in file_names for line in enumerate(lines, start=1)
    ]
    assert_rows_equal(baseline.drop_columns("line_id"), expected)
    assert len(baseline["line_id"].unique()) == len(expected)

    setting("spark.sql.files.maxPartitionBytes", "1000")
    assert_rows_equal(read_lines(spark, str(tmp_path), root=str(tmp_path)), baseline)


def test_files_with_same_basename_are_distinct_regardless_of_path_format(
    spark, tmp_path
):
    for day in ("d 1", "d2"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "events.csv").write_text("1\n2\n")
    lines = read_lines(spark, f"{tmp_path}/*").collect()
    assert len({line.line_id for line in lines}) == 4
    assert_rows_equal(read_lines(spark, f"file://{tmp_path}/*/events.csv"), lines)

    root = files.get_base_folder(spark, f"{tmp_path}/d*/events.csv")
    file_names_df = (
        read_lines(spark, f"{tmp_path}/*", root=root).select("file_name").distinct()
    )
    assert_rows_equal(file_names_df, [("d 1/events.csv",), ("d2/events.csv",)])


def test_read_lines_rejects_unknown_line_format(spark, tmp_path):
    with pytest.raises(ValueError, match="line_format"):
        read_lines(spark, str(tmp_path), "json")


def test_write_results_sorts_by_auc_descending_and_overwrites_previous_results(
    spark, tmp_path
):
    path = str(tmp_path / "results")
    schema = "model_name string, auc double, tag string"
    rows = [("none", None, None), ("good", 0.75, "a,b"), ("best", 0.875, "x")]
    write_results(create_small_dataframe(spark, rows, schema), path)
    assert read_csv_lines(path) == [
        "Model,AUC,Tag",
        "best,0.875,x",
        'good,0.75,"a,b"',
        "none,,",
    ]

    write_results(
        create_small_dataframe(spark, [("new", 0.5, None)], schema).drop("tag"), path
    )
    assert read_csv_lines(path) == ["Model,AUC", "new,0.5"]
    assert_rows_equal(read_results(spark, path, tagged=False), [("new", 0.5)])


def test_write_results_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    results_df = create_small_dataframe(
        spark, [("model", 0.5)], "model_name string, auc double"
    )
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_results(results_df, str(path))
    assert notes_path.read_text() == "keep"


def test_version_is_visible_only_after_commit(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.current()
    with store.new() as first_version:
        assert store.latest() is None
    with pytest.raises(InterruptedError), store.new() as aborted_version:
        Path(aborted_version).mkdir()
        raise InterruptedError
    assert store.current() == first_version

    with store.new() as third_version:
        assert third_version not in (first_version, aborted_version)
    assert store.current() == third_version


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_checkpoint_dir(session) == session.sparkContext.folder == "hdfs:///shared"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))
