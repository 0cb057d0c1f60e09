"""Tests for the jobs that write events: output, idempotency and failure recovery."""

from datetime import date
from math import nan
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit, raise_error

from beamsift.operators.features import with_feature_vector
from beamsift.plans.archive import Archive
from beamsift.plans.history import ArchiveHistory
from beamsift.plans.ingest import (
    ingest_files,
    read_loaded_events,
    read_quarantined_lines,
)
from beamsift.plans.training_set import load_scaler, store_training_set
from beamsift.schema import SCALED_VECTOR
from beamsift.sources import ranged
from beamsift.sources.tables import read_table, table_path
from tests.support import (
    assert_rows_equal,
    csv_line,
    append_parquet_file,
    event,
    make_dataframe,
    timestamp_at_hour,
    shuffled_rows,
)


def test_reingesting_file_overwrites_only_its_rows(spark, tmp_path):
    table_dir = str(tmp_path / "table")

    def write_and_ingest(name: str, *lines: str):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return ingest_files(spark, str(tmp_path / name), table_dir, root=str(tmp_path))

    def read_ingested():
        return read_loaded_events(spark, table_dir).select(
            "file_name", "line_no", "label", "f0"
        )

    # Synthetic files; the first includes a blank line, a malformed line and a sentinel value.
    valid_line = csv_line(event(0, f0=2.0))
    missing_values_line = csv_line(event(0, label=None, f0=nan))
    sentinel_line = csv_line(event(0, f4=-999.0))
    assert_rows_equal(
        write_and_ingest(
            "a.csv", valid_line, "", "1;2", sentinel_line, missing_values_line
        ),
        [("a.csv", 5, 1, 1, 1, 2, 1)],
    )
    assert_rows_equal(
        write_and_ingest("b.csv", valid_line), [("b.csv", 1, 0, 0, 0, 1, 1)]
    )
    assert_rows_equal(
        read_ingested(), [("a.csv", 1, 1, 2), ("a.csv", 5, 0, 0), ("b.csv", 1, 1, 2)]
    )
    assert_rows_equal(
        read_quarantined_lines(spark, table_dir).drop("line_id"),
        [("a.csv", 3, "1;2", "malformed"), ("a.csv", 4, sentinel_line, "sentinel")],
    )

    write_and_ingest("a.csv", missing_values_line)
    assert_rows_equal(read_ingested(), [("a.csv", 1, 0, 0), ("b.csv", 1, 1, 2)])
    assert read_quarantined_lines(spark, table_dir).isEmpty()

    assert_rows_equal(write_and_ingest("a.csv"), [("a.csv", 0, 0, 0, 0, 0, 0)])
    assert_rows_equal(read_ingested(), [("b.csv", 1, 1, 2)])


def test_ingest_preserves_same_named_files_and_previous_loads(spark, tmp_path):
    table_dir = tmp_path / "table"
    for day, n_files in ("d1", 12), ("d2 +é", 1):
        (tmp_path / day).mkdir()
        for number in range(n_files):
            (tmp_path / day / f"events{number}.csv").write_text(csv_line(event(0)))
        file_stats = ingest_files(spark, str(tmp_path / day), str(table_dir))
    assert file_stats.count() == 1 and all(
        "/v000002/" in uri for uri in file_stats.inputFiles()
    )
    assert sum(path.is_dir() for path in table_dir.rglob("*")) == 6
    assert (
        read_loaded_events(spark, str(table_dir)).select("line_id").distinct().count()
        == 13
    )


@pytest.fixture
def archive(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "collisions",
        [event(1, 1.0), event(2, 0.0, f0=5.0), event(3, 1.0, f0=nan)],
    )
    return Archive(
        spark, str(tmp_path / "archive"), table_path(str(tmp_path), "collisions")
    )


def read_archive_events(archive: Archive):
    return archive.events().select("event_id", "label", "f0")


def test_merge_feed_is_idempotent(spark, archive):
    feed = make_dataframe(
        spark, "collision_feed", [event(2, f0=None), event(4, f0=7.0), event(4, f0=7.0)]
    )
    for _ in range(2):
        archive.merge_feed(feed)
        assert_rows_equal(
            read_archive_events(archive),
            [(1, 1, 1), (2, 0, None), (3, 1, nan), (4, None, 7)],
        )


def test_failed_merge_leaves_archive_unchanged(spark, archive):
    archive.merge_feed(make_dataframe(spark, "collision_feed", [event(4)]))
    rows_before = read_archive_events(archive).collect()
    feed = make_dataframe(spark, "collision_feed", [event(5)]).repartition(2)
    with pytest.raises(PySparkException, match="stopped"):
        archive.merge_feed(
            feed.withColumn("f0", raise_error(lit("stopped")).cast("double"))
        )
    assert_rows_equal(read_archive_events(archive), rows_before)

    archive.merge_feed(feed)
    assert_rows_equal(read_archive_events(archive), [*rows_before, (5, None, 1)])


def test_apply_labels_is_idempotent_and_rejects_invalid_updates(spark, archive):
    fields = ("update_id", "event_id", "issued_at", "label")
    rows = [
        (10, 1, timestamp_at_hour(2), 1.0),
        (11, 1, timestamp_at_hour(2), 0.0),
        (12, 1, timestamp_at_hour(1), 1.0),
        (13, 1, timestamp_at_hour(3), nan),
        (14, 2, timestamp_at_hour(1), None),
        (15, 9, timestamp_at_hour(1), 1.0),
    ]
    updates = make_dataframe(
        spark, "label_updates", [dict(zip(fields, row)) for row in rows * 2]
    )
    for _ in range(2):
        _, rejected = archive.apply_labels(updates)
        assert_rows_equal(
            read_archive_events(archive), [(1, 0, 1), (2, None, 5), (3, 1, nan)]
        )
        reasons = rejected.select("update_id", "rejection")
        assert_rows_equal(reasons, [(13, "invalid_label"), (15, "unknown_event")])


def test_small_update_rewrites_only_affected_files_and_old_versions_expire(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(ranged, "FILE_ROWS", 100)
    append_parquet_file(
        tmp_path, "collisions", [event(i * 7 % 1000) for i in range(1000)]
    )
    paths = str(tmp_path / "archive"), table_path(str(tmp_path), "collisions")
    archive = Archive(spark, *paths)
    archive.merge_feed(make_dataframe(spark, "collision_feed", [event(0, f0=2.0)]))
    files_before = set(archive.events().inputFiles())

    correction = {
        "update_id": 1,
        "event_id": 500,
        "issued_at": timestamp_at_hour(0),
        "label": 0.0,
    }
    with shuffled_rows(spark, tmp_path) as shuffle_row_counts:
        merged = archive.merge_feed(
            make_dataframe(spark, "collision_feed", [event(500, f0=3.0)])
        )
        relabelled, _ = archive.apply_labels(
            make_dataframe(spark, "label_updates", [correction])
        )
    assert (
        len(files_before) == 11
        and len(files_before - set(archive.events().inputFiles())) == 1
    )
    assert max(shuffle_row_counts) < 120
    assert dict(merged.groupBy("outcome").count().collect()) == {
        "kept": 999,
        "updated": 1,
    }
    assert dict(relabelled.groupBy("n_updates").count().collect()) == {0: 999, 1: 1}

    assert archive.retire(keep=2) == []
    assert (
        sum(not Path(uri.removeprefix("file:")).exists() for uri in files_before) == 1
    )
    (unreferenced_uri,) = Archive(spark, *paths).retire(keep=1)
    assert Path(unreferenced_uri.removeprefix("file:")).exists()
    with pytest.raises(FileNotFoundError):
        archive.events(version=1)
    assert archive.events(version=0).count() == archive.events().count() == 1000
    assert_rows_equal(
        read_archive_events(archive).filter("f0 > 1"), [(0, 1, 2), (500, 0, 3)]
    )


def test_history_keeps_daily_snapshots_and_defers_labels_until_event_arrives(
    spark, tmp_path
):
    append_parquet_file(tmp_path, "collisions", [event(1, 1.0), event(2, nan, f0=nan)])
    history = ArchiveHistory(
        spark, str(tmp_path / "days"), table_path(str(tmp_path), "collisions")
    )
    feed_rows = [
        event(2, f0=nan, sent_at=timestamp_at_hour(1)),
        event(1, f0=None, sent_at=timestamp_at_hour(24)),
    ]
    feed = make_dataframe(
        spark,
        "collision_feed",
        [*feed_rows, *[event(3, sent_at=timestamp_at_hour(47))] * 2],
    )
    fields = ("update_id", "event_id", "issued_at", "label")
    update_rows = [
        (1, 3, timestamp_at_hour(0), 0.0),
        (2, 2, timestamp_at_hour(23), None),
        (3, 1, timestamp_at_hour(50), 2.0),
    ]
    updates = make_dataframe(
        spark, "label_updates", [dict(zip(fields, row)) for row in update_rows]
    )
    day1, day2, day3 = (date(2025, 3, day) for day in (9, 10, 11))

    history.add_day(day1, feed, updates)
    with pytest.raises(PySparkException, match="stopped"):
        error_col = raise_error(lit("stopped")).cast("double")
        history.add_day(day2, feed.withColumn("f0", error_col), updates)
    history.add_days(feed, updates)
    history.add_days(feed, updates)

    def read_snapshot(day: date):
        return history.events(day).select("event_id", "label", "f0")

    assert_rows_equal(read_snapshot(date(2025, 1, 1)), [(1, 1, 1), (2, nan, nan)])
    assert_rows_equal(read_snapshot(day1), [(1, 1, 1), (2, None, nan)])
    history.retire(keep=2)
    with pytest.raises(FileNotFoundError):
        read_snapshot(day1)
    assert_rows_equal(read_snapshot(day2), [(1, 1, None), (2, None, nan), (3, 0, 1)])
    expected_versions = [
        (0, None, 2, 1, 0, 0, 0, 0),
        (1, day1, 2, 1, 0, 0, 0, 1),
        (2, day2, 3, 1, 1, 1, 1, 0),
        (3, day3, 3, 1, 1, 0, 0, 0),
    ]
    assert_rows_equal(history.summary(), expected_versions)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_history_stores_daily_deltas_and_retire_deletes_superseded_rows(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("beamsift.sources.patched.BROADCAST_ROWS", broadcast_rows)
    append_parquet_file(
        tmp_path, "collisions", [event(event_id, 1.0) for event_id in range(1000)]
    )
    history = ArchiveHistory(
        spark, str(tmp_path / "days"), table_path(str(tmp_path), "collisions")
    )
    label_changes = [
        (0, 0, 0.0),
        (0, 999, 0.0),
        (1, 0, None),
        (1, 998, 0.0),
        (2, 998, None),
    ]
    updates = [
        {
            "update_id": update_id,
            "event_id": event_id,
            "issued_at": timestamp_at_hour(24 * day),
            "label": label,
        }
        for update_id, (day, event_id, label) in enumerate(label_changes)
    ]
    history.add_days(
        make_dataframe(spark, "collision_feed", []),
        make_dataframe(spark, "label_updates", updates),
    )

    for n_versions, n_stored in ((3, 5), (2, 5), (1, 4)):
        assert history.retire(n_versions) == []
        parquet_paths = map(str, (tmp_path / "days").rglob("*.parquet"))
        assert spark.read.parquet(*parquet_paths).count() == n_stored
        labels = history.events().select("event_id", "label")
        updated_labels = {0: None, 998: None, 999: 0.0}
        assert_rows_equal(
            labels,
            [(event_id, updated_labels.get(event_id, 1.0)) for event_id in range(1000)],
        )


def test_saved_scaler_reproduces_saved_training_set(spark, separable_tables, tmp_path):
    events = read_table(spark, separable_tables, "collisions")
    training_set = store_training_set(events, str(tmp_path))
    scaled = load_scaler(spark, str(tmp_path)).transform(with_feature_vector(events))
    assert_rows_equal(
        scaled.select("event_id", vector_to_array(col(SCALED_VECTOR))),
        training_set.select("event_id", SCALED_VECTOR),
    )
