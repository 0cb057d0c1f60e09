"""Test that streams match batch results in any arrival order, across restarts and batch replays."""

import os
import random
import re
from pathlib import Path

import pytest

from beamsift.queries import streams, workflows
from beamsift.sources.tables import stream_with_schema, stream_table, table_path
from beamsift.streaming import ledger as ledger_module
from beamsift.streaming.ingest import ingest_landing_folder
from beamsift.streaming.labels import match_labels
from beamsift.streaming.ledger import EventStateStore
from beamsift.streaming.monitors import daily_auc, hourly_quality
from tests.awkward import make_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    csv_line,
    append_parquet_file,
    event,
    make_dataframe,
    timestamp_at_hour,
    physical_plan,
    make_separable_events,
    shuffled_rows,
)

INPUT_TABLES = {
    "stream_ingest_lines": ["collision_lines"],
    "stream_prepare_feed": ["collision_feed"],
    "stream_hourly_quality": ["collision_feed"],
    "stream_label_join": ["collision_feed", "label_updates"],
    "stream_daily_auc": ["predictions"],
}


def split_into_batches(table: str, num_batches: int) -> list[list[dict]]:
    rows = make_edge_case_rows()[table]
    random.Random(9).shuffle(rows)
    return [rows[index::num_batches] for index in range(num_batches)]


def simulate_crash_before_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit so the stream replays that batch on restart."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", INPUT_TABLES)
def test_restarts_do_not_lose_or_duplicate_rows(spark, name, tmp_path, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    tables_dir = str(tmp_path / "tables")
    output_dir = tmp_path / "output"
    append_parquet_file(tables_dir, "collisions", make_edge_case_rows()["collisions"])
    for batch_index in range(3):
        if batch_index:
            simulate_crash_before_last_commit(output_dir)
        for table in INPUT_TABLES[name]:
            append_parquet_file(
                tables_dir, table, split_into_batches(table, 3)[batch_index]
            )
        result_df = getattr(streams, name)(spark, tables_dir, str(output_dir))
    assert_matches_sql(result_df, getattr(streams, f"{name.upper()}_SQL"), tables_dir)


def test_stream_scoring_reuses_initial_model_after_restart(
    spark, archive_rows, small_models, tmp_path
):
    stream_dir, batch_dir, output_dir = (
        tmp_path / name for name in ("live", "settled", "output")
    )
    first_batch, second_batch = split_into_batches("collision_feed", 2)
    for tables_dir, feed_rows in (
        (stream_dir, first_batch),
        (batch_dir, first_batch + second_batch),
    ):
        append_parquet_file(tables_dir, "collisions", archive_rows)
        append_parquet_file(tables_dir, "collision_feed", feed_rows)
    streams.stream_score_feed(spark, str(stream_dir), str(output_dir))

    simulate_crash_before_last_commit(output_dir)
    append_parquet_file(
        stream_dir, "collisions", make_separable_events(200, seed=10, first_id=5000)
    )
    append_parquet_file(stream_dir, "collision_feed", second_batch)
    streamed_df = streams.stream_score_feed(spark, str(stream_dir), str(output_dir))

    batch_df = workflows.score_new_collisions(spark, str(batch_dir)).filter(
        "status = 'scored'"
    )
    assert_rows_equal(streamed_df.drop("run_id"), batch_df.drop("status"))
    run_id_by_event = {
        row["event_id"]: row["run_id"] for row in first_batch + second_batch
    }
    assert all(
        row.run_id == run_id_by_event[row.event_id] for row in streamed_df.collect()
    )


def test_landing_files_are_ingested_once_regardless_of_modification_time(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()

    def run_ingest():
        ingested_df = ingest_landing_folder(
            spark, str(landing_dir), str(output_dir)
        ).catch_up()
        return ingested_df.select("file_name", "line_no", "f0")

    assert run_ingest().isEmpty()
    lines = [csv_line(event(0, f0=value)) for value in (2.0, -999.0, None)]
    (landing_dir / "a.csv").write_text("\n".join(lines))
    run_ingest()
    simulate_crash_before_last_commit(output_dir)
    (landing_dir / "b.csv").write_text("\n" + lines[0])
    os.utime(landing_dir / "b.csv", (10**9, 10**9))
    assert_rows_equal(run_ingest(), [("a.csv", 1, 2), ("a.csv", 3, 0), ("b.csv", 2, 2)])


def test_running_stream_counts_very_late_events_and_drops_duplicates(spark, tmp_path):
    def send_event(event_id: int, recorded_hour: float, sent_hour: float) -> None:
        timestamps = {
            "recorded_at": timestamp_at_hour(recorded_hour),
            "sent_at": timestamp_at_hour(sent_hour),
        }
        append_parquet_file(
            tmp_path,
            "collision_feed",
            [event(event_id, f3=float(event_id), **timestamps)],
        )

    for delivery in ((1, 0.5, 0.6), (2, 900, 900), (3, 0.2, 901), (1, 0.5, 0.6)):
        send_event(*delivery)
    path = table_path(str(tmp_path), "collision_feed")
    feed_df = stream_with_schema(spark, path, "collision_feed", bytes_per_trigger=1)
    job = hourly_quality(feed_df, str(tmp_path / "output"))
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 4
    finally:
        query.stop()
    hourly_df = job.table().select("hour_start", "n_events", "n_late", "mean_met")
    assert_rows_equal(
        hourly_df, [(timestamp_at_hour(0), 2, 1, 2), (timestamp_at_hour(900), 1, 0, 2)]
    )


def test_state_store_lookup_pushes_down_id_range_filters(spark, tmp_path):
    def make_ids_df(*event_ids: int):
        return make_dataframe(spark, "collision_feed", map(event, event_ids)).select(
            "event_id"
        )

    state_store = EventStateStore(str(tmp_path))
    for _ in range(2):
        state_store.record(make_ids_df(0, 1, 2, 3), batch_id=0)
    batch_df = make_ids_df(0, 3, 4, 4)
    matched_df = state_store.matching(batch_df, 1, batch_df)
    assert re.search(
        r"PushedFilters: \[.*LessThanOrEqual\(event_id,0\)", physical_plan(matched_df)
    )
    assert_rows_equal(matched_df, [(0,), (3,)])
    with state_store.first_deliveries(batch_df, batch_id=1) as new_events_df:
        assert_rows_equal(new_events_df, [(4,)])


def test_log_compaction_merges_partial_aggregates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger_module, "MERGE_FAN_IN", 2)
    for rows in split_into_batches("predictions", 5):
        append_parquet_file(tmp_path, "predictions", rows)
    path = table_path(str(tmp_path), "predictions")
    output_dir = tmp_path / "output"
    result_df = daily_auc(
        stream_with_schema(spark, path, "predictions", 1), str(output_dir)
    ).catch_up()
    assert_matches_sql(result_df, streams.STREAM_DAILY_AUC_SQL, str(tmp_path))
    assert sorted(path.name[:3] for path in (output_dir / "partials").iterdir()) == [
        "0-3",
        "4-4",
    ]


def test_label_join_shuffle_per_batch_stays_bounded_as_state_grows(
    spark, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables_dir = str(tmp_path / "tables")
    output_dir = tmp_path / "output"

    def get_event_ids(day: int) -> list[int]:
        """Return the day's 96 new event IDs plus 4 spread across the historical ID range."""
        return [*range(10_000 + 96 * day, 10_096 + 96 * day), *range(day, 4000, 1000)]

    def append_daily_batch(day: int) -> None:
        def get_event_time(event_id: int):
            return timestamp_at_hour((event_id - 10_000) / 4)

        append_parquet_file(
            tables_dir,
            "collision_feed",
            [event(key, recorded_at=get_event_time(key)) for key in get_event_ids(day)],
        )
        labelled_ids = [
            *get_event_ids(day // 2)[::3],
            *get_event_ids(day)[1::3],
            *get_event_ids(day + 1)[2::3],
        ]
        updates = [
            event(key, update_id=key, issued_at=get_event_time(key))
            for key in labelled_ids
        ]
        append_parquet_file(tables_dir, "label_updates", updates)

    append_daily_batch(0)
    job = match_labels(
        stream_table(spark, tables_dir, "collision_feed"),
        stream_table(spark, tables_dir, "label_updates"),
        str(output_dir),
    )
    shuffle_counts_by_day = {}
    for day in range(20):
        if day:
            append_daily_batch(day)
        with shuffled_rows(spark, tmp_path) as shuffle_counts_by_day[day]:
            result_df = job.catch_up()

    assert_matches_sql(result_df, streams.STREAM_LABEL_JOIN_SQL, tables_dir)
    assert sum(shuffle_counts_by_day[19]) < 1.2 * sum(shuffle_counts_by_day[3])
    for name in ("events", "updates"):
        assert len([*(output_dir / name).glob("*/*.parquet")]) == 5
