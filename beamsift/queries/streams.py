"""Streaming jobs that process all available data in the standard tables, then stop.

Rerunning a job with the same ``output`` processes only the files added since its last run.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from beamsift.models.presets import boosted_trees
from beamsift.plans.scoring import train_model
from beamsift.plans.training_set import train_scaler
from beamsift.queries import sql
from beamsift.schema import MEASUREMENTS
from beamsift.sources.tables import read_table, stream_table
from beamsift.sources.workspace import scratch_location
from beamsift.streaming.feed import prepare_stream, score_stream
from beamsift.streaming.ingest import ingest_line_stream
from beamsift.streaming.labels import match_labels
from beamsift.streaming.monitors import daily_auc, hourly_quality


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and clean incoming CSV lines, appending the events to a typed table."""
    lines = stream_table(spark, data_dir, "collision_lines")
    job = ingest_line_stream(lines, output or scratch_location(spark, "line-stream"))
    return job.catch_up().drop("line_no")


STREAM_INGEST_LINES_SQL = f"""
    SELECT line_id, file_name, {sql.VALUE_COLUMNS} FROM {sql.fill_zeros(sql.PARSED)}
    WHERE NOT {sql.IS_BLANK} AND NOT {sql.has_sentinel()}"""


def stream_prepare_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert incoming events to feature vectors using a scaler fitted once on the training set."""
    job = prepare_stream(
        stream_table(spark, data_dir, "collision_feed"),
        lambda: PipelineModel(
            [train_scaler(read_table(spark, data_dir, "collisions"))]
        ),
        output or scratch_location(spark, "feature-stream"),
    )
    return job.catch_up().drop("sent_at")


STREAM_PREPARE_FEED_SQL = sql.scaled_vectors(
    f"""(SELECT *, {sql.DERIVED}
        FROM {sql.fill_zeros(sql.FEED, MEASUREMENTS)} WHERE {sql.IS_SCORABLE})""",
    "event_id",
)


def stream_score_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming events exactly once with a baseline model saved before the stream starts."""
    job = score_stream(
        stream_table(spark, data_dir, "collision_feed"),
        lambda: train_model(read_table(spark, data_dir, "collisions"), boosted_trees()),
        output or scratch_location(spark, "score-stream"),
    )
    return job.catch_up().drop("sent_at")


def stream_label_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join incoming events to labels issued within 48 hours after the event was recorded."""
    return match_labels(
        stream_table(spark, data_dir, "collision_feed"),
        stream_table(spark, data_dir, "label_updates"),
        output or scratch_location(spark, "label-stream"),
    ).catch_up()


STREAM_LABEL_JOIN_SQL = """
    SELECT DISTINCT update_id, event_id, run_id, label,
        (epoch_us(issued_at) - epoch_us(recorded_at)) // 1000000 AS wait_seconds
    FROM label_updates JOIN collision_feed USING (event_id)
    WHERE label IN (0, 1) AND issued_at BETWEEN recorded_at AND recorded_at + INTERVAL 48 HOURS"""


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the feed's hourly event count, late events, missing values and mean missing energy."""
    feed = stream_table(spark, data_dir, "collision_feed")
    monitor = hourly_quality(feed, output or scratch_location(spark, "quality-stream"))
    return monitor.catch_up().drop("day")


STREAM_HOURLY_QUALITY_SQL = f"""
    SELECT date_trunc('hour', coalesce(recorded_at, sent_at)) AS hour_start, count(*) AS n_events,
        count(*) FILTER (sent_at > recorded_at + INTERVAL 1 HOUR) AS n_late,
        count(*) FILTER {sql.has_sentinel(MEASUREMENTS)} AS n_sentinel,
        count(*) FILTER {sql.has_missing(MEASUREMENTS)} AS n_incomplete,
        avg(f3) FILTER {sql.is_measured("f3")} AS mean_met
    FROM {sql.FEED} GROUP BY hour_start"""


def stream_daily_auc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each model's daily AUC as its predictions arrive."""
    predictions = stream_table(spark, data_dir, "predictions")
    return daily_auc(
        predictions, output or scratch_location(spark, "auc-stream")
    ).catch_up()


STREAM_DAILY_AUC_SQL = f"""
    WITH days AS (SELECT *, scored_at::DATE AS scored_on FROM {sql.SCORED})
    SELECT * FROM {sql.auc("days", "model_name, scored_on", "floor(score * 1024)")}"""
