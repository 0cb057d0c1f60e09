"""Queries that update the archive and models as new events and labels arrive."""

from pyspark.sql import DataFrame, SparkSession

from beamsift.models.presets import standard_estimators
from beamsift.models.reweighting import density_ratio_weights
from beamsift.operators.cleaning import scorable_events, usable_events
from beamsift.operators.updates import deduplicate_events
from beamsift.plans import validation
from beamsift.plans.archive import Archive
from beamsift.plans.history import ArchiveHistory
from beamsift.plans.promotion import ModelRegistry, retrain
from beamsift.queries import sql
from beamsift.schema import EVENT_COLUMNS, EVENT_ID, MEASUREMENTS
from beamsift.sources import files
from beamsift.sources.tables import read_table, table_path
from beamsift.sources.versions import store_table
from beamsift.sources.workspace import scratch_location

KEPT_DAYS = 30


def _read_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("collisions", "collision_feed", "label_updates")
    return [read_table(spark, data_dir, name) for name in table_names]


def validate_stored_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the six models, then rank them using raw scores on test and newly labelled events."""
    location = output or scratch_location(spark, "validation")
    archive, feed, updates = _read_tables(spark, data_dir)
    validation.store_models(
        archive, standard_estimators(), files.join(location, "models")
    )
    models = validation.load_models(spark, files.join(location, "models"))
    validation_sets = validation.build_validation_sets(archive, feed, updates)
    return validation.validate_models(
        models, validation_sets, files.join(location, "rankings")
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the archive, retrain the baseline and promote the new model only if it is better."""
    location = output or scratch_location(spark, "promotion")
    original_events, feed, updates = _read_tables(spark, data_dir)
    archive = Archive(
        spark, files.join(location, "archive"), table_path(data_dir, "collisions")
    )
    registry = ModelRegistry(spark, files.join(location, "registry"))
    return retrain(registry, original_events, archive.refresh(feed, updates))


def archive_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily archive snapshots with 30-day retention and summarise each day's changes."""
    _, feed, updates = _read_tables(spark, data_dir)
    location = output or scratch_location(spark, "history")
    history = ArchiveHistory(spark, location, table_path(data_dir, "collisions"))
    history.add_days(feed, updates)
    history.retire(keep=KEPT_DAYS)
    return history.summary()


_MEASURED = f"[{sql.format_per_column('{c}', MEASUREMENTS)}] AS measured"

ARCHIVE_HISTORY_SQL = f"""
    WITH versions AS (
        SELECT row_number() OVER (ORDER BY as_of NULLS FIRST) - 1 AS version_no, as_of
        FROM (SELECT sent_at::DATE AS as_of FROM collision_feed
            UNION SELECT issued_at::DATE FROM label_updates UNION SELECT NULL)),
    arrivals AS (
        SELECT version_no, event_id, {_MEASURED}, 1 AS turn
        FROM versions JOIN {sql.FEED} ON sent_at::DATE <= as_of
        UNION ALL SELECT version_no, event_id, {_MEASURED}, 0 FROM versions, collisions),
    merged AS (
        FROM arrivals QUALIFY turn = max(turn) OVER (PARTITION BY version_no, event_id)),
    winners AS (
        SELECT version_no, event_id, update_id, label
        FROM versions JOIN label_updates ON issued_at::DATE <= as_of
        WHERE label IS NULL OR label IN (0, 1)
        QUALIFY row_number() OVER (
            PARTITION BY version_no, event_id ORDER BY issued_at DESC, update_id DESC) = 1),
    states AS (
        SELECT version_no, event_id, measured,
            CASE WHEN update_id IS NULL THEN c.label ELSE w.label END AS label
        FROM merged LEFT JOIN winners w USING (version_no, event_id)
            LEFT JOIN collisions c USING (event_id))
    SELECT v.version_no, as_of, count(s.event_id) AS n_events,
        count(*) FILTER (s.label = 1) AS n_signal, count(*) FILTER (s.label = 0) AS n_background,
        count(s.event_id) FILTER (v.version_no > 0 AND p.event_id IS NULL) AS n_inserted,
        count(p.event_id) FILTER (s.measured IS DISTINCT FROM p.measured) AS n_remeasured,
        count(p.event_id) FILTER (s.label IS DISTINCT FROM p.label) AS n_relabelled
    FROM versions v LEFT JOIN states s ON s.version_no = v.version_no
        LEFT JOIN states p ON p.version_no = s.version_no - 1 AND p.event_id = s.event_id
    GROUP BY v.version_no, as_of"""


def reweight_archive_to_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write density-ratio weights that match usable archive events to the feed distribution."""
    archive, feed, _ = _read_tables(spark, data_dir)
    weights = density_ratio_weights(
        usable_events(archive.select(EVENT_ID, *EVENT_COLUMNS)),
        scorable_events(deduplicate_events(feed.select(EVENT_ID, *MEASUREMENTS))),
    )
    return store_table(weights, output or scratch_location(spark, "weights"))
