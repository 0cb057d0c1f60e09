"""Ingestion and export queries for CSV lines, the event feed and label corrections."""

from pyspark.sql import DataFrame, SparkSession

from beamsift.operators.cleaning import conform_to_schema
from beamsift.operators.quality import infer_field_types
from beamsift.plans.archive import Archive
from beamsift.plans.ingest import ingest_lines
from beamsift.queries import sql
from beamsift.schema import EVENT_COLUMNS, EVENT_ID, LABEL, LINE_ID, MEASUREMENTS
from beamsift.sources.event_files import (
    parse_lines,
    read_events,
    read_lines,
    write_events,
)
from beamsift.sources.tables import read_table, table_path
from beamsift.sources.workspace import scratch_location


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank CSV lines into a label and 28 doubles; invalid fields become null."""
    lines = read_lines(
        spark, table_path(data_dir, "collision_lines"), line_format="table"
    )
    return parse_lines(lines).select(LINE_ID, *EVENT_COLUMNS)


CSV_SCAN_SQL = (
    f"SELECT line_id, {sql.VALUE_COLUMNS} FROM {sql.PARSED} WHERE NOT {sql.IS_BLANK}"
)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all lines and count the values a cast would lose."""
    return infer_field_types(read_table(spark, data_dir, "collision_lines"))


INFER_CSV_TYPES_SQL = f"""
    SELECT feature AS column_name,
        count(*) FILTER (regexp_full_match(field, '{sql.SPACE}[+-]?[0-9]+{sql.SPACE}'))
            AS n_integer,
        count(*) FILTER (regexp_full_match(field, '{sql.NUMBER}')) - n_integer AS n_decimal,
        count(*) FILTER (regexp_full_match(field, '{sql.SPACE}')) AS n_empty,
        count(field) - n_integer - n_decimal - n_empty AS n_text,
        CASE WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string'
            WHEN n_decimal > 0 THEN 'double' ELSE 'integer' END AS inferred_type
    FROM {sql.names(EVENT_COLUMNS)} LEFT JOIN (
        SELECT unnest([{sql.format_per_column("'{c}'")}]) AS feature,
            unnest([{sql.format_per_column("coalesce(fields[{n}], '')")}]) AS field
        FROM {sql.PARSED}
        WHERE NOT {sql.IS_BLANK}
            AND NOT regexp_full_match(fields[1], '{sql.SPACE}label{sql.SPACE}')) USING (feature)
    GROUP BY feature"""


def ingest_collision_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw files into a typed table, quarantine invalid lines and return per-file counts."""
    lines = read_table(spark, data_dir, "collision_lines")
    return ingest_lines(lines, output or scratch_location(spark, "ingest"))


INGEST_COLLISION_FILES_SQL = f"""
    SELECT file_name, count(*) AS n_lines,
        count(*) FILTER (status = 'blank') AS n_blank,
        count(*) FILTER (status = 'malformed') AS n_malformed,
        count(*) FILTER (status = 'sentinel') AS n_sentinel,
        count(*) FILTER (status = 'loaded') AS n_loaded,
        count(*) FILTER (status = 'loaded' AND label = 1) AS n_signal
    FROM (
        SELECT file_name, label, CASE
            WHEN {sql.IS_BLANK} THEN 'blank'
            WHEN len(fields) <> 29 OR list_count([{sql.VALUE_COLUMNS}])
                < len([f FOR f IN fields IF NOT regexp_full_match(f, '{sql.SPACE}')])
                THEN 'malformed'
            WHEN {sql.has_sentinel()} THEN 'sentinel'
            ELSE 'loaded' END AS status
        FROM {sql.PARSED})
    GROUP BY file_name"""


def export_collision_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as headerless CSV files and read the events back."""
    output_dir = output or scratch_location(spark, "export")
    write_events(read_table(spark, data_dir, "collisions"), output_dir)
    return read_events(spark, output_dir)


EXPORT_COLLISION_FILES_SQL = f"SELECT {sql.VALUE_COLUMNS} FROM collisions"


def typed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the archive and the unlabelled feed to the event schema and union them."""
    archive, feed = (
        read_table(spark, data_dir, name) for name in ("collisions", "collision_feed")
    )
    return conform_to_schema(archive).unionByName(conform_to_schema(feed))


TYPED_SCHEMA_SQL = f"""
    SELECT event_id, {sql.VALUE_COLUMNS}
    FROM (SELECT * FROM collisions UNION ALL BY NAME SELECT * FROM collision_feed)"""


def _open_archive(spark: SparkSession, data_dir: str, output: str | None) -> Archive:
    location = output or scratch_location(spark, "archive")
    return Archive(spark, location, origin=table_path(data_dir, "collisions"))


def merge_feed_into_collisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and re-measured feed events into the archive, preserving existing labels."""
    feed = read_table(spark, data_dir, "collision_feed")
    return _open_archive(spark, data_dir, output).merge_feed(feed)


_FEED_FIRST = "CASE WHEN f.event_id IS NULL THEN c.{c} ELSE f.{c} END AS {c}"

MERGE_FEED_INTO_COLLISIONS_SQL = f"""
    SELECT coalesce(c.event_id, f.event_id) AS event_id,
        CASE WHEN f.event_id IS NULL THEN 'kept' WHEN c.event_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome,
        {sql.format_per_column(_FEED_FIRST, ["run_id", "recorded_at"])}, c.label,
        {sql.format_per_column(_FEED_FIRST, MEASUREMENTS)}
    FROM collisions c FULL JOIN {sql.FEED} f ON c.event_id = f.event_id"""


def apply_label_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each event's latest valid label to the archive and return a per-event audit row."""
    updates = read_table(spark, data_dir, "label_updates")
    relabelled, _ = _open_archive(spark, data_dir, output).apply_labels(updates)
    return relabelled.select(EVENT_ID, "old_label", LABEL, "update_id", "n_updates")


APPLY_LABEL_UPDATES_SQL = """
    WITH winners AS (
        SELECT *, count(*) OVER (PARTITION BY event_id) AS n_updates
        FROM (SELECT DISTINCT * FROM label_updates WHERE label IS NULL OR label IN (0, 1))
        QUALIFY row_number() OVER (
            PARTITION BY event_id ORDER BY issued_at DESC, update_id DESC) = 1)
    SELECT event_id, c.label AS old_label,
        CASE WHEN update_id IS NULL THEN c.label ELSE w.label END AS label,
        update_id, coalesce(n_updates, 0) AS n_updates
    FROM collisions c LEFT JOIN winners w USING (event_id)"""
