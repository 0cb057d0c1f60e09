"""Ingest landed CSV files into a typed table that records the status of every line.

Loads are append-only: each writes one new directory with its lines and a file manifest, so its
cost does not depend on earlier loads. Readers take a file's rows from the latest load that lists
it. A file's events and quarantined lines therefore always come from the same delivery, even if a
corrected file has no invalid lines or is empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_extract, when

from beamsift.operators.joins import broadcast_if_small
from beamsift.operators.quality import classify_lines, summarise_files
from beamsift.schema import EVENT_COLUMNS
from beamsift.sources import files
from beamsift.sources.event_files import LINEAGE_COLUMNS, file_names, read_lines
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.versions import VersionStore

_QUARANTINE_STATUSES = ("malformed", "sentinel")
_TABLE_SCHEMAS = {
    "lines": "line_id long, file_name string, line_no long, status string, line_text string, "
    + ", ".join(f"{name} double" for name in EVENT_COLUMNS),
    "files": "file_name string",
}

# Maximum number of superseded file names to broadcast when reading.
_MAX_BROADCAST_FILE_NAMES = 100_000


def ingest_files(
    spark: SparkSession, source: str, location: str, root: str | None = None
) -> DataFrame:
    """Run ``ingest_lines`` on the CSV files at ``source``, named by path relative to ``root``."""
    delivered_files = file_names(spark, source, root)
    return ingest_lines(read_lines(spark, source, root=root), location, delivered_files)


def ingest_lines(
    lines: DataFrame, location: str, delivered_files: DataFrame | None = None
) -> DataFrame:
    """Load the lines of complete files, superseding earlier loads; return a per-file summary.

    ``delivered_files`` lists each ``file_name`` in this load, so that empty files are recorded too.
    """
    spark = lines.sparkSession
    classified_df = classify_lines(lines).select(
        *LINEAGE_COLUMNS,
        "status",
        when(col("status").isin(*_QUARANTINE_STATUSES), col("line_text")).alias(
            "line_text"
        ),
        *(
            expr(f"if(status = 'loaded', {name}, NULL) AS {name}")
            for name in EVENT_COLUMNS
        ),
    )
    with VersionStore(spark, location).new() as load_dir:
        lines_path, files_path = (
            files.join(load_dir, table) for table in _TABLE_SCHEMAS
        )
        classified_df.write.parquet(lines_path)
        summary_df = summarise_files(
            spark.read.schema(classified_df.schema).parquet(lines_path)
        )
        if delivered_files is not None:
            summary_df = summary_df.join(delivered_files, "file_name", "full").fillna(0)
        summary_df.write.parquet(files_path)
    return spark.read.schema(summary_df.schema).parquet(files_path)


def _read_current_lines(spark: SparkSession, location: str) -> DataFrame:
    store = VersionStore(spark, location)
    load_dirs = [store.path(version) for version in store.complete()]
    if not load_dirs:
        return create_small_dataframe(spark, [], _TABLE_SCHEMAS["lines"])

    def read_all_loads(table: str) -> DataFrame:
        paths = (files.join(load_dir, table) for load_dir in load_dirs)
        load_id = regexp_extract(
            "_metadata.file_path", rf"(\d+)/{table}/[^/]+\z", 1
        ).cast("long")
        return (
            spark.read.schema(_TABLE_SCHEMAS[table])
            .parquet(*paths)
            .withColumn("load", load_id)
        )

    manifest_df = read_all_loads("files")
    latest_df = manifest_df.groupBy("file_name").agg(F.max("load").alias("load"))
    superseded_df = broadcast_if_small(
        manifest_df.subtract(latest_df), _MAX_BROADCAST_FILE_NAMES
    )
    return read_all_loads("lines").join(superseded_df, ["file_name", "load"], "anti")


def read_loaded_events(spark: SparkSession, location: str) -> DataFrame:
    """Read the typed, cleaned events from all ingested files, with their lineage columns."""
    loaded_df = _read_current_lines(spark, location).filter(col("status") == "loaded")
    return loaded_df.select(*LINEAGE_COLUMNS, *EVENT_COLUMNS)


def read_quarantined_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the quarantined lines, with their full text and rejection ``reason``."""
    quarantined_df = _read_current_lines(spark, location).filter(
        col("status").isin(*_QUARANTINE_STATUSES)
    )
    return quarantined_df.select(
        *LINEAGE_COLUMNS, "line_text", col("status").alias("reason")
    )
