"""Schemas and I/O for the standard Parquet tables, and small DataFrames from Python values."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from beamsift.schema import MEASUREMENTS
from beamsift.sources import files

# The model in the predictions and catalog tables that other models are compared against.
BASELINE_MODEL = "boost_base"

# Maximum input size per micro-batch, which also bounds reprocessing after a restart.
BYTES_PER_TRIGGER = 16 * 1024**3

_MEASUREMENTS_DDL = ", ".join(f"{name} double" for name in MEASUREMENTS)

# Timestamps are UTC and stored without a zone, so results do not depend on the session time zone.
SCHEMAS = {
    "collisions": (
        f"event_id long, run_id long, recorded_at timestamp_ntz, label double, {_MEASUREMENTS_DDL}"
    ),
    "collision_lines": (
        "line_id long, file_name string, line_no long, landed_at timestamp_ntz, line_text string"
    ),
    "collision_feed": (
        f"event_id long, run_id long, recorded_at timestamp_ntz, sent_at timestamp_ntz, {_MEASUREMENTS_DDL}"
    ),
    "predictions": (
        "event_id long, model_name string, scored_at timestamp_ntz, label double, "
        "raw_prediction array<double>, probability array<double>"
    ),
    "label_updates": (
        "update_id long, event_id long, issued_at timestamp_ntz, label double, reason string"
    ),
    "production_runs": "run_id long, campaign string, started_at timestamp_ntz, shift_notes string",
    "model_catalog": "model_name string, model_family string, team_tag string, notes string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table in ``data_dir``."""
    return files.join(data_dir, f"{table}.parquet")


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet from ``path`` using the schema of a standard table."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the standard tables in ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table), table)


def file_stream_reader(spark: SparkSession, bytes_per_trigger: int) -> DataStreamReader:
    """Return a reader for new files of any age. By default Spark skips files over a week old."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_trigger, maxFileAge="36500d"
    )


def stream_with_schema(
    spark: SparkSession,
    path: str,
    table: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files arriving at ``path`` using the schema of a standard table."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so convert a single file path to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        file_stream_reader(spark, bytes_per_trigger)
        .schema(SCHEMAS[table])
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream one of the standard tables in ``data_dir``."""
    return stream_with_schema(spark, table_path(data_dir, table), table)


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame whose size is known to Catalyst and that needs no worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
